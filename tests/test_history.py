"""Dated versions of a customer's address."""

import datetime as dt

from petmart.operators.history import customer_history


def day(n):
    return dt.date(2024, 1, n)


def test_versions_follow_the_last_known_address(spark):
    keyed = spark.createDataFrame([
        (1, "a", day(1), None, "01"),
        (2, "a", day(3), "FR", None),   # the postal code stays known
        (3, "a", day(3), "ES", None),   # the day's last row decides
        (4, "a", day(5), "ES", "01"),   # nothing new
        (5, "a", day(9), "FR", "02"),
        (6, "a", None, "US", "99"),     # undated
        (8, "b", day(2), None, None),
        (7, "b", day(4), None, None),
    ], "source_row_id long, customer_nk string, sale_date date, customer_country string, customer_postal_code string")
    got = sorted((tuple(r) for r in customer_history(keyed).collect()), key=lambda r: r[:2])
    assert got == [("a", 1, None, "01", day(1), day(2)), ("a", 2, "ES", "01", day(3), day(8)),
                   ("a", 3, "FR", "02", day(9), None), ("b", 1, None, None, day(2), None)]


def test_a_table_without_dated_sales_has_no_versions(spark):
    empty = spark.createDataFrame([(1, "a", None, "FR", "1")], "source_row_id long, customer_nk string, "
                                  "sale_date date, customer_country string, customer_postal_code string")
    assert customer_history(empty).count() == 0
