"""What became of the records of each delivered file."""

from petmart.model import RAW_COLUMNS
from petmart.operators.deliveries import delivery_audit
from tests.test_ingest import HEADER, T1, T2, lines


def sale(**values):
    return ",".join(values.get(c, "") for c in RAW_COLUMNS)


def test_each_file_is_traced(spark):
    good = sale(id="1", sale_date="1/2/2025", sale_total_price="2.005", sale_quantity="1")
    # Malformed numbers and dates, made up for the test.
    bad = sale(id="x", sale_date="2/30/2025", sale_total_price="7", sale_customer_id="not checked")
    delivered = lines(spark, [
        ("a", T1, [HEADER, good, bad, "1,short", sale(sale_date="1/3/2025", sale_total_price="$5")]),
        ("a", T2, [HEADER, good]), ("b", T1, [HEADER, good]), ("b", T2, [HEADER, good]), ("c", T1, [HEADER]),
        ("d", T1, [HEADER, sale(sale_date=" ", sale_total_price="9")])])
    attempts = spark.createDataFrame([
        (1, "a", T1, "loaded", 9), (2, "a", T2, " LOADED", 3), (3, "a", T2, "loaded", 4), (4, "b", T1, "loaded", 1), (5, "b", T2, "Loaded", None),
        (6, "c", T1, "failed", 0), (7, "d", T1, "loaded", 2)],
        "attempt_id long, file_name string, started_at timestamp, status string, records_loaded long")
    audit = delivery_audit(delivered.unionByName(delivered), attempts)
    assert sorted(tuple(r) for r in audit.collect()) == [
        ("a", 2, True, 4, 1, 3, 1, 2.01, 4, True),
        ("b", 2, False, 1, 0, 0, 0, 2.01, None, None),
        ("c", 1, False, 0, 0, 0, 0, 0.0, None, None),
        ("d", 1, False, 1, 0, 0, 1, 0.0, 2, False)]
    assert delivery_audit(delivered.limit(0), attempts).count() == 0
