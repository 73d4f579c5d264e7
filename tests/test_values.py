"""Parsing and rounding of single values."""

from petmart.functions import money, text
from petmart.model import DOUBLE, INT


def test_a_number_followed_by_a_line_feed_is_malformed(spark):
    df = spark.createDataFrame([("5",), (" 5 ",), ("5\n",)], "v string")
    for kind in (INT, DOUBLE):
        assert [r[0] for r in df.select(text.parse("v", kind, strict=False)).collect()] == [5, 5, None]
        assert [r[0] for r in df.select(text.is_malformed("v", kind)).collect()] == [False, False, True]


def test_money_is_rounded_once(spark):
    df = spark.createDataFrame([(1.0049999,), (1.005,), (-1.005,), (None,)], "v double")
    assert [r[0] and float(r[0]) for r in df.select(money.to_money("v")).collect()] == [1.0, 1.01, -1.01, None]
