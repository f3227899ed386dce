"""Typed column parsers and the category counter on hand-picked values."""

import pytest
from answerlens.functions.columns import epoch_millis, typed_int, word_count
from answerlens.operators.aggregates import category_counts


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr("v")).collect()]


def test_typed_int(spark):
    values = ["1", "+1", "-1", "007", "", " 1", "1.0", "1e2", "2147483648", "-2147483648", "x", "1 "]
    assert _one(spark, typed_int, values) == [1, 1, -1, 7, None, None, None, None, None, -2147483648, None, None]


def test_epoch_millis(spark):
    values = [
        "2018-01-01T00:00:00.000",
        "2018-03-11T02:30:00.123",
        "2018-01-01T00:00:00",
        "2018-02-30T00:00:00.000",
        "2018-01-01T00:00:00.000Z",
        "2018-01-01T00:00:00.5",
        "2018-01-01 00:00:00.000",
    ]
    assert _one(spark, epoch_millis, values) == [
        1514764800000,
        1520735400123,
        None,
        None,
        None,
        1514764800500,
        None,
    ]


def test_epoch_millis_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, epoch_millis, ["2018-03-11T02:30:00.123"]) == [1520735400123]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "text,expected",
    [("", 1), (" ", 0), ("a", 1), ("a b", 2), ("a  b", 3), (" a", 2), ("a ", 1), ("a\nb", 1), ("a\tb", 1), ("a \n", 2),
     ("été café", 2), ("😀 x", 2)],
)
def test_word_count(spark, text, expected):
    assert _one(spark, word_count, [text]) == [expected]


def test_category_counts(spark):
    df = spark.createDataFrame([("k", v) for v in ["x", "y", "x", "q"]], "k string, c string")
    row = category_counts(df, ["k"], "c", [("y", "y"), ("x", "x"), ("z", "z")]).first()
    assert (row["y"], row["x"], row["z"]) == (1, 2, 0)


def test_category_counts_key_with_only_other_values(spark):
    df = spark.createDataFrame([("k", "q")], "k string, c string")
    row = category_counts(df, ["k"], "c", [("y", "y")]).first()
    assert row["y"] == 0
