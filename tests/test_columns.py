"""Column helpers: display formats, lenient casts, rounding and null-safe joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from procurelens.functions.columns import coerce_number, format_metric, null_safe_join, period_of, round_half_up


def test_display_formats(spark):
    df = spark.createDataFrame([(1234567.0,), (12345.0,), (950.0,), (None,)], "v double")
    out = df.select(format_metric("v", "compact_money").alias("c"), format_metric("v", "money").alias("m"), format_metric("v", "percent").alias("p")).collect()
    assert [r.c for r in out] == ["$1.2M", "$12K", "$950", "-"]
    assert out[2].m == "$950.00" and out[3].p == "-" and out[0].p == "1234567.0%"


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("12.5",), ("abc",), (None,)], "s string")
    assert [r[0] for r in df.select(coerce_number("s", default=0.0)).collect()] == [12.5, 0.0, 0.0]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.25,), (-2.25,), (0.125,), (2.675,)], "v double")
    assert [r[0] for r in df.select(round_half_up("v", 1)).collect()][:2] == [2.3, -2.3]
    assert [r[0] for r in df.select(round_half_up("v", 2)).collect()][2:] == [0.13, 2.68]


def test_periods(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2024, 5, 17),)], "d date")
    row = df.select(period_of("d", "quarter").alias("q"), period_of("d", "month").alias("m")).first()
    assert row.q == dt.date(2024, 4, 1) and row.m == dt.date(2024, 5, 1)


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("y", 20)], "k string, b int")
    inner = null_safe_join(a, b, ["k"]).collect()
    assert [(r.k, r.a, r.b) for r in inner] == [(None, 1, 10)]
    full = null_safe_join(a, b, ["k"], "full").orderBy(F.col("k").asc_nulls_first()).collect()
    assert [r.k for r in full] == [None, "x", "y"]


def test_lenient_dates(spark):
    import datetime as dt

    from procurelens.functions.columns import coerce_date

    df = spark.createDataFrame([("2024-03-01",), (" 03/15/2024 ",), ("31.12.2023",), ("not a date",), (None,)], "s string")
    got = [r[0] for r in df.select(coerce_date("s")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 15), dt.date(2023, 12, 31), None, None]


def test_label_distribution_shares_sum_to_100(spark):
    from procurelens.operators.scorecard import label_distribution

    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "status string")
    out = {r.status: (r.vendors, r.share_pct) for r in label_distribution(df, "status").collect()}
    assert out["a"][0] == 2 and abs(sum(v[1] for v in out.values()) - 100.0) < 1e-9
