"""The distributed ordered-sequence helpers agree with a plain in-memory computation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from procurelens.operators.sequence import exact_medians, exact_quantiles, latest_by, latest_two, ordered_sequence, with_previous


def _skewed(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    # A third of the rows belong to one hot key; the rest spread over 50 keys, some NULL.
    keys = np.where(rng.random(n) < 0.34, 7, rng.integers(0, 50, n)).astype(float)
    keys[rng.random(n) < 0.02] = np.nan
    pdf = pd.DataFrame(
        {
            "k": pd.array([None if np.isnan(x) else int(x) for x in keys], dtype="Int64"),
            "t": rng.integers(0, 40, n),
            "id": np.arange(n),
            "v": np.round(rng.normal(50, 10, n), 2),
        }
    )
    return pdf, spark.createDataFrame(pdf).repartition(5)


def test_sequence_numbers_every_group_in_order(spark):
    pdf, df = _skewed(spark)
    out = ordered_sequence(df, ["k"], ["t", "id"], name="seq", buckets=6).toPandas()
    expected = pdf.sort_values(["t", "id"]).copy()
    expected["seq"] = expected.groupby(expected["k"].astype("object").fillna(-1)).cumcount() + 1
    merged = out.merge(expected[["id", "seq"]], on="id", suffixes=("", "_exp"))
    assert len(merged) == len(pdf)
    assert (merged["seq"] == merged["seq_exp"]).all()


def test_global_sequence_with_running_sum(spark):
    pdf, df = _skewed(spark)
    out = ordered_sequence(df, [], [F.col("v").desc(), F.col("id")], name="pos", running_sums=["v"], buckets=7).toPandas()
    exp = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    exp["pos"] = np.arange(1, len(exp) + 1)
    exp["cum"] = exp["v"].cumsum()
    merged = out.merge(exp[["id", "pos", "cum"]], on="id", suffixes=("", "_exp"))
    assert (merged["pos"] == merged["pos_exp"]).all()
    assert np.allclose(merged["cum_v"], merged["cum"])


def test_previous_row_matches_lag(spark):
    pdf, df = _skewed(spark)
    out = with_previous(df, ["k"], ["t", "id"], ["v"]).toPandas()
    exp = pdf.sort_values(["t", "id"]).copy()
    exp["prev"] = exp.groupby(exp["k"].astype("object").fillna(-1))["v"].shift(1)
    merged = out.merge(exp[["id", "prev"]], on="id")
    a, b = merged["prev_v"], merged["prev"]
    assert ((a.isna() & b.isna()) | np.isclose(a.fillna(0), b.fillna(0))).all()


def test_exact_quantiles_interpolate_like_numpy(spark):
    pdf, df = _skewed(spark)
    q = exact_quantiles(df, ["k"], "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["q0", "q1", "q2", "q9", "q10"], tiebreak=["id"]).toPandas()
    for _, row in q.iterrows():
        vals = pdf[pdf["k"].isna()]["v"] if pd.isna(row["k"]) else pdf[pdf["k"] == row["k"]]["v"]
        assert row["n"] == len(vals)
        for name, p in [("q0", 0.0), ("q1", 0.25), ("q2", 0.5), ("q9", 0.9), ("q10", 1.0)]:
            assert np.isclose(row[name], np.quantile(vals.to_numpy(), p))


def test_latest_and_second_latest(spark):
    pdf, df = _skewed(spark)
    pair = latest_two(df.filter(F.col("k").isNotNull()), ["k"], ["t", "id"], ["v"]).toPandas().set_index("k")
    latest = latest_by(df, ["k"], ["t", "id"], ["v"]).toPandas()
    for k, grp in pdf.dropna(subset=["k"]).groupby("k"):
        ordered = grp.sort_values(["t", "id"])
        assert pair.loc[k, "v"] == ordered["v"].iloc[-1]
        if len(ordered) > 1:
            assert pair.loc[k, "prev_v"] == ordered["v"].iloc[-2]
        else:
            assert pd.isna(pair.loc[k, "prev_v"])
    assert len(latest) == pdf["k"].astype("object").fillna(-1).nunique()


def test_exact_medians_match_numpy(spark):
    n = 60_001
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"wide": rng.lognormal(0, 9, n), "flag": (rng.random(n) < 0.5).astype(float), "part": rng.normal(size=n)})
    df = spark.createDataFrame(pdf).withColumn("part", F.when(F.col("flag") == 1, F.col("part"))).withColumn("none", F.lit(None).cast("double"))
    pdf["part"] = pdf["part"].where(pdf["flag"] == 1)
    got = exact_medians(df.repartition(7), ["wide", "flag", "part", "none"]).first()
    assert [got[c] for c in ("wide", "flag", "part")] == [pdf[c].median() for c in ("wide", "flag", "part")]
    assert got["none"] is None
    for few in ([4.0], [1.0, 2.0], [3.0, 1.0, 2.0], [5.0, 1.0, 2.0, 9.0]):
        assert exact_medians(spark.createDataFrame([(v,) for v in few], "v double"), ["v"]).first()["v"] == np.median(few)
    assert exact_medians(df.limit(0), ["wide"]).first()["wide"] is None
