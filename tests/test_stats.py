"""Hypothesis tests: p-values against known values, statistics against direct formulas."""

from __future__ import annotations

import math

import numpy as np
import pytest

from procurelens.functions.distributions import chi2_sf, chi2_table, f_sf, t_two_sided
from procurelens.operators import stats


@pytest.mark.parametrize(
    "x, dof, p",
    [(3.841458820694124, 1, 0.05), (10.0, 3, 0.018566135463043), (0.5, 4, 0.973500978839256), (6.634896601021214, 1, 0.01)],
)
def test_chi2_upper_tail(x, dof, p):
    assert math.isclose(chi2_sf(x, dof), p, rel_tol=1e-9, abs_tol=1e-12)


def test_student_t_and_f_tails():
    assert math.isclose(t_two_sided(2.0, 10), 0.0733880347707404, rel_tol=1e-9)
    assert math.isclose(t_two_sided(2.228138851986274, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(f_sf(3.0, 2, 20), 0.0725381502864058, rel_tol=1e-9)
    assert math.isclose(f_sf(4.0, 3, 100), 0.00979914113387818, rel_tol=1e-8)


def test_two_by_two_uses_yates():
    cells = [("0", "0", 10), ("0", "1", 20), ("1", "0", 30), ("1", "1", 5)]
    out = chi2_table(cells, ["0", "1"])
    obs = np.array([[10, 20], [30, 5]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi2 = (np.maximum(np.abs(obs - exp) - 0.5, 0) ** 2 / exp).sum()
    assert math.isclose(out["chi2"], chi2)
    assert out["dof"] == 1
    assert math.isclose(out["cramers_v"], math.sqrt(chi2 / 65))


def test_empty_margin_gives_null_statistics():
    out = chi2_table([("0", "a", 5), ("0", "b", 7)], ["0", "1"])
    assert out["n"] == 12 and out["chi2"] is None and out["p_value"] is None


def test_welch_and_cohens_d(spark):
    a = [80.0, 82.5, 79.0, 85.0, 81.0]
    b = [88.0, 90.0, 86.5, 87.0, 91.0, 89.5]
    df = spark.createDataFrame([(True, x) for x in a] + [(False, x) for x in b], "g boolean, v double")
    row = stats.welch_test(df, "g", "v", True, False).first()
    va, vb = np.var(a, ddof=1), np.var(b, ddof=1)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(va / 5 + vb / 6)
    dof = (va / 5 + vb / 6) ** 2 / ((va / 5) ** 2 / 4 + (vb / 6) ** 2 / 5)
    assert math.isclose(row.t, t, rel_tol=1e-9)
    assert math.isclose(row.dof, dof, rel_tol=1e-9)
    assert math.isclose(row.d, (np.mean(a) - np.mean(b)) / math.sqrt((va + vb) / 2), rel_tol=1e-9)
    assert math.isclose(row.p, t_two_sided(t, dof), rel_tol=1e-9)


def test_pearson_p_value(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=40)
    y = 0.3 * x + rng.normal(size=40)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    from pyspark.sql import functions as F

    row = stats.pearson_test(df, F.col("x"), F.col("y")).first()
    r = np.corrcoef(x, y)[0, 1]
    assert math.isclose(row.r, r, rel_tol=1e-9)
    assert math.isclose(row.p, t_two_sided(r * math.sqrt(38 / (1 - r * r)), 38), rel_tol=1e-9)


def test_constant_column_has_no_correlation(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1.0, float(i)) for i in range(10)], "x double, y double")
    row = stats.pearson_test(df, F.col("x"), F.col("y")).first()
    assert row.r is None and row.p is None


def test_anova_matches_direct_sums(spark, tmp_path):
    import datetime as dt

    from procurelens.sources.feeds import VendorFeeds
    from tests.builders import reading, vendor, write_tables

    scores = {1: [80.0, 82.0, 84.0], 2: [70.0, 75.0], 3: [90.0, 91.0, 92.0, 95.0]}
    cats = {1: "Software", 2: "Freight", 3: "Advisory"}
    readings, mid = [], 1
    for vid, vals in scores.items():
        for v in vals:
            readings.append(reading(mid, vid, dt.date(2024, 1, 1), overall=v))
            mid += 1
    folder = write_tables(spark, str(tmp_path), {"vendor_master": [vendor(v, category=c) for v, c in cats.items()], "performance_metrics": readings})
    feeds = VendorFeeds.from_raw(spark, folder)
    row = stats.category_anova(feeds.performance, feeds.vendors).first()
    allv = np.concatenate([np.array(v) for v in scores.values()])
    ssb = sum(len(v) * (np.mean(v) - allv.mean()) ** 2 for v in scores.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in scores.values())
    f = (ssb / 2) / (ssw / (len(allv) - 3))
    assert row.groups == 3 and row.n == 9
    assert math.isclose(row.f_stat, round(f, 3), abs_tol=1e-9)
    assert math.isclose(row.eta_squared, round(ssb / (ssb + ssw), 3), abs_tol=1e-9)
    assert row.best_category == "Advisory" and row.worst_category == "Freight"
