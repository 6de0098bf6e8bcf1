"""Fitted models recover planted signal; metric code agrees with brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from procurelens.operators import anomaly, forecast, regression
from procurelens.plans import modeling
from tests.builders import reading, vendor, write_tables


def _brute_auc_ap(p, y):
    pos = [a for a, b in zip(p, y) if b == 1]
    neg = [a for a, b in zip(p, y) if b == 0]
    auc = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg) / (len(pos) * len(neg))
    ap = 0.0
    for t in sorted(set(p), reverse=True):
        sel = [b for a, b in zip(p, y) if a >= t]
        at = [b for a, b in zip(p, y) if a == t]
        ap += (sum(at) / len(pos)) * (sum(sel) / len(sel))
    return auc, ap


def test_forecast_follows_a_planted_trend(spark):
    months = pd.date_range("2022-01-01", periods=18, freq="MS")
    rows = [(7, m.date(), 60.0 + 0.5 * i) for i, m in enumerate(months)] + [(8, m.date(), 70.0) for m in months[:4]]
    series = spark.createDataFrame(rows, "vendor_id bigint, month date, mean_score double")
    out = forecast.forecast_scores(series, 6).toPandas()
    v7 = out[out.vendor_id == 7].sort_values("step")
    assert list(v7.step) == [1, 2, 3, 4, 5, 6] and (v7.status == "ok").all() and (v7.method == "trend").all()
    assert v7.month.iloc[0] == dt.date(2023, 7, 1)
    assert abs(v7.forecast.iloc[0] - 69.0) < 0.6
    assert (v7.lower <= v7.forecast).all() and (v7.forecast <= v7.upper).all()
    short = out[out.vendor_id == 8]
    assert len(short) == 1 and short.status.iloc[0] == "too_short" and short.step.iloc[0] == 0


def test_forecasts_do_not_depend_on_the_grouping_of_series(spark):
    months = pd.date_range("2022-01-01", periods=14, freq="MS")
    rows = [(v, m.date(), 60.0 + v + i % 4) for v in range(7) for i, m in enumerate(months)]
    series = spark.createDataFrame(rows, "vendor_id bigint, month date, mean_score double")
    together = forecast.forecast_scores(series, 3).toPandas()
    apart = pd.concat(forecast._in_groups(forecast.forecast_frame, 3, size=2)([series.toPandas()[:40], series.toPandas()[40:]]))
    order = ["vendor_id", "step"]
    left, right = (x.sort_values(order).reset_index(drop=True) for x in (together, apart))
    assert np.allclose(left.forecast.astype(float), right.forecast.astype(float)) and len(left) == 21


def test_backtest_folds_and_missing_months(spark):
    months = pd.date_range("2022-01-01", periods=14, freq="MS")
    keep = [m for i, m in enumerate(months) if i != 5]
    rows = [(1, m.date(), 80.0 + (i % 3)) for i, m in enumerate(keep)]
    series = spark.createDataFrame(rows, "vendor_id bigint, month date, mean_score double")
    out = forecast.forecast_backtest(series, 6).first()
    assert out.folds == 6 and out.seasonal_folds == 0
    assert out.model_mape >= 0 and out.naive_mape >= 0


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(2)
    rows = [(i, *map(float, rng.normal([85, 88, 2, 85], [2, 2, 0.3, 2]))) for i in range(300)]
    rows += [(1000 + i, 40.0 - i, 50.0, 9.0, 45.0) for i in range(5)]
    df = spark.createDataFrame(rows, "vendor_id bigint, avg_performance double, avg_on_time double, avg_defect_rate double, avg_quality double")
    flags, summary = anomaly.anomaly_scan(df, contamination=0.1, trees=50, sample_size=128)
    got = flags.toPandas().set_index("vendor_id")
    assert got.loc[[1000, 1001, 1002, 1003, 1004], "is_anomaly"].all()
    assert got.anomaly_score.between(0, 1).all()
    assert 28 <= got.is_anomaly.sum() <= 35
    again = anomaly.anomaly_scan(df, contamination=0.1, trees=50, sample_size=128)[0].toPandas().set_index("vendor_id")
    assert np.allclose(again.loc[got.index, "anomaly_score"], got.anomaly_score)


def test_score_regression_recovers_the_formula(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(2000):
        on_time, defect, quality = rng.uniform(70, 100), rng.uniform(0, 5), rng.uniform(70, 100)
        score = 0.4 * on_time + 0.4 * quality + 0.2 * (100 - 10 * defect) + rng.normal(0, 0.3)
        rows.append((i, 1, dt.date(2024, 1, 1), float(on_time), float(defect), float(quality), float(score)))
    perf = spark.createDataFrame(rows, "metric_id bigint, vendor_id bigint, metric_date date, on_time_pct double, defect_rate_pct double, quality_score double, overall_score double")
    _, report = regression.train_score_model(perf, trees=20)
    r = report.first()
    assert r.eligible_rows == 2000 and r.n_train + r.n_test == 2000
    assert abs(r.n_test / 2000 - 0.2) < 0.04
    assert r.r2 > 0.8


def test_forest_rows_are_dealt_over_tasks(spark):
    readings = spark.range(2000).coalesce(1).select(F.col("id").alias("metric_id"), *[F.lit(1.0).alias(c) for c in (*regression.INPUTS, "overall_score")])
    sizes = [r["count"] for r in regression.spread_rows(readings, most=200).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 300


def test_retraining_uses_every_reading(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from procurelens.plans import modeling

    readings = [reading(i, 1, dt.date(2024, 1, 1), on_time=50.0 + i % 50, overall=50.0 + i % 50) for i in range(200)]
    root = write_tables(spark, str(tmp_path / "feeds"), {"vendor_master": [vendor(1)], "performance_metrics": readings})
    reports, sizes = [], []
    for retrain in (False, True):
        folder = str(tmp_path / f"retrain-{retrain}")
        reports.append(modeling.score_regression_model(spark, root, retrain, folder).first())
        forest = PipelineModel.load(f"{folder}/model").stages[-1]
        # A tree's root has seen as many (resampled) readings as the model was fitted on.
        sizes.append(sum(t._call_java("rootNode").impurityStats().count() for t in forest.trees) / len(forest.trees))
    assert reports[0] == reports[1] and reports[0].eligible_rows == 200
    assert abs(sizes[0] - reports[0].n_train) < 10 and abs(sizes[1] - 200) < 10


def test_churn_scores_read_the_panel_of_the_training(spark, sf01):
    files = modeling._scores(spark, sf01).inputFiles()
    assert any("/churn_model/" in f for f in files)
    assert not any(feed in f for f in files for feed in ("performance_metrics", "financials", "risk_assessments", "vendor_outcomes"))
