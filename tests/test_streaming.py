"""Streaming jobs equal their batch twins, under any batching and across a restart."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from procurelens.operators.alerts import alert_state
from procurelens.sources.feeds import VendorFeeds, read_table
from procurelens.streaming import jobs
from procurelens.streaming.common import run_available, table_stream
from tests.conftest import data_root
from tests.reference import assert_same_rows


def _split(spark, src_root, table, dest, parts, order_col):
    """Write ``table`` as ``parts`` files in arrival order under ``dest/table``; returns the file folder."""
    df = read_table(spark, src_root, table).withColumn("__i", F.row_number().over(Window.orderBy(order_col)))
    n = df.count()
    folder = os.path.join(dest, table)
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        df.filter((F.col("__i") > lo) & (F.col("__i") <= hi)).drop("__i").coalesce(1).write.mode("overwrite").parquet(os.path.join(dest, "staging", str(k)))
    return folder


def _move_part(dest, table, k):
    staging = os.path.join(dest, "staging", str(k))
    target = os.path.join(dest, table)
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            os.replace(os.path.join(staging, name), os.path.join(target, f"part-{k:03d}.parquet"))


def _root():
    return os.path.join(data_root(), "sf0.001")


def test_score_alerts_equal_the_batch_twin_across_a_restart(spark, tmp_path):
    dest = str(tmp_path / "src")
    _split(spark, _root(), "performance_metrics", dest, 4, "recorded_at")
    vendors = VendorFeeds.from_raw(spark, _root()).vendors
    folder = str(tmp_path / "run")
    for k in range(2):
        _move_part(dest, "performance_metrics", k)
    jobs.stream_score_alerts(spark, dest, vendors, folder, max_files_per_trigger=1)
    for k in range(2, 4):
        _move_part(dest, "performance_metrics", k)
    streamed = jobs.stream_score_alerts(spark, dest, vendors, folder, max_files_per_trigger=1).toPandas()
    batch = jobs.first_alerts(jobs.score_alert_candidates(read_table(spark, _root(), "performance_metrics").dropDuplicates(["metric_id"]), vendors)).toPandas()
    batch = batch[streamed.columns]
    assert_same_rows(streamed, batch, "stream_score_alerts")


def test_period_kpis_equal_the_batch_aggregate(spark, tmp_path):
    dest = str(tmp_path / "src")
    _split(spark, _root(), "performance_metrics", dest, 3, "recorded_at")
    for k in range(3):
        _move_part(dest, "performance_metrics", k)
    streamed = jobs.stream_period_kpis(spark, dest, str(tmp_path / "run"), max_files_per_trigger=1).toPandas()
    raw = read_table(spark, _root(), "performance_metrics").dropDuplicates(["metric_id"]).toPandas()
    t = pd.to_datetime(raw["recorded_at"])
    rows = []
    for gran, start in (("day", t.dt.floor("D")), ("week", (t - pd.to_timedelta(t.dt.weekday, unit="D")).dt.floor("D"))):
        g = raw.assign(ws=start).groupby("ws").agg(readings=("metric_id", "size"), mean_score=("overall_score", "mean"), mean_on_time=("on_time_pct", "mean")).reset_index()
        g["granularity"] = gran
        g["window_end"] = g["ws"] + pd.Timedelta(days=1 if gran == "day" else 7)
        rows.append(g.rename(columns={"ws": "window_start"}))
    expected = pd.concat(rows)[streamed.columns]
    assert_same_rows(streamed, expected, "stream_period_kpis")


def test_record_sync_target_equals_canonical_financials(spark, tmp_path):
    dest = str(tmp_path / "src")
    _split(spark, _root(), "financials", dest, 3, "fin_id")
    vendors = VendorFeeds.from_raw(spark, _root()).vendors
    folder = str(tmp_path / "run")
    _move_part(dest, "financials", 2)
    jobs.stream_record_sync(spark, dest, vendors, folder, max_files_per_trigger=1)
    _move_part(dest, "financials", 0)
    _move_part(dest, "financials", 1)
    target = jobs.stream_record_sync(spark, dest, vendors, folder, max_files_per_trigger=1).toPandas()
    canonical = VendorFeeds.from_raw(spark, _root()).financials.select(*jobs.TARGET_COLUMNS).toPandas()
    assert_same_rows(target, canonical, "stream_record_sync")


def test_alert_state_stream_is_order_insensitive(spark, tmp_path):
    dest = str(tmp_path / "src")
    # Files arrive newest first: the fold must not depend on arrival order.
    _split(spark, _root(), "alert_events", dest, 3, F.col("event_id").desc())
    for k in range(3):
        _move_part(dest, "alert_events", k)
    streamed = jobs.stream_alert_state(spark, dest, str(tmp_path / "run"), max_files_per_trigger=1).toPandas()
    batch = alert_state(read_table(spark, _root(), "alert_events")).select("alert_id", "status", "acknowledged_at", "resolved_at", "notified_at").toPandas()
    assert_same_rows(streamed, batch, "stream_alert_state")


def test_a_table_may_be_a_file_or_a_folder_of_parts(spark, tmp_path):
    audits = read_table(spark, _root(), "audits")
    os.makedirs(tmp_path / "file")
    audits.repartition(3).write.parquet(str(tmp_path / "folder" / "audits.parquet"))
    audits.coalesce(1).write.parquet(str(tmp_path / "staging"))
    (part,) = (tmp_path / "staging").glob("*.parquet")
    os.link(part, tmp_path / "file" / "audits.parquet")
    for kind in ("file", "folder"):
        query = table_stream(spark, str(tmp_path / kind), "audits").writeStream.format("memory").queryName(kind).trigger(availableNow=True).start()
        run_available(query)
        assert spark.table(kind).count() == audits.count()
