"""Streaming jobs; each mirrors a batch job and equals it on the same input.

Every sink is idempotent per micro-batch (partition ``batch_id`` overwritten on
replay) and every query keeps its progress in a checkpoint folder, so a restart
resumes without losing or repeating work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.columns import ALERT_SEVERITIES, canon_label, normalize_quarter, trim_ws
from procurelens.operators.intake import score_reading
from procurelens.operators.sequence import latest_by
from procurelens.streaming.common import PartitionedTarget, read_batches, run_available, table_stream, write_batch

ALERT_KEYS = ("vendor_id", "metric_date", "severity")


# Scored readings -> performance alerts -------------------------------------------------


def score_alert_candidates(readings: DataFrame, vendor_ids: DataFrame) -> DataFrame:
    """Known-vendor readings scored (NULL metrics as 0) that qualify for a performance alert."""
    known = readings.join(vendor_ids.select("vendor_id"), "vendor_id")
    score = score_reading(
        F.coalesce(F.col("on_time_pct"), F.lit(0.0)),
        F.coalesce(F.col("quality_score"), F.lit(0.0)),
        F.coalesce(F.col("defect_rate_pct"), F.lit(0.0)),
    )
    scored = known.withColumn("score", score).filter(F.col("score") < 70)
    return scored.select(
        "vendor_id",
        "metric_date",
        F.when(F.col("score") < 60, "High").otherwise("Medium").alias("severity"),
        "score",
        "metric_id",
        "recorded_at",
    )


def first_alerts(candidates: DataFrame) -> DataFrame:
    """One alert per (vendor, day, severity): its earliest qualifying reading by (recorded_at, metric_id)."""
    first = candidates.groupBy(*ALERT_KEYS).agg(
        F.min(F.struct("recorded_at", "metric_id", "score")).alias("__f")
    )
    return first.select(
        *ALERT_KEYS,
        F.col("__f.score").alias("score"),
        F.col("__f.metric_id").alias("first_metric_id"),
        F.col("__f.recorded_at").alias("first_recorded_at"),
    )


ALERTS = "vendor_id bigint, metric_date date, severity string, score double, first_metric_id bigint, first_recorded_at timestamp"


def earliest_alerts(alerts: DataFrame) -> DataFrame:
    """Of several alerts for one vendor, day and severity, the one with the earliest reading."""
    renamed = alerts.withColumnsRenamed({"first_metric_id": "metric_id", "first_recorded_at": "recorded_at"})
    return first_alerts(renamed)


def stream_score_alerts(spark: SparkSession, source: str, vendors: DataFrame, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving readings and keep one alert per vendor, day and severity in the alert store.

    An earlier reading that arrives in a later batch takes its alert over.
    """
    month = F.coalesce(F.date_format("metric_date", "yyyy-MM"), F.lit("none"))
    store = PartitionedTarget(spark, os.path.join(folder, "alert_store"), ALERTS, month)
    readings = table_stream(spark, source, "performance_metrics", max_files_per_trigger)
    candidates = score_alert_candidates(readings, vendors)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.update(first_alerts(batch), batch_id, earliest_alerts)

    query = (
        candidates.writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return store.read()


# Period KPIs over arrival time -----------------------------------------------------------

DAILY = "window_start timestamp, readings bigint, scores bigint, score_sum double, on_times bigint, on_time_sum double"


def stream_period_kpis(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily and weekly (Monday-start) tumbling-window KPIs of readings by arrival time.

    One stream keeps the days' sums and counts; the weeks add up their days.
    """
    sink_path = os.path.join(folder, "daily")
    readings = (
        table_stream(spark, source, "performance_metrics", max_files_per_trigger)
        .withWatermark("recorded_at", "1 hour")
        .dropDuplicates(["metric_id", "recorded_at"])
    )
    daily = readings.groupBy(F.window("recorded_at", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("overall_score").alias("scores"),
        F.sum("overall_score").alias("score_sum"),
        F.count("on_time_pct").alias("on_times"),
        F.sum("on_time_pct").alias("on_time_sum"),
    )

    sums = ["readings", "scores", "score_sum", "on_times", "on_time_sum"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("day.start").alias("window_start"), *sums), sink_path, batch_id)

    query = (
        daily.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    # Update mode re-emits a window whenever it changes: its newest emission is final.
    days = latest_by(read_batches(spark, sink_path, DAILY), ["window_start"], ["batch_id"], sums)
    period = F.explode(F.array(
        F.struct(F.lit("day").alias("granularity"), F.col("window_start").alias("start"), F.expr("window_start + interval 1 day").alias("end")),
        F.struct(F.lit("week").alias("granularity"), F.date_trunc("week", "window_start").alias("start"), F.expr("date_trunc('week', window_start) + interval 7 days").alias("end")),
    ))
    return days.select(period.alias("period"), *sums).groupBy("period").agg(*[F.sum(c).alias(c) for c in sums]).select(
        "period.granularity",
        F.col("period.start").alias("window_start"),
        F.col("period.end").alias("window_end"),
        "readings",
        F.try_divide("score_sum", "scores").alias("mean_score"),
        F.try_divide("on_time_sum", "on_times").alias("mean_on_time"),
    )


# Financial change stream -> vendor-quarter target -----------------------------------------

TARGET_COLUMNS = ("vendor_id", "quarter", "fin_id", "total_spend", "cost_savings", "last_modified")


def newest_per_quarter(rows: DataFrame) -> DataFrame:
    """Per (vendor, quarter) the row with the latest last_modified, then greatest fin_id."""
    return latest_by(rows, ["vendor_id", "quarter"], ["last_modified", "fin_id"], ["fin_id", "total_spend", "cost_savings", "last_modified"]).select(
        *TARGET_COLUMNS
    )


TARGET = "vendor_id bigint, quarter date, fin_id bigint, total_spend decimal(18,2), cost_savings decimal(18,2), last_modified timestamp"


def stream_record_sync(spark: SparkSession, source: str, vendors: DataFrame, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert financial changes into a target keyed by vendor and quarter; newest change wins.

    A micro-batch rewrites only the quarters in which something changed.
    """
    target = PartitionedTarget(spark, os.path.join(folder, "target"), TARGET, F.col("quarter").cast("string"))
    changes = table_stream(spark, source, "financials", max_files_per_trigger)
    valid = changes.withColumn("quarter", normalize_quarter("period")).join(vendors.select("vendor_id"), "vendor_id").filter(
        F.col("quarter").isNotNull()
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        target.update(batch.select(*TARGET_COLUMNS), batch_id, newest_per_quarter)

    query = valid.writeStream.foreachBatch(sink).option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start()
    run_available(query)
    return target.read()


# Alert action events -> alert state -------------------------------------------------------


def fold_alert_events(events: DataFrame) -> DataFrame:
    """Order-insensitive fold of alert events per alert (works on a stream or a static table)."""
    action = F.lower(trim_ws("action"))
    order = F.struct("ts", "event_id")
    ev = events.select("*", F.explode_outer("recipients").alias("__to"))
    return ev.groupBy("alert_id").agg(
        F.min_by(F.struct("ts", canon_label("severity", ALERT_SEVERITIES).alias("severity")), F.when(action == "raised", order)).alias("__raised"),
        F.max_by(action, F.when(action.isin("acknowledged", "resolved"), order)).alias("__status"),
        F.max(F.when(action == "acknowledged", order)).alias("__ack"),
        F.max(F.when(action == "resolved", order)).alias("__res"),
        F.max(F.when(action == "notified", F.col("ts"))).alias("notified_at"),
    )


def stream_alert_state(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain every alert's status as action events arrive in any order, repeats included."""
    sink_path = os.path.join(folder, "state")
    events = table_stream(spark, source, "alert_events", max_files_per_trigger)
    folded = fold_alert_events(events).select(
        "alert_id",
        F.col("__raised.ts").alias("raised_at"),
        F.coalesce(F.col("__status"), F.lit("active")).alias("status"),
        F.col("__ack.ts").alias("acknowledged_at"),
        F.col("__res.ts").alias("resolved_at"),
        "notified_at",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_path, batch_id)

    query = (
        folded.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    stored = read_batches(
        spark, sink_path, "alert_id bigint, raised_at timestamp, status string, acknowledged_at timestamp, resolved_at timestamp, notified_at timestamp"
    )
    latest = latest_by(stored, ["alert_id"], ["batch_id"], ["raised_at", "status", "acknowledged_at", "resolved_at", "notified_at"])
    return latest.filter(F.col("raised_at").isNotNull()).select("alert_id", "status", "acknowledged_at", "resolved_at", "notified_at")
