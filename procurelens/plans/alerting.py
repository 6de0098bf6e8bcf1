"""Alert jobs: state of the alert log, statistics, inbox, digests and the daily alert run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import alerts, reviews, scorecard
from procurelens.plans.common import AS_OF, feeds, job_folder, sub, write_and_read
from procurelens.sources.feeds import read_table

AS_OF_TS = "2025-01-01 00:00:00"


def _state(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_state(read_table(spark, root, "alert_events"))


def alert_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every raised alert, folded from the alert action log."""
    return _state(spark, root)


def alert_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised in the 30 days before the reference date, counted overall and by type, severity and status, with the share resolved."""
    return alerts.alert_statistics(_state(spark, root), AS_OF_TS, 30)


def alert_inbox(spark: SparkSession, root: str) -> DataFrame:
    """The alert list: active alerts of the last 30 days, newest first, the first 50, each with the count before the limit."""
    return alerts.alert_inbox(_state(spark, root), AS_OF_TS, 30, status="active", limit=50)


def alert_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests per recipient, written to the outbox table."""
    digests = alerts.alert_digests(_state(spark, root))
    return write_and_read(digests, sub(job_folder(spark, "alert_digests"), "outbox"))


def system_alert_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Raise the day's alerts, append them to the alert store and write per-recipient digests."""
    f = feeds(spark, root)
    card = scorecard.vendor_scorecard(f.vendors, f.performance, f.risk)
    raised = alerts.system_alerts(card, f.risk, f.audits, AS_OF, 20)
    folder = job_folder(spark, "system_alert_run")
    store = store or sub(folder, "alert_store")
    # The store is partitioned by run date; re-running a day overwrites only that day.
    staged = raised.withColumn("run_date", F.to_date(F.lit(AS_OF)))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(store)
    stored = spark.read.schema(staged.schema).parquet(store).filter(F.col("run_date") == F.to_date(F.lit(AS_OF))).drop("run_date")
    alerts.alert_digests(alerts.route_alerts(stored)).write.mode("overwrite").parquet(sub(folder, "digests"))
    return stored.select("alert_id", "alert_type", "vendor_id", "severity", "metric_value", "due_date", "created_at")


def metric_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Latest against previous value per vendor for performance, compliance and risk, with change, gap to threshold and severity."""
    f = feeds(spark, root)
    return alerts.metric_change_alerts(f.performance, f.audits, f.risk)


def alert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How often each kind of alert was followed by trouble with the vendor."""
    return reviews.alert_outcomes(_state(spark, root), feeds(spark, root).outcomes)
