"""Streaming jobs over a folder of raw tables, each run to completion (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.plans.common import feeds, job_folder
from procurelens.streaming import jobs


def stream_score_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the readings and keep one performance alert per vendor, day and severity."""
    return jobs.stream_score_alerts(spark, root, feeds(spark, root).vendors, job_folder(spark, "stream_score_alerts"))


def stream_period_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Stream the readings into daily and weekly KPI windows of arrival time."""
    return jobs.stream_period_kpis(spark, root, job_folder(spark, "stream_period_kpis"))


def stream_record_sync(spark: SparkSession, root: str) -> DataFrame:
    """Stream financial changes into a vendor-quarter target, newest change winning."""
    return jobs.stream_record_sync(spark, root, feeds(spark, root).vendors, job_folder(spark, "stream_record_sync"))


def stream_alert_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream alert actions into each alert's current status."""
    return jobs.stream_alert_state(spark, root, job_folder(spark, "stream_alert_state"))
