"""Overlaying sources, attaching vendor attributes and deriving cost overruns."""

from __future__ import annotations

from pyspark.sql import functions as F

from procurelens.operators import intake
from procurelens.operators.alerts import alert_by_id


def test_overlay_precedence_is_per_vendor(spark):
    primary = spark.createDataFrame([(1, "p1"), (1, "p1b")], "vendor_id bigint, v string")
    fallback = spark.createDataFrame([(1, "f1", 9), (2, "f2", 8)], "vendor_id bigint, v string, extra int")
    out = sorted((r.vendor_id, r.v, r.extra) for r in intake.overlay_sources(primary, fallback).collect())
    assert out == [(1, "p1", None), (1, "p1b", None), (2, "f2", 8)]


def test_attach_vendor_drops_or_keeps_orphans(spark):
    facts = spark.createDataFrame([(1, 5.0), (99, 6.0)], "vendor_id bigint, x double")
    vendors = spark.createDataFrame([(1, "Acme", "Software")], "vendor_id bigint, vendor_name string, category string")
    assert intake.attach_vendor(facts, vendors).count() == 1
    kept = {r.vendor_id: r.vendor_name for r in intake.attach_vendor(facts, vendors, keep_orphans=True).collect()}
    assert kept == {1: "Acme", 99: None}


def test_cost_overrun_uses_the_first_planned_column(spark):
    df = spark.createDataFrame([(100.0, 80.0, 90.0)], "actual_cost double, budget double, planned_cost double")
    assert intake.cost_overrun(df).first().cost_variance == 20.0
    given = df.withColumn("cost_variance", F.lit(-1.0))
    assert intake.cost_overrun(given).first().cost_variance == -1.0


def test_alert_lookup(spark):
    state = spark.createDataFrame([(1, "active"), (2, "resolved")], "alert_id bigint, status string")
    assert [r.status for r in alert_by_id(state, 2).collect()] == ["resolved"]
    assert alert_by_id(state, 3).count() == 0
