"""Alerts: folding the alert action log, statistics, inbox, digests and the daily alert run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.columns import ALERT_SEVERITIES, canon_label, round_half_up, trim_ws
from procurelens.operators.scorecard import latest_audit, latest_risk
from procurelens.operators.sequence import latest_two

STATE_COLUMNS = (
    "alert_id",
    "alert_type",
    "severity",
    "vendor_id",
    "message",
    "raised_at",
    "status",
    "acknowledged_by",
    "acknowledged_at",
    "resolved_by",
    "resolved_at",
    "resolution_notes",
    "notified_at",
    "recipients",
)


def _action() -> Column:
    return F.lower(trim_ws("action"))


def _when_action(name: str, value: Column) -> Column:
    return F.when(_action() == name, value)


def alert_state(events: DataFrame) -> DataFrame:
    """Current state of every raised alert from its (possibly out-of-order, repeated) action events.

    All folds are order-insensitive aggregates (earliest raised, latest of each
    action by (ts, event_id), union of recipients), so they combine map-side and
    any arrival order gives the same state.
    """
    ev = events.dropDuplicates(["event_id"])
    order = F.struct("ts", "event_id")
    raised = F.struct(
        "alert_type",
        canon_label("severity", ALERT_SEVERITIES).alias("severity"),
        "vendor_id",
        "message",
        F.col("ts").alias("raised_at"),
    )
    folded = ev.groupBy("alert_id").agg(
        F.min_by(raised, _when_action("raised", order)).alias("__raised"),
        F.max_by(_action(), F.when(_action().isin("acknowledged", "resolved"), order)).alias("__status"),
        F.max_by(F.struct("actor", "ts"), _when_action("acknowledged", order)).alias("__ack"),
        F.max_by(F.struct("actor", "ts", "notes"), _when_action("resolved", order)).alias("__res"),
        F.max(_when_action("notified", F.col("ts"))).alias("notified_at"),
    )
    # Recipients: exploded and de-duplicated per (alert, address) before grouping, so the
    # per-alert list holds distinct addresses only.
    recipients = (
        ev.filter(_action() == "notified")
        .select("alert_id", F.explode("recipients").alias("__to"))
        .filter(F.col("__to").isNotNull())
        .distinct()
        .groupBy("alert_id")
        .agg(F.array_sort(F.collect_list("__to")).alias("__recipients"))
    )
    out = folded.filter(F.col("__raised").isNotNull()).join(recipients, "alert_id", "left")
    return out.select(
        "alert_id",
        F.col("__raised.alert_type").alias("alert_type"),
        F.col("__raised.severity").alias("severity"),
        F.col("__raised.vendor_id").alias("vendor_id"),
        F.col("__raised.message").alias("message"),
        F.col("__raised.raised_at").alias("raised_at"),
        F.coalesce(F.col("__status"), F.lit("active")).alias("status"),
        F.col("__ack.actor").alias("acknowledged_by"),
        F.col("__ack.ts").alias("acknowledged_at"),
        F.col("__res.actor").alias("resolved_by"),
        F.col("__res.ts").alias("resolved_at"),
        F.col("__res.notes").alias("resolution_notes"),
        "notified_at",
        F.coalesce(F.col("__recipients"), F.array().cast("array<string>")).alias("recipients"),
    )


def _window(state: DataFrame, as_of: str, days: int, upper: bool = True) -> DataFrame:
    end = F.to_timestamp(F.lit(as_of))
    cond = F.col("raised_at") >= end - F.make_dt_interval(F.lit(days))
    if upper:
        cond = cond & (F.col("raised_at") <= end)
    return state.filter(cond)


def alert_statistics(state: DataFrame, as_of: str = "2025-01-01 00:00:00", days: int = 30) -> DataFrame:
    """Alerts of the last ``days`` days: totals overall and by type, severity and status; resolved %."""
    # All totals are sums over these few combinations, which are counted once and read four times.
    kinds = _window(state, as_of, days).groupBy("alert_type", "severity", "status").agg(F.count(F.lit(1)).alias("n"))

    def by(dimension: str, value: Column, *keys: str) -> DataFrame:
        totals = kinds.groupBy(*keys).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("alerts"), F.sum(F.when(F.col("status") == "resolved", F.col("n")).otherwise(0)).alias("__resolved"))
        return totals.select(F.lit(dimension).alias("dimension"), value.alias("value"), "alerts", "__resolved")

    out = by("all", F.lit(None).cast("string"))
    for dimension, key in (("type", "alert_type"), ("severity", "severity"), ("status", "status")):
        out = out.unionByName(by(dimension, F.col(key), key))
    pct = F.when(F.col("alerts") == 0, F.lit(0.0)).otherwise(round_half_up(100.0 * F.col("__resolved") / F.col("alerts"), 2))
    return out.select("dimension", "value", "alerts", pct.alias("resolved_pct"))


def alert_inbox(
    state: DataFrame,
    as_of: str = "2025-01-01 00:00:00",
    days: int = 30,
    status: str | None = "active",
    alert_type: str | None = None,
    severity: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Recent matching alerts, newest first, the first ``limit``, with the count before the limit."""
    rows = _window(state, as_of, days, upper=False)
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    if alert_type is not None:
        rows = rows.filter(F.lower("alert_type") == alert_type.lower())
    if severity is not None:
        rows = rows.filter(F.lower("severity") == severity.lower())
    total = rows.agg(F.count(F.lit(1)).alias("total_matching"))
    page = rows.orderBy(F.col("raised_at").desc(), F.col("alert_id").desc()).limit(limit)
    return page.crossJoin(total).select(
        "alert_id", "alert_type", "severity", "vendor_id", "raised_at", "status", "total_matching"
    )


def alert_digests(alerts: DataFrame, id_col: str = "alert_id", recipients_col: str = "recipients") -> DataFrame:
    """One digest per recipient (trimmed, lower-cased) listing every alert sent to it, by id."""
    pairs = (
        alerts.select(
            F.col(id_col).alias("__id"),
            "severity",
            "message",
            F.explode(recipients_col).alias("__to"),
        )
        .withColumn("recipient", F.lower(trim_ws("__to")))
        .filter(F.col("recipient").isNotNull() & (F.col("recipient") != ""))
        .dropDuplicates(["recipient", "__id"])
    )
    line = F.struct(
        F.col("__id").alias("id"),
        F.format_string("- [%s] alert %s: %s", F.coalesce("severity", F.lit("unrated")), F.col("__id").cast("string"), F.coalesce("message", F.lit("(no message)"))).alias("line"),
    )
    grouped = pairs.groupBy("recipient").agg(F.array_sort(F.collect_list(line)).alias("__lines"))
    header = F.format_string("Vendor alert digest for %s: %d alert(s)", F.col("recipient"), F.size("__lines"))
    return grouped.select(
        "recipient",
        F.size("__lines").cast("long").alias("alerts"),
        F.transform("__lines", lambda x: x["id"]).alias("alert_ids"),
        F.concat_ws("\n", header, F.array_join(F.transform("__lines", lambda x: x["line"]), "\n")).alias("message"),
    )


def system_alerts(
    scorecard: DataFrame,
    risk: DataFrame,
    audits: DataFrame,
    as_of: str = "2025-01-01",
    limit: int = 20,
    due_days: int = 30,
) -> DataFrame:
    """The daily alert run: performance, high-risk and audit-due alerts, at most ``limit`` of each."""
    d = F.to_date(F.lit(as_of))
    created = F.to_timestamp(F.lit(as_of))

    def ident(kind: str) -> Column:
        return F.substring(F.sha2(F.concat_ws("|", F.lit(kind), F.col("vendor_id").cast("string"), F.lit(as_of)), 256), 1, 16)

    p = F.col("avg_performance")
    perf = (
        scorecard.filter(p.isNull() | (p < 70))
        .orderBy("vendor_id")
        .limit(limit)
        .select(
            ident("performance").alias("alert_id"),
            F.lit("performance").alias("alert_type"),
            "vendor_id",
            F.when(p < 60, "High").otherwise("Medium").alias("severity"),
            p.alias("metric_value"),
            F.lit(None).cast("date").alias("due_date"),
        )
    )
    high = (
        latest_risk(risk, ["risk_level", "overall_risk"])
        .filter(F.col("risk_level") == "High")
        .orderBy(F.col("overall_risk").desc_nulls_last(), "vendor_id")
        .limit(limit)
        .select(
            ident("risk").alias("alert_id"),
            F.lit("risk").alias("alert_type"),
            "vendor_id",
            F.lit("High").alias("severity"),
            F.col("overall_risk").alias("metric_value"),
            F.lit(None).cast("date").alias("due_date"),
        )
    )
    due = (
        latest_audit(audits, ["audit_score", "next_audit_date"])
        .filter(F.col("next_audit_date") <= F.date_add(d, due_days))
        .orderBy(F.col("audit_score").asc_nulls_last(), "vendor_id")
        .limit(limit)
        .select(
            ident("compliance").alias("alert_id"),
            F.lit("compliance").alias("alert_type"),
            "vendor_id",
            F.lit("Medium").alias("severity"),
            F.col("audit_score").alias("metric_value"),
            F.col("next_audit_date").alias("due_date"),
        )
    )
    return perf.unionByName(high).unionByName(due).withColumn("created_at", created)


DEFAULT_ROUTING: Mapping[str, Sequence[str]] = {
    "performance": ("vendor-performance@procurement.example",),
    "risk": ("risk-office@procurement.example",),
    "compliance": ("compliance-team@procurement.example",),
}


def route_alerts(alerts: DataFrame, routing: Mapping[str, Sequence[str]] = DEFAULT_ROUTING) -> DataFrame:
    """Attach recipients to alerts by alert type (a small configured routing table)."""
    spark = alerts.sparkSession
    table = spark.createDataFrame([(k, list(v)) for k, v in routing.items()], "alert_type string, recipients array<string>")
    return alerts.join(F.broadcast(table), "alert_type", "left").withColumn(
        "message",
        F.format_string(
            "%s alert for vendor %s (value %s)",
            F.col("alert_type"),
            F.col("vendor_id").cast("string"),
            F.coalesce(F.format_number("metric_value", 1), F.lit("n/a")),
        ),
    )


METRIC_SPECS = (
    ("performance", "overall_score", 70.0, ("metric_date", "metric_id"), False),
    ("compliance", "audit_score", 70.0, ("audit_date", "compliance_id"), False),
    ("risk", "overall_risk", 60.0, ("assessment_date", "risk_id"), True),
)


def metric_change_alerts(performance: DataFrame, audits: DataFrame, risk: DataFrame) -> DataFrame:
    """Per vendor and metric: current vs previous value, % change, gap beyond threshold and severity."""
    sources = {"performance": performance, "compliance": audits, "risk": risk}
    frames = []
    for metric, col, threshold, order, higher_is_bad in METRIC_SPECS:
        rows = sources[metric].filter(F.col(col).isNotNull()).select("vendor_id", col, *order)
        pair = latest_two(rows, ["vendor_id"], list(order), [col])
        frames.append(
            pair.select(
                "vendor_id",
                F.lit(metric).alias("metric"),
                F.col(col).alias("current_value"),
                F.col(f"prev_{col}").alias("previous_value"),
                F.lit(threshold).alias("threshold"),
                F.lit(higher_is_bad).alias("__higher_bad"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    cur, prev, thr = F.col("current_value"), F.col("previous_value"), F.col("threshold")
    change = (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.when(cur == 0, F.lit(0.0)).otherwise(F.lit(100.0)))
        .otherwise(round_half_up(100 * (cur - prev) / prev, 1))
    )
    beyond = F.when(F.col("__higher_bad"), cur - thr).otherwise(thr - cur)
    gap = F.when(thr == 0, F.lit(0.0)).when(beyond > 0, 100 * beyond / thr).otherwise(F.lit(0.0))
    out = out.withColumn("change_pct", change).withColumn("gap_pct", gap)
    adverse = F.when(F.col("__higher_bad"), -F.col("change_pct")).otherwise(F.col("change_pct"))
    g = F.col("gap_pct")
    severity = (
        F.when(F.coalesce(adverse <= -20, F.lit(False)) | (g > 30), "critical")
        .when(F.coalesce(adverse <= -10, F.lit(False)) | (g > 10), "warning")
        .otherwise("info")
    )
    window = F.when(severity == "critical", "immediate").when(severity == "warning", "48 hours").otherwise("this week")
    return out.select(
        "vendor_id", "metric", "current_value", "previous_value", "threshold", "change_pct", "gap_pct",
        severity.alias("severity"), window.alias("action_window"),
    )


def alert_by_id(state: DataFrame, alert_id: int) -> DataFrame:
    """One alert's current state (empty when the id is unknown)."""
    return state.filter(F.col("alert_id") == F.lit(int(alert_id)))
