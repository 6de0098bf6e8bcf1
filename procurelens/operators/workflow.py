"""Issue escalation, onboarding routing and workflow step analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.columns import trim_ws
from procurelens.operators.sequence import latest_by

# Response / resolution windows in hours per issue level.
ISSUE_SLA_HOURS = {"Critical": (1, 4), "High": (4, 24), "Medium": (8, 72), "Low": (24, 168)}


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c) == 1, F.lit(False))


def _impact_over(amount: int) -> Column:
    return F.coalesce(F.col("financial_impact") > amount, F.lit(False))


def issue_level() -> Column:
    """Critical / High / Medium / Low from the issue's criteria and financial impact."""
    return (
        F.when(_flag("system_outage") | _flag("compliance_breach") | _flag("safety_risk") | _impact_over(100000), "Critical")
        .when(_flag("performance_breach") | _flag("multi_stakeholder") | _impact_over(50000), "High")
        .when(_flag("single_process") | _flag("customer_impact") | _impact_over(10000), "Medium")
        .otherwise("Low")
    )


def _hours_for(level: Column, index: int) -> Column:
    expr = None
    for name, hours in ISSUE_SLA_HOURS.items():
        expr = F.when(level == name, F.lit(hours[index])) if expr is None else expr.when(level == name, F.lit(hours[index]))
    return expr.cast("int")


def with_deadlines(issues: DataFrame) -> DataFrame:
    """``issues`` with their level, response and resolution hours and deadlines."""
    hours = issues.withColumn("level", issue_level()).withColumns({"respond_hours": _hours_for(F.col("level"), 0), "resolve_hours": _hours_for(F.col("level"), 1)})
    return hours.withColumns({f"{step}_by": F.col("opened_at") + F.make_dt_interval(hours=F.col(f"{step}_hours")) for step in ("respond", "resolve")})


def issue_classification(issues: DataFrame) -> DataFrame:
    """Level, response and resolution hours and deadlines per issue."""
    return with_deadlines(issues).select("issue_id", "level", "respond_hours", "resolve_hours", "respond_by", "resolve_by")


def issue_escalations(issues: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Issues that are critical, high-impact, late in response or open over 24 hours, with a level 1-4."""
    now = F.to_timestamp(F.lit(as_of))
    rows = with_deadlines(issues)
    status = F.lower(trim_ws("status"))
    is_open = ~status.isin("resolved", "closed")
    missed = F.when(F.col("responded_at").isNotNull(), F.col("responded_at") > F.col("respond_by")).otherwise(now > F.col("respond_by"))
    over_24h = is_open & ((F.unix_micros(now) - F.unix_micros(F.col("opened_at"))) > 24 * 3600 * 1_000_000)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("level") == "Critical", F.lit("critical")),
            F.when(F.coalesce(F.col("impact_score") >= 8, F.lit(False)), F.lit("high_impact")),
            F.when(F.coalesce(missed, F.lit(False)), F.lit("response_missed")),
            F.when(F.coalesce(over_24h, F.lit(False)), F.lit("open_over_24h")),
        )
    )
    end = F.coalesce(F.col("resolved_at"), now)
    hours = (F.unix_micros(end) - F.unix_micros(F.col("opened_at"))) / 3.6e9
    level = F.when(hours < 4, 1).when(hours < 8, 2).when(hours < 24, 3).otherwise(4)
    return (
        rows.withColumn("reasons", reasons)
        .filter(F.size("reasons") > 0)
        .select("issue_id", "vendor_id", "reasons", hours.alias("hours"), level.cast("int").alias("escalation_level"))
    )


def onboarding_routing(workflow_log: DataFrame) -> DataFrame:
    """Route onboarding cases: reject below 70 screening; else negotiate >= 80, conditional >= 60 diligence."""
    steps = workflow_log.filter(F.col("workflow") == "vendor_onboarding")
    scored = steps.filter(F.col("step").isin("screening", "due_diligence"))
    latest = latest_by(scored, ["case_id", "step"], ["started_at", "run_id"], ["score"])
    scores = latest.groupBy("case_id").agg(
        F.max(F.when(F.col("step") == "screening", F.col("score"))).alias("screening_score"),
        F.max(F.when(F.col("step") == "due_diligence", F.col("score"))).alias("diligence_score"),
    )
    cases = steps.groupBy("case_id").agg(F.max("vendor_id").alias("vendor_id"))
    out = cases.join(scores, "case_id", "left")
    s, d = F.col("screening_score"), F.col("diligence_score")
    decision = (
        F.when(s.isNull(), F.lit(None))
        .when(s < 70, "reject")
        .when(d.isNull(), F.lit(None))
        .when(d >= 80, "negotiate")
        .when(d >= 60, "conditional")
        .otherwise("reject")
    )
    return out.select("case_id", "vendor_id", "screening_score", "diligence_score", decision.alias("decision"))


def workflow_metrics(workflow_log: DataFrame, step_limit_hours: float = 72.0) -> DataFrame:
    """Per workflow: cases, mean case duration, approval rate, share of steps within the time limit."""
    w = workflow_log
    dur_us = F.unix_micros("ended_at") - F.unix_micros("started_at")
    cases = w.groupBy("workflow", "case_id").agg(
        F.min("started_at").alias("__start"),
        F.max("ended_at").alias("__end"),
        F.count_if(F.col("ended_at").isNull()).alias("__open"),
    )
    case_hours = F.when(F.col("__open") == 0, (F.unix_micros("__end") - F.unix_micros("__start")) / 3.6e9)
    per_case = cases.groupBy("workflow").agg(F.count(F.lit(1)).alias("cases"), F.avg(case_hours).alias("mean_case_hours"))
    approvals = w.filter(F.col("step") == "approval")
    decided = approvals.filter(F.col("status").isin("approved", "rejected")).select("workflow", "case_id").distinct()
    last = latest_by(approvals, ["workflow", "case_id"], ["started_at", "run_id"], ["status"])
    rate = (
        decided.join(last, ["workflow", "case_id"])
        .groupBy("workflow")
        .agg((F.count_if(F.col("status") == "approved") / F.count(F.lit(1))).alias("approval_rate"))
    )
    limit_us = step_limit_hours * 3600 * 1_000_000
    steps = w.groupBy("workflow").agg(
        F.try_divide(
            F.count_if(F.col("ended_at").isNotNull() & (dur_us <= limit_us)).cast("double"),
            F.count_if(F.col("ended_at").isNotNull()).cast("double"),
        ).alias("within_limit_share")
    )
    return per_case.join(rate, "workflow", "left").join(steps, "workflow", "left").select(
        "workflow", "cases", "mean_case_hours", "approval_rate", "within_limit_share"
    )


def recent_report_runs(workflow_log: DataFrame, as_of: str = "2025-01-01 00:00:00", days: int = 30) -> DataFrame:
    """Scheduled report runs started in the last ``days`` days, newest first."""
    start = F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(days))
    return (
        workflow_log.filter((F.col("workflow") == "report_schedule") & (F.col("started_at") > start))
        .select(
            "run_id",
            F.col("case_id").alias("schedule_name"),
            F.col("step").alias("report_type"),
            F.col("started_at").alias("generation_time"),
            F.coalesce(F.col("status") == "success", F.lit(False)).alias("success"),
            F.col("detail").alias("error_message"),
        )
        .orderBy(F.col("generation_time").desc(), F.col("run_id").desc())
    )
