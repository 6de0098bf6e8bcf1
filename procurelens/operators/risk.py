"""Risk analytics over canonical risk assessments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.columns import round_half_up
from procurelens.operators.scorecard import RISK_ORDER, latest_audit
from procurelens.operators.sequence import latest_by, latest_two, with_previous

COMPONENTS = ("financial", "operational", "compliance", "geopolitical", "cyber")

QUEUE_COLUMNS = (
    "vendor_id",
    "category",
    "assessment_date",
    "overall_risk",
    "financial_risk",
    "operational_risk",
    "compliance_risk",
    "risk_level",
    "mitigation_status",
    "review_priority",
    "risk_delta",
    "risk_trend",
)


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def trend_of(delta) -> F.Column:
    """worsening if delta >= 5, improving if <= -5, else (or NULL) stable."""
    return F.when(delta >= 5, "worsening").when(delta <= -5, "improving").otherwise("stable")


def risk_banding(risk: DataFrame) -> DataFrame:
    """Mean of financial, operational and compliance risk (2 dp), banded High >= 65, Medium >= 35."""
    computed = round_half_up((F.col("financial_risk") + F.col("operational_risk") + F.col("compliance_risk")) / 3, 2)
    level = F.when(computed.isNull(), F.lit(None)).when(computed >= 65, "High").when(computed >= 35, "Medium").otherwise("Low")
    out = risk.select(
        "risk_id",
        "vendor_id",
        "assessment_date",
        computed.alias("computed_risk"),
        level.alias("computed_level"),
        F.col("risk_level").alias("stored_level"),
    )
    agrees = F.coalesce(F.col("computed_level") == F.col("stored_level"), F.lit(False))
    return out.withColumn("agrees", agrees)


def risk_transitions(risk: DataFrame) -> DataFrame:
    """ESCALATED into High, IMPROVED into Low, else STABLE, against the vendor's previous assessment."""
    rows = risk.select("risk_id", "vendor_id", "assessment_date", "risk_level")
    seq = with_previous(rows, ["vendor_id"], list(RISK_ORDER), ["risk_level"])
    cur, prev = F.col("risk_level"), F.col("prev_risk_level")
    transition = (
        F.when((cur == "High") & prev.isin("Low", "Medium"), "ESCALATED")
        .when((cur == "Low") & prev.isin("High", "Medium"), "IMPROVED")
        .otherwise("STABLE")
    )
    return seq.select(
        "risk_id", "vendor_id", "assessment_date", "risk_level", prev.alias("prev_level"), transition.alias("transition")
    )


def risk_queue(
    risk: DataFrame,
    vendors: DataFrame,
    category: str | None = None,
    risk_level: str | None = None,
    mitigation_status: str | None = None,
) -> DataFrame:
    """Each vendor's latest assessment with a weighted review priority and change since the previous one.

    Returns the queue columns plus ``incident_flag`` of the latest row.
    """
    cols = [
        "overall_risk",
        "financial_risk",
        "operational_risk",
        "compliance_risk",
        "risk_level",
        "mitigation_status",
        "incident_flag",
    ]
    pair = latest_two(risk, ["vendor_id"], list(RISK_ORDER), cols)
    delta = F.col("overall_risk") - F.col("prev_overall_risk")
    priority = round_half_up(
        0.55 * _z("overall_risk") + 0.20 * _z("financial_risk") + 0.15 * _z("operational_risk") + 0.10 * _z("compliance_risk"),
        1,
    )
    q = pair.join(vendors.select("vendor_id", "category"), "vendor_id", "left").select(
        "vendor_id",
        "category",
        "assessment_date",
        *cols,
        priority.alias("review_priority"),
        delta.alias("risk_delta"),
        trend_of(delta).alias("risk_trend"),
    )
    if category is not None:
        q = q.filter(F.col("category") == category)
    if risk_level is not None:
        q = q.filter(F.col("risk_level") == risk_level)
    if mitigation_status is not None:
        q = q.filter(F.col("mitigation_status") == mitigation_status)
    return q


def risk_kpis(queue: DataFrame) -> DataFrame:
    """Vendors, High count, priority >= 45 count, mean risk and incident flags over the queue."""
    return queue.agg(
        F.count(F.lit(1)).alias("vendors"),
        F.count_if(F.col("risk_level") == "High").alias("high_vendors"),
        F.count_if(F.col("review_priority") >= 45).alias("priority_45"),
        F.avg("overall_risk").alias("mean_risk"),
        F.sum("incident_flag").cast("long").alias("incidents"),
    )


def risk_by_category(queue: DataFrame) -> DataFrame:
    """Mean current risk and vendor count per category (NULL category kept), riskiest first."""
    return (
        queue.groupBy("category")
        .agg(F.count(F.lit(1)).alias("vendors"), F.avg("overall_risk").alias("mean_risk"))
        .orderBy(F.col("mean_risk").desc_nulls_last())
    )


def risk_trend(risk: DataFrame, queue: DataFrame) -> DataFrame:
    """Per assessment date, over queued vendors: mean overall and financial risk, vendors assessed."""
    rows = risk.join(queue.select("vendor_id"), "vendor_id", "left_semi")
    return rows.groupBy("assessment_date").agg(
        F.avg("overall_risk").alias("mean_overall"),
        F.avg("financial_risk").alias("mean_financial"),
        F.count_distinct("vendor_id").alias("vendors"),
    )


def risk_components(risk: DataFrame) -> DataFrame:
    """The non-NULL components of each vendor's latest assessment, one row per component."""
    latest = latest_by(risk, ["vendor_id"], list(RISK_ORDER), [f"{c}_risk" for c in COMPONENTS] + ["assessment_date"])
    long = latest.select(
        "vendor_id",
        "assessment_date",
        F.explode(F.array(*[F.struct(F.lit(c).alias("component"), F.col(f"{c}_risk").alias("score")) for c in COMPONENTS])).alias("__c"),
    )
    return long.select("vendor_id", "__c.component", "__c.score", "assessment_date").filter(F.col("score").isNotNull())


def overdue_assessments(vendors: DataFrame, risk: DataFrame, as_of: str = "2025-01-01", days: int = 90) -> DataFrame:
    """Vendors last assessed more than ``days`` before ``as_of``, or never; most overdue first."""
    last = risk.groupBy("vendor_id").agg(F.max("assessment_date").alias("last_assessed"))
    out = vendors.select("vendor_id", "vendor_name").join(last, "vendor_id", "left")
    since = F.datediff(F.to_date(F.lit(as_of)), F.col("last_assessed"))
    return (
        out.withColumn("days_since_assessment", since.cast("int"))
        .filter(F.col("last_assessed").isNull() | (F.col("days_since_assessment") > days))
        .orderBy(F.col("days_since_assessment").desc_nulls_last(), "vendor_id")
    )


def risk_review_queue(
    profile: DataFrame, financials: DataFrame, audits: DataFrame, risk: DataFrame
) -> DataFrame:
    """Vendors ranked for review by 0.45 risk + 0.30 (100 - performance) + 0.25 (100 - compliance)."""
    priority = round_half_up(
        0.45 * _z("overall_risk") + 0.30 * (100 - _z("avg_performance")) + 0.25 * (100 - _z("compliance_score")), 1
    )
    comps = latest_by(
        risk, ["vendor_id"], list(RISK_ORDER), ["financial_risk", "operational_risk", "compliance_risk", "mitigation_status", "overall_risk"]
    )
    # The profile's overall risk is that of the latest assessments too, so they tell whether every vendor lacks one.
    all_null = comps.agg((F.count("overall_risk") == 0).alias("__all_null"))
    audit = latest_audit(audits, ["compliance_status", "next_audit_date"]).select("vendor_id", "compliance_status", "next_audit_date")
    fin = financials.groupBy("vendor_id").agg(
        F.avg("payment_days").alias("payment_days_avg"), F.sum("overdue_invoices").alias("overdue_total")
    )
    out = (
        profile.withColumn("priority_score", priority)
        .join(comps.drop("overall_risk"), "vendor_id", "left")
        .join(audit, "vendor_id", "left")
        .join(fin, "vendor_id", "left")
    )
    out = out.crossJoin(all_null)
    backfill = round_half_up(0.40 * _z("financial_risk") + 0.35 * _z("operational_risk") + 0.25 * _z("compliance_risk"), 1)
    overall = F.when(F.col("__all_null"), backfill).otherwise(F.col("overall_risk"))
    out = out.withColumn("overall_risk", overall)
    level = F.coalesce(
        F.col("risk_level"),
        F.when(F.col("overall_risk") >= 60, "High").when(F.col("overall_risk") >= 35, "Medium").when(F.col("overall_risk") < 35, "Low"),
    )
    return out.select(
        "vendor_id",
        "vendor_name",
        "priority_score",
        "overall_risk",
        level.alias("risk_level"),
        "avg_performance",
        "compliance_score",
        "financial_risk",
        "operational_risk",
        "compliance_risk",
        "mitigation_status",
        "compliance_status",
        "next_audit_date",
        "payment_days_avg",
        "overdue_total",
    )


def review_kpis(review: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Vendors, High count, compliance below the threshold or NULL, mean priority."""
    return review.agg(
        F.count(F.lit(1)).alias("vendors"),
        F.count_if(F.col("risk_level") == "High").alias("high_vendors"),
        F.count_if(F.coalesce(F.col("compliance_score") < threshold, F.lit(True))).alias("low_compliance"),
        F.avg("priority_score").alias("mean_priority"),
    )


ACTION_RULES: Sequence[tuple[str, str]] = (
    ("escalate_owner", "overall_risk >= 60"),
    ("validate_exposure", "financial_risk >= 55"),
    ("service_check", "operational_risk >= 50"),
    ("audit_evidence", "compliance_risk >= 45"),
    ("update_mitigation", "mitigation_status IN ('Monitoring', 'In Progress')"),
    ("align_owners", "escalation_flag = 1"),
    ("recovery_commitment", "sla_breach_flag = 1"),
)


def leadership_review_packs(risk: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per assessed vendor: level, trend, mitigation, latest relationship facts and up to four actions."""
    cols = ["risk_level", "overall_risk", "financial_risk", "operational_risk", "compliance_risk", "mitigation_status"]
    pair = latest_two(risk, ["vendor_id"], list(RISK_ORDER), cols)
    outcome = latest_by(
        outcomes,
        ["vendor_id"],
        ["quarter", "outcome_id"],
        ["relationship_health", "incident_count", "escalation_flag", "sla_breach_flag"],
    )
    out = pair.join(outcome, "vendor_id", "left")
    delta = F.col("overall_risk") - F.col("prev_overall_risk")
    fired = F.array_compact(
        F.array(*[F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(code)) for code, cond in ACTION_RULES])
    )
    actions = F.when(F.size(fired) == 0, F.array(F.lit("light_monitoring"))).otherwise(F.slice(fired, 1, 4))
    out = out.select(
        "vendor_id",
        "risk_level",
        "overall_risk",
        delta.alias("trend_delta"),
        trend_of(delta).alias("trend"),
        "mitigation_status",
        "relationship_health",
        "incident_count",
        actions.alias("actions"),
    )
    note = F.format_string(
        "Risk level %s (score %s), trend %s; mitigation %s; relationship %s with %s incident(s) last quarter. Actions: %s.",
        F.coalesce(F.col("risk_level"), F.lit("unrated")),
        F.coalesce(F.format_number("overall_risk", 1), F.lit("n/a")),
        F.col("trend"),
        F.coalesce(F.col("mitigation_status"), F.lit("not recorded")),
        F.coalesce(F.col("relationship_health"), F.lit("unknown")),
        F.coalesce(F.col("incident_count").cast("string"), F.lit("no recorded")),
        F.array_join("actions", ", "),
    )
    return out.withColumn("note", note)
