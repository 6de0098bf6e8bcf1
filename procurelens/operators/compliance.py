"""Audit and compliance analytics over canonical audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.scorecard import latest_audit


def audit_status_labels(audits: DataFrame) -> DataFrame:
    """Status derived from the score (Compliant >= 80, Under Review >= 65) beside the stored one."""
    s = F.col("audit_score")
    derived = F.when(s.isNull(), F.lit(None)).when(s >= 80, "Compliant").when(s >= 65, "Under Review").otherwise("Non-Compliant")
    out = audits.select(
        "compliance_id", "vendor_id", "audit_score", derived.alias("derived_status"), F.col("compliance_status").alias("stored_status")
    )
    mismatch = F.coalesce(F.col("derived_status") != F.col("stored_status"), F.lit(False))
    return out.withColumn("mismatch", mismatch)


def compliance_kpis(audits: DataFrame) -> DataFrame:
    """Over each vendor's latest audit: vendors audited, Compliant, Non-Compliant, mean score."""
    latest = latest_audit(audits, ["audit_score", "compliance_status"])
    return latest.agg(
        F.count(F.lit(1)).alias("vendors"),
        F.count_if(F.col("compliance_status") == "Compliant").alias("compliant"),
        F.count_if(F.col("compliance_status") == "Non-Compliant").alias("non_compliant"),
        F.avg("audit_score").alias("mean_score"),
    )


def upcoming_audits(audits: DataFrame, as_of: str = "2025-01-01", days: int = 90) -> DataFrame:
    """Vendors whose next audit (from the latest audit) is due by ``as_of + days``, overdue included."""
    d = F.to_date(F.lit(as_of))
    latest = latest_audit(audits, ["audit_date", "audit_score", "next_audit_date"])
    return (
        latest.filter(F.col("next_audit_date") <= F.date_add(d, days))
        .select(
            "vendor_id",
            "audit_date",
            "audit_score",
            "next_audit_date",
            F.datediff("next_audit_date", d).cast("int").alias("days_until"),
        )
        .orderBy("next_audit_date", "vendor_id")
    )


def certification_coverage(audits: DataFrame) -> DataFrame:
    """Vendors per certification named in their latest audit, and the share of audited vendors holding it.

    Certifications are comma-joined in the feed; names are split, trimmed and
    de-duplicated per vendor before counting.
    """
    latest = latest_audit(audits, ["certifications"])
    audited = latest.agg(F.count(F.lit(1)).alias("__audited"))
    names = latest.select(
        "vendor_id", F.explode(F.split(F.coalesce(F.col("certifications"), F.lit("")), ",")).alias("__c")
    ).select("vendor_id", F.regexp_replace("__c", r"^\s+|\s+$", "").alias("certification"))
    held = names.filter(F.col("certification") != "").distinct()
    counts = held.groupBy("certification").agg(F.count(F.lit(1)).alias("vendors"))
    return counts.crossJoin(audited).select(
        "certification", "vendors", (F.lit(100.0) * F.col("vendors") / F.col("__audited")).alias("share_pct")
    )
