"""Data intake: validating new vendors and readings, partial updates, contacts for sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.columns import VENDOR_CATEGORIES, VENDOR_STATUSES, canon_label, round_half_up, trim_ws
from procurelens.operators.sequence import latest_by, ordered_sequence


def validate_new_vendors(requests: DataFrame, existing: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Accept or reject new-vendor requests; accepted ones get defaults and fresh ids above the current maximum.

    ``requests`` carries ``request_id`` and the vendor columns.  Ids are assigned
    as max(existing vendor_id) + rank by (trimmed name, request_id).
    """
    name, cat = trim_ws("vendor_name"), trim_ws("category")
    reason = F.when(name.isNull() | (name == ""), "missing name").when(cat.isNull() | (cat == ""), "missing category")
    checked = requests.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    accepted = checked.filter(F.col("accepted")).withColumn("__name", name)
    ranked = ordered_sequence(accepted, [], ["__name", "request_id"], name="__rank")
    top = existing.agg(F.max("vendor_id").alias("__max"))
    ranked = ranked.crossJoin(top)

    def text(c: str, default: str):
        return F.coalesce(trim_ws(c), F.lit(default))

    good = ranked.select(
        "request_id",
        F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reason"),
        (F.col("__max") + F.col("__rank")).cast("long").alias("new_vendor_id"),
        F.col("__name").alias("vendor_name"),
        trim_ws("category").alias("category"),
        text("status", "Active").alias("status"),
        text("risk_level", "Low").alias("risk_level"),
        F.coalesce(F.col("contract_value"), F.lit(0).cast("decimal(18,2)")).alias("contract_value"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        text("country", "USA").alias("country"),
        F.coalesce(F.col("start_date"), F.to_date(F.lit(as_of))).alias("start_date"),
        text("email", "").alias("email"),
        text("phone", "").alias("phone"),
        "end_date",
    )
    bad = checked.filter(~F.col("accepted")).select(
        "request_id",
        "accepted",
        "reason",
        F.lit(None).cast("long").alias("new_vendor_id"),
        "vendor_name",
        "category",
        "status",
        "risk_level",
        "contract_value",
        "rating",
        "country",
        "start_date",
        "email",
        "phone",
        "end_date",
    )
    return good.unionByName(bad)


def score_reading(on_time, quality, defect):
    """Overall score of a reading: 0.4 on-time + 0.4 quality + 0.2 (100 - 10 defect), 2 dp, not clamped."""
    return round_half_up(0.4 * on_time + 0.4 * quality + 0.2 * (100 - 10 * defect), 2)


def validate_readings(submissions: DataFrame, vendors: DataFrame) -> DataFrame:
    """Accepted/rejected performance submissions; accepted ones get zero-filled metrics and a derived score."""
    subs = submissions.dropDuplicates(["metric_id"]).join(vendors.select("vendor_id", F.lit(True).alias("__known")), "vendor_id", "left")
    reason = (
        F.when(F.col("vendor_id").isNull(), "missing vendor_id")
        .when(F.col("__known").isNull(), "unknown vendor_id")
        .when(F.col("metric_date").isNull(), "missing metric_date")
    )
    on_time = F.coalesce(F.col("on_time_pct"), F.lit(0.0))
    defect = F.coalesce(F.col("defect_rate_pct"), F.lit(0.0))
    quality = F.coalesce(F.col("quality_score"), F.lit(0.0))
    return subs.select(
        "metric_id",
        "vendor_id",
        "metric_date",
        on_time.alias("on_time_pct"),
        defect.alias("defect_rate_pct"),
        quality.alias("quality_score"),
        score_reading(on_time, quality, defect).alias("overall_score"),
        reason.alias("reason"),
    )


def review_status_patches(workflow_log: DataFrame) -> DataFrame:
    """Status patches decided by performance reviews: approved -> Active, rejected -> Under Review."""
    decided = workflow_log.filter(
        (F.col("workflow") == "performance_review") & (F.col("step") == "approval") & F.col("status").isin("approved", "rejected")
    ).filter(F.col("vendor_id").isNotNull())
    # NULL ended_at sorts oldest: struct ordering puts NULL first.
    latest = latest_by(decided, ["vendor_id"], ["ended_at", "run_id"], ["status"])
    return latest.select(
        "vendor_id", F.when(F.col("status") == "approved", "Active").otherwise("Under Review").alias("new_status")
    )


def patch_vendor_status(vendors_raw: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply status patches by vendor id. Returns (patched vendors, patches for unknown vendor ids)."""
    known = vendors_raw.select("vendor_id")
    unknown = patches.join(known, "vendor_id", "left_anti")
    patched = vendors_raw.join(patches, "vendor_id", "left").select(
        *[c for c in vendors_raw.columns if c != "status"],
        F.coalesce(F.col("new_status"), canon_label("status", VENDOR_STATUSES)).alias("status"),
        F.col("new_status").isNotNull().alias("patched"),
    )
    return patched, unknown


def vendor_contacts(vendors_raw: DataFrame) -> DataFrame:
    """Vendors with an email, as contact records keyed ``vendor_<id>``."""
    email = trim_ws("email")
    return vendors_raw.filter(email.isNotNull() & (email != "")).select(
        F.concat(F.lit("vendor_"), F.col("vendor_id").cast("string")).alias("contact_key"),
        "vendor_id",
        trim_ws("vendor_name").alias("name"),
        email.alias("email"),
        "phone",
        canon_label("category", VENDOR_CATEGORIES).alias("company_category"),
    )


def overlay_sources(primary: DataFrame, fallback: DataFrame, key: str = "vendor_id") -> DataFrame:
    """All primary rows plus fallback rows of keys absent from the primary (precedence per key, not per row).

    Columns missing on either side are filled with NULL.
    """
    missing = fallback.join(primary.select(key).distinct(), key, "left_anti")
    return primary.unionByName(missing, allowMissingColumns=True)


def attach_vendor(fact: DataFrame, vendors: DataFrame, keep_orphans: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with the vendor's name and master category (and ``extra`` vendor columns).

    Inner join drops rows of unknown vendors; ``keep_orphans`` keeps them with NULL
    vendor attributes.  The vendor side is one row per vendor, so the join is
    many-to-one on ``vendor_id``.
    """
    side = vendors.select("vendor_id", "vendor_name", F.col("category").alias("vendor_category"), *extra)
    return fact.join(side, "vendor_id", "left" if keep_orphans else "inner")


def cost_overrun(df: DataFrame, actual: str = "actual_cost", planned: tuple[str, ...] = ("contract_value", "budget", "planned_cost")) -> DataFrame:
    """Adds ``cost_variance``: the table's own variance column if it has one, else actual minus the first planned column present."""
    if "cost_variance" in df.columns:
        return df
    for col in planned:
        if col in df.columns and actual in df.columns:
            return df.withColumn("cost_variance", F.col(actual) - F.col(col))
    return df.withColumn("cost_variance", F.lit(None).cast("double"))
