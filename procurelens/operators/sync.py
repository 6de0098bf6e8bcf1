"""Change capture and synchronisation: changed records, sync marks, enrichment freshness, upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.sequence import latest_by, ordered_sequence


def latest_marks(marks: DataFrame, system: str, record_type: str) -> DataFrame:
    """Latest sync time per record of one type and system, whatever its status."""
    return (
        marks.filter((F.col("system") == system) & (F.col("record_type") == record_type))
        .groupBy("record_id")
        .agg(F.max("last_sync_time").alias("last_sync"))
    )


def changed_records(records: DataFrame, marks: DataFrame, system: str, record_type: str) -> DataFrame:
    """Records (record_id, last_modified) never synced to ``system`` or modified after their latest mark."""
    last = latest_marks(marks, system, record_type)
    rows = records.join(last, "record_id", "left")
    selected = F.col("last_sync").isNull() | F.coalesce(F.col("last_modified") > F.col("last_sync"), F.lit(False))
    return rows.filter(selected).select(F.lit(record_type).alias("record_type"), "record_id", "last_modified", "last_sync")


def changed_since_sync(vendors: DataFrame, financials_raw: DataFrame, marks: DataFrame, system: str = "erp") -> DataFrame:
    """Vendor and financial records to push to ``system``."""
    vendor_records = vendors.select(F.col("vendor_id").alias("record_id"), "last_modified")
    fin_records = financials_raw.dropDuplicates(["fin_id"]).select(F.col("fin_id").alias("record_id"), "last_modified")
    return changed_records(vendor_records, marks, system, "vendor").unionByName(
        changed_records(fin_records, marks, system, "financial")
    )


def plan_sync_batches(
    vendors: DataFrame, marks: DataFrame, systems: Sequence[str], run_time: str, batch_size: int = 100
) -> DataFrame:
    """New sync marks for changed vendor records of each system, numbered into delivery batches."""
    records = vendors.select(F.col("vendor_id").alias("record_id"), "last_modified")
    # A record marked at exactly this run's time was done by it before a stop.
    at = F.to_timestamp(F.lit(run_time))
    frames = []
    for s in systems:
        done = marks.filter((F.col("system") == s) & (F.col("record_type") == "vendor") & (F.col("last_sync_time") == at)).select("record_id").distinct()
        frames.append(changed_records(records, marks, s, "vendor").join(done, "record_id", "left_anti").withColumn("system", F.lit(s)))
    changed = frames[0]
    for f in frames[1:]:
        changed = changed.unionByName(f)
    seq = ordered_sequence(changed.select("system", "record_id"), ["system"], ["record_id"], name="__n")
    return seq.select(
        "record_id",
        F.lit("vendor").alias("record_type"),
        "system",
        F.to_timestamp(F.lit(run_time)).alias("last_sync_time"),
        F.lit("success").alias("sync_status"),
        ((F.col("__n") - 1) / batch_size).cast("long").alias("batch"),
    )


def sync_status(marks: DataFrame) -> DataFrame:
    """Per system (record_type NULL) and per system and record type: last sync, marks, successes, rate."""
    g = marks.distinct().rollup("system", "record_type").agg(
        F.max("last_sync_time").alias("last_sync"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("sync_status") == "success").alias("successes"),
        F.grouping_id().alias("__gid"),
    )
    return g.filter(F.col("__gid") < 3).select(
        "system",
        "record_type",
        "last_sync",
        "records",
        "successes",
        (F.col("successes") / F.greatest(F.col("records"), F.lit(1))).alias("success_rate"),
    )


def newest_enrichment(feed: DataFrame) -> DataFrame:
    """One whole row per vendor with the greatest last_updated (ties: any one row, whole)."""
    cols = [c for c in feed.columns if c != "vendor_id"]
    return latest_by(feed, ["vendor_id"], ["last_updated"], cols)


def upsert_latest(target: DataFrame | None, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target``: per key the row with the greatest ``order`` wins (ties: any, whole)."""
    rows = updates if target is None else target.unionByName(updates)
    cols = [c for c in rows.columns if c not in keys]
    return latest_by(rows, list(keys), list(order), cols).select(*rows.columns)


def stale_enrichment(vendors: DataFrame, feed: DataFrame, as_of: str = "2025-01-01 00:00:00", days: int = 30) -> DataFrame:
    """Vendors whose newest enrichment record is missing or older than ``days`` before ``as_of``."""
    newest = feed.groupBy("vendor_id").agg(F.max("last_updated").alias("last_updated"))
    cutoff = F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(days))
    out = vendors.select("vendor_id").join(newest, "vendor_id", "left")
    return out.filter(F.col("last_updated").isNull() | (F.col("last_updated") < cutoff))
