"""Operational jobs: conforming feeds, intake, updates, sync, backups, dataset health, workflows."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import duplicates, intake, reviews, sync, workflow
from procurelens.plans.common import AS_OF, feeds, job_folder, lasting_folder, sub, write_and_read
from procurelens.session import path_exists
from procurelens.sources import files
from procurelens.sources.feeds import StoredFeeds, VendorFeeds, read_table, table_path, write_canonical, written_stats
from procurelens.sources.schemas import ALL_TABLES
from procurelens.sources.versioned import TableChanged, VersionedTable

AS_OF_TS = "2025-01-01 00:00:00"


def conform_vendor_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write canonical and quarantined rows of the six feeds; returns the row accounting.

    Without ``out`` this fills the canonical store that every other job reads;
    with ``out`` the rows are written there.
    """
    store = feeds(spark, root)
    if out is None and isinstance(store, StoredFeeds):
        store.store_all()
        return written_stats(store)
    return write_canonical(VendorFeeds.from_raw(spark, root), out or job_folder(spark, "conform_vendor_feeds"))


def import_replace_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the stored vendor table with the delivered file as a new committed version."""
    table = VersionedTable(spark, target or sub(job_folder(spark, "import_replace_table"), "vendor_master"))
    delivered = read_table(spark, root, "vendor_master")
    version = table.commit(delivered, note="import vendor_master")
    return table.read(version)


def append_new_vendors(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Re-submit every vendor as a new request; append accepted ones and write rejects with reasons.

    New ids start above those of the table that the vendors go to.  If another
    writer adds vendors meanwhile, the ids are given out again.
    """
    existing = read_table(spark, root, "vendor_master")
    requests = existing.withColumnRenamed("vendor_id", "request_id")
    folder = target or job_folder(spark, "vendor_table")
    table = VersionedTable(spark, sub(folder, "vendors"))
    if table.current_version() is None:
        with suppress(TableChanged):
            table.commit(existing, note="delivered vendors", after=0)
    while True:
        seen = table.current_version()
        checked = write_and_read(intake.validate_new_vendors(requests, table.read(seen), AS_OF), sub(job_folder(spark, "append_new_vendors"), "requests"))
        accepted = checked.filter(F.col("accepted")).select(
            F.col("new_vendor_id").alias("vendor_id"),
            *[c for c in existing.columns if c not in ("vendor_id", "last_modified")],
            F.lit(None).cast("timestamp").alias("last_modified"),
        )
        with suppress(TableChanged):
            table.append(accepted.select(*existing.columns), note="append new vendors", after=seen)
            break
    checked.filter(~F.col("accepted")).write.mode("overwrite").parquet(sub(folder, "rejected_requests"))
    return checked.select(
        "request_id", "accepted", "reason", "new_vendor_id", "vendor_name", "category", "status",
        "risk_level", "contract_value", "rating", "country", "start_date",
    )


def append_performance_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate submitted readings; append accepted ones (derived score) and report rejected ones.

    A reading that the target already holds is not appended again.
    """
    f = feeds(spark, root)
    checked = intake.validate_readings(read_table(spark, root, "performance_metrics"), f.vendors)
    folder = target or job_folder(spark, "append_performance_rows")
    checked = write_and_read(checked, sub(job_folder(spark, "append_performance_rows"), "submissions"))
    accepted = checked.filter(F.col("reason").isNull()).drop("reason")
    VersionedTable(spark, sub(folder, "performance")).append_new(accepted, "metric_id", note="submitted readings")
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(sub(folder, "rejected"))
    return accepted


def patch_vendor_status(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply review decisions to vendor status; write the patched table as a new version."""
    vendors = read_table(spark, root, "vendor_master")
    patches = intake.review_status_patches(read_table(spark, root, "workflow_log"))
    patched, unknown = intake.patch_vendor_status(vendors, patches)
    folder = target or job_folder(spark, "patch_vendor_status")
    table = VersionedTable(spark, sub(folder, "vendors"))
    version = table.commit(patched, note="review status patches")
    unknown.write.mode("overwrite").parquet(sub(folder, "unknown_vendor_patches"))
    return table.read(version).select("vendor_id", "status", "patched")


def refresh_enrichment(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the enrichment feed into the enrichment table (newest record per vendor), as a new version."""
    table = VersionedTable(spark, target or sub(job_folder(spark, "refresh_enrichment"), "enrichment"))
    merged = sync.upsert_latest(table.read(), read_table(spark, root, "enrichment_feed"), ["vendor_id"], ["last_updated"])
    version = table.commit(merged, note="enrichment refresh")
    return table.read(version)


def stale_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Vendors whose newest third-party enrichment is missing or older than 30 days."""
    f = feeds(spark, root)
    return sync.stale_enrichment(f.vendors, read_table(spark, root, "enrichment_feed"), AS_OF_TS, 30)


def changed_since_sync(spark: SparkSession, root: str) -> DataFrame:
    """Vendor and financial records never synced to the ERP or modified after their latest mark."""
    f = feeds(spark, root)
    return sync.changed_since_sync(f.vendors, read_table(spark, root, "financials"), read_table(spark, root, "sync_marks"), "erp")


def record_sync_run(
    spark: SparkSession, root: str, folder: str | None = None, run_time: str = AS_OF_TS, batches_per_commit: int = 1000
) -> DataFrame:
    """Push changed vendors to erp and crm in batches of 100 and record sync marks; returns this run's marks.

    Batches are delivered in groups.  A group goes to its own partition of the
    outbox and then to the same partition of the marks, which commits it.  After
    a stop the first uncommitted group is planned again and replaces what it had
    delivered; a later run selects against all marks, old and new.  ``folder`` is
    a lasting one, by default in the shared workspace.
    """
    folder = folder or lasting_folder(spark, "record_sync_run", root)
    outbox, new_marks = sub(folder, "outbox"), sub(folder, "new_marks")
    schema = "record_id long, record_type string, system string, last_sync_time timestamp, sync_status string, batch long, run string, part int"

    def committed() -> DataFrame:
        return spark.read.schema(schema).parquet(new_marks) if path_exists(spark, new_marks) else spark.createDataFrame([], schema)

    run = run_time.replace(" ", "T").replace(":", "")
    vendors, old = feeds(spark, root).vendors, read_table(spark, root, "sync_marks")
    marks = old.unionByName(committed().drop("batch", "run", "part"), allowMissingColumns=True)
    plan = write_and_read(sync.plan_sync_batches(vendors, marks, ["erp", "crm"], run_time, 100), sub(job_folder(spark, "sync_plan"), "plan"))
    first = (committed().filter(F.col("run") == run).agg(F.max("part")).first()[0] or 0) + 1
    last_batch = plan.agg(F.max("batch")).first()[0]
    for group in range(0 if last_batch is None else last_batch // batches_per_commit + 1):
        low = group * batches_per_commit
        rows = plan.filter(F.col("batch").between(low, low + batches_per_commit - 1))
        rows = rows.withColumn("run", F.lit(run)).withColumn("part", F.lit(first + group))
        for path, out in ((outbox, rows.join(vendors.withColumnRenamed("vendor_id", "record_id"), "record_id")), (new_marks, rows)):
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "part").parquet(path)
    VersionedTable(spark, sub(folder, "sync_marks")).commit(old.unionByName(committed().drop("batch", "run", "part"), allowMissingColumns=True), note="sync run")
    return committed().filter(F.col("run") == run).select("record_id", "record_type", "system", "last_sync_time", "sync_status")


def sync_status(spark: SparkSession, root: str) -> DataFrame:
    """Sync health per system and per system and record type."""
    return sync.sync_status(read_table(spark, root, "sync_marks"))


VENDOR_TABLES = ALL_TABLES


def table_snapshot(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Compressed copies of all vendor tables with a manifest of row counts and content fingerprints."""
    tables = {name: read_table(spark, root, name) for name in VENDOR_TABLES}
    return files.snapshot_tables(tables, path or job_folder(spark, "table_snapshot"))


def snapshot_verification(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the tables, then verify every copy against the manifest."""
    path = job_folder(spark, "snapshot_verification")
    table_snapshot(spark, root, path)
    return files.verify_snapshot(spark, path)


def data_health(spark: SparkSession, root: str) -> DataFrame:
    """Rows, size, location and last update per table, flagging empty tables."""
    return files.data_health(spark, {name: table_path(root, name) for name in VENDOR_TABLES})


def describe_table(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the vendor master."""
    return files.describe_table(read_table(spark, root, "vendor_master"))


def search_rows(spark: SparkSession, root: str, text: str = "freight") -> DataFrame:
    """Vendor master rows where any column contains the search text, ignoring case."""
    return files.search_rows(read_table(spark, root, "vendor_master"), text)


def vendor_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Vendors with an email as contact records keyed vendor_<id>."""
    return intake.vendor_contacts(read_table(spark, root, "vendor_master"))


def issue_classification(spark: SparkSession, root: str) -> DataFrame:
    """Level, response and resolution deadlines per issue."""
    return workflow.issue_classification(read_table(spark, root, "issue_tickets"))


def issue_escalations(spark: SparkSession, root: str) -> DataFrame:
    """Issues to escalate with their reasons and escalation level."""
    return workflow.issue_escalations(read_table(spark, root, "issue_tickets"), AS_OF_TS)


def onboarding_routing(spark: SparkSession, root: str) -> DataFrame:
    """Decision per onboarding case from its screening and due-diligence scores."""
    return workflow.onboarding_routing(read_table(spark, root, "workflow_log"))


def workflow_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per workflow: cases, mean case duration, approval rate and share of steps within 72 hours."""
    return workflow.workflow_metrics(read_table(spark, root, "workflow_log"), 72.0)


def recent_report_runs(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled report runs of the last 30 days, newest first."""
    return workflow.recent_report_runs(read_table(spark, root, "workflow_log"), AS_OF_TS, 30)


def vendor_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Every vendor of the delivered master, and the stored vendors that it lacks, each as its source has it."""
    columns = ["vendor_id", "vendor_name", "email", "phone", "category", "status", "risk_level", "contract_value", "rating", "join_date", "country", "source"]
    primary = read_table(spark, root, "vendor_master").withColumnRenamed("start_date", "join_date").withColumn("source", F.lit("primary"))
    fallback = read_table(spark, root, "stored_vendors").withColumnRenamed("name", "vendor_name").withColumn("source", F.lit("fallback"))
    return intake.overlay_sources(primary.select(columns), fallback.select(columns))


def duplicate_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendors registered more than once, in the delivered master or the stored table, by group."""
    return duplicates.duplicate_vendors(vendor_overlay(spark, root))


FACT_TABLES = ("performance_metrics", "financials", "risk_assessments", "audits", "vendor_outcomes")


def merge_duplicate_vendors(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge each group of duplicates into one vendor; writes the merged list, the fact tables under the surviving ids, and a map of ids."""
    folder = target or job_folder(spark, "merge_duplicate_vendors")
    vendors = vendor_overlay(spark, root)
    survivors = write_and_read(duplicates.surviving_ids(vendors), sub(folder, "surviving_ids"))
    moved = {name: write_and_read(duplicates.under_surviving_ids(read_table(spark, root, name).distinct(), survivors), sub(folder, name)) for name in FACT_TABLES}
    counts = duplicates.fact_counts({name: read_table(spark, root, name) for name in moved}).join(survivors, "vendor_id").groupBy("surviving_id").agg(F.sum("fact_rows").alias("fact_rows"))
    merged = duplicates.merged_vendors(vendors, survivors).join(counts.withColumnRenamed("surviving_id", "vendor_id"), "vendor_id", "left").drop("source")
    columns = ["vendor_id", "merged_ids", "vendor_name", "email", "phone", "category", "status", "risk_level", "contract_value", "rating", "join_date", "country"]
    return write_and_read(merged.select(*columns, F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows")), sub(folder, "vendors"))


def shadowed_vendor_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fields in which the stored vendor table disagrees with the delivered master that hides it."""
    fields = ["vendor_id", "vendor_name", "email", "phone", "category", "status", "risk_level", "contract_value", "rating", "join_date", "country"]
    delivered = read_table(spark, root, "vendor_master").withColumnRenamed("start_date", "join_date")
    stored = read_table(spark, root, "stored_vendors").withColumnRenamed("name", "vendor_name")
    return duplicates.shadowed_edits(delivered.select(fields), stored.select(fields))


def review_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each performance review with its vendor's mean score in the 90 days before and after."""
    f = feeds(spark, root)
    cases = reviews.review_cases(read_table(spark, root, "workflow_log")).join(f.vendors.select("vendor_id").distinct(), "vendor_id", "left_semi")
    out = reviews.review_impact(cases, f.performance)
    return out.select("case_id", "vendor_id", "decision", "opened_on", "closed_on", "score_before", "score_after", "improvement_pct", "target_met")


def issue_sla_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly service report on issues by severity level."""
    return reviews.issue_sla_report(read_table(spark, root, "issue_tickets"), AS_OF_TS)
