"""Conforming raw feeds: repeats, label spelling, quarters, quarantine and superseded rows."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from procurelens.functions.columns import canon_label, normalize_quarter, VENDOR_STATUSES
from procurelens.sources.feeds import VendorFeeds, conform_stats, distinct_in_batches, distinct_with_facts, fate_rows, write_fates
from procurelens.sources.schemas import RAW_SCHEMAS
from tests.builders import audit, fin, outcome, reading, risk, vendor, write_tables

D = dt.date


def test_quarter_labels(spark):
    labels = ["2024-Q1", "Q3-2023", " q4-2022 ", "2024-q2", "FY23", "2023Q5", "", None, "2024-Q5", "Q0-2024"]
    df = spark.createDataFrame([(x,) for x in labels], "p string")
    got = [r[0] for r in df.select(normalize_quarter("p")).collect()]
    assert got == [D(2024, 1, 1), D(2023, 7, 1), D(2022, 10, 1), D(2024, 4, 1), None, None, None, None, None, None]


def test_quarter_labels_are_matched_once_per_row(spark):
    df = spark.createDataFrame([("0000-Q1",), ("Q2-0000",), ("\tQ4-0001\n",), ("12024-Q1",), ("2024-Q1 x",)], "p string")
    quarters = df.select(normalize_quarter("p").alias("q"))
    assert [r.q for r in quarters.collect()] == [None, None, D(1, 10, 1), None, None]
    # Its two parts each read the label; there is no condition that would read it again.
    plan = quarters._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(p#") == 2 and "CASE" not in plan


def test_labels_are_trimmed_and_spelled_as_listed(spark):
    df = spark.createDataFrame([(" active ",), ("UNDER REVIEW",), ("Inactive",), ("retired",), (None,)], "s string")
    got = [r[0] for r in df.select(canon_label("s", VENDOR_STATUSES)).collect()]
    assert got == ["Active", "Under Review", "Inactive", None, None]


def _feeds(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path),
        {
            "vendor_master": [vendor(1), vendor(2, name=" Beta  ", status=" under review"), vendor(3)],
            "performance_metrics": [
                reading(10, 1, D(2024, 1, 1)),
                reading(10, 1, D(2024, 1, 1)),  # exact repeat
                reading(11, 1, D(2024, 2, 1), on_time=101.0),  # out of range
                reading(12, None, D(2024, 2, 1)),  # missing vendor
                reading(13, 99, D(2024, 2, 1)),  # unknown vendor
                reading(14, 2, D(2024, 1, 1), source="stored"),
                reading(15, 2, D(2024, 1, 1), source=" FILE "),  # file copy supersedes vendor 2's stored rows
                reading(16, 3, D(2024, 1, 1), source="other"),
            ],
            "financials": [
                fin(20, 1, "2024-Q1", modified=dt.datetime(2024, 4, 1)),
                fin(21, 1, " Q1-2024", modified=dt.datetime(2024, 5, 1)),  # restatement wins
                fin(22, 1, "FY23"),  # junk quarter
                fin(23, 2, "2024-Q1"),
                fin(23, 2, "2024-Q1"),
            ],
            "risk_assessments": [risk(30, 1, D(2024, 1, 5)), risk(31, 1, D(2024, 3, 5), fin_r=120.0), risk(32, 4, D(2024, 1, 1))],
            "audits": [audit(40, 1, D(2024, 1, 10)), audit(41, 1, None)],
            "vendor_outcomes": [outcome(50, 1, "2024-Q1"), outcome(51, 1, "bad")],
        },
    )
    return VendorFeeds.from_raw(spark, folder)


def test_conform_accounts_for_every_row(spark, tmp_path):
    feeds = _feeds(spark, tmp_path)
    stats = {r["table_name"]: r.asDict() for r in conform_stats(feeds).collect()}
    for row in stats.values():
        assert row["rows_read"] == row["repeats_dropped"] + row["quarantined"] + row["superseded"] + row["rows_kept"]
    perf = stats["performance_metrics"]
    assert (perf["rows_read"], perf["repeats_dropped"], perf["quarantined"], perf["superseded"], perf["rows_kept"]) == (8, 1, 3, 1, 3)
    f = stats["financials"]
    assert (f["repeats_dropped"], f["quarantined"], f["superseded"], f["rows_kept"]) == (1, 1, 1, 2)
    assert stats["risk_assessments"]["quarantined"] == 2
    assert stats["audits"]["quarantined"] == 1
    assert stats["vendor_outcomes"]["quarantined"] == 1


def test_canonical_rows(spark, tmp_path):
    feeds = _feeds(spark, tmp_path)
    assert sorted(r.metric_id for r in feeds.performance.collect()) == [10, 15, 16]
    assert sorted(r.fin_id for r in feeds.financials.collect()) == [21, 23]
    v2 = feeds.vendors.filter(F.col("vendor_id") == 2).first()
    assert v2.vendor_name == "Beta" and v2.status == "Under Review"
    sources = {r.metric_id: r.source for r in feeds.performance.collect()}
    assert sources[15] == "file" and sources[16] is None


def test_written_canonical_tables_match_lazy_ones(spark, tmp_path):
    from procurelens.sources.feeds import write_canonical

    feeds = _feeds(spark, tmp_path / "raw")
    out = str(tmp_path / "out")
    stats = write_canonical(feeds, out).collect()
    assert len(stats) == 6
    stored = VendorFeeds.from_canonical(spark, feeds.root, out)
    assert sorted(stored.performance.columns) == sorted(feeds.performance.columns)
    assert stored.financials.count() == feeds.financials.count()
    rows = spark.read.parquet(os.path.join(out, "rows", "performance_metrics"))
    reasons = {r.reason for r in rows.filter(F.col("fate") == "quarantined").collect()}
    assert reasons == {"on_time_pct out of range", "missing vendor_id", "unknown vendor_id"}


def test_odd_tables_keep_the_accounting_law(spark):
    from tests.conftest import data_root

    feeds = VendorFeeds.from_raw(spark, os.path.join(data_root(), "odd"))
    for row in conform_stats(feeds).collect():
        assert row.rows_read == row.repeats_dropped + row.quarantined + row.superseded + row.rows_kept


def test_jobs_follow_changed_files_and_store_only_what_they_read(spark, tmp_path):
    from procurelens.plans import analytics
    from procurelens.session import stored_files, workspace_root

    root = write_tables(spark, str(tmp_path), {"vendor_master": [vendor(1), vendor(2)], "audits": [audit(1, 1, dt.date(2024, 1, 5)), audit(2, 2, dt.date(2024, 1, 5))]})
    stored = lambda: {path.split("/canonical/")[1].split("-")[0] for path, _, _ in stored_files(spark, workspace_root(spark) + "/canonical")}
    before = stored()
    assert analytics.upcoming_audits(spark, root) is not None
    first = analytics.feeds(spark, root).audits.count()
    assert stored() - before <= {"audits", "vendor_master"}
    spark.createDataFrame([audit(1, 1, dt.date(2024, 1, 5))], RAW_SCHEMAS["audits"]).write.mode("overwrite").parquet(f"{root}/audits.parquet")
    assert (first, analytics.feeds(spark, root).audits.count()) == (2, 1)


def test_sessions_that_conform_the_same_files_at_once_share_one_result(spark, tmp_path):
    from procurelens.sources.feeds import StoredFeeds

    root = write_tables(spark, str(tmp_path), {"vendor_master": [vendor(i) for i in range(20)]})
    with ThreadPoolExecutor(4) as pool:
        paths = set(pool.map(lambda _: StoredFeeds(spark, root).rows_path("vendor_master"), range(4)))
    assert len(paths) == 1 and StoredFeeds(spark, root).vendors.count() == 20


def test_repeats_are_dropped_and_vendors_joined_in_one_shuffle_of_whole_rows(spark):
    rows = [(v, k % 50, float("nan") if k % 7 == 0 else k % 50 / 3, None if k % 5 == 0 else "x") for v in (1, 2, None) for k in range(700)]
    raw = spark.createDataFrame(rows, "vendor_id bigint, k int, value double, note string").repartition(3)
    facts = spark.createDataFrame([(1, "one"), (3, "three")], "vendor_id bigint, fact string")
    out = distinct_with_facts(raw, facts)
    expected = {(*map(repr, r), repr("one" if r[0] == 1 else None)) for r in rows}
    got = [tuple(repr(r[c]) for c in ("vendor_id", "k", "value", "note", "fact")) for r in out.collect()]
    assert len(got) == len(expected) and set(got) == expected
    plan = out._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("REPARTITION_BY_COL") == 1  # the other one deals the facts


def test_a_large_vendor_and_many_copies_are_spread_over_tasks(spark):
    one_vendor = spark.range(20000).selectExpr("7L AS vendor_id", "id", "'x' AS note")
    facts = spark.createDataFrame([(7, True)], "vendor_id bigint, known boolean")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in distinct_with_facts(one_vendor, facts, pieces=64).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 20000 and max(sizes) < 12000
    copies = spark.range(0, 20000, 1, 2).selectExpr("7L AS vendor_id", "'same' AS note")
    assert distinct_in_batches(copies).count() <= 4


def test_rows_are_stored_by_fate_without_a_sort(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = spark.range(4).selectExpr("id", "IF(id = 3, 'missing date', NULL) AS _reason", "IF(id = 3, 'quarantined', 'kept') AS _fate")
    write_fates(rows, path)
    assert sorted(spark.read.parquet(path).select("id", "fate").collect()) == [(0, "kept"), (1, "kept"), (2, "kept"), (3, "quarantined")]
    fate_rows(rows).createOrReplaceTempView("more_fates")
    spark.sql(f"CREATE TABLE stored_fates (id bigint, reason string, fate string) USING parquet PARTITIONED BY (fate) LOCATION '{path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO stored_fates SELECT id, reason, fate FROM more_fates").first()[0]
    finally:
        spark.sql("DROP TABLE stored_fates")
    assert "WriteFiles" in plan and "Sort" not in plan


def test_financial_rows_are_shuffled_whole_only_once(spark, tmp_path):
    vendors = [vendor(i) for i in range(1, 4)]
    rows = [fin(10 * v + k, v, "2024-Q1") for v in range(1, 4) for k in range(3)]
    feeds = VendorFeeds.from_raw(spark, write_tables(spark, str(tmp_path), {"vendor_master": vendors, "financials": rows + rows[:2]}))
    assert sorted(r.fin_id for r in feeds.financials.collect()) == [12, 22, 32]
    plan = feeds.annotated("financials")._jdf.queryExecution().executedPlan().toString().split("\n")
    # The other shuffles move vendors and the newest rows' ids, without measures.
    assert sum("Exchange" in line and "total_spend" in below for line, below in zip(plan, plan[1:])) == 1
