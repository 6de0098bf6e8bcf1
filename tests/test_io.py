"""Sources and sinks: CSV intake, exports, versioned replaces, snapshots, profiling and search."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from procurelens.operators import intake
from procurelens.plans import operations
from procurelens.sources import files
from procurelens.sources.feeds import read_table
from procurelens.sources.schemas import APPLICATION_SCHEMAS, RAW_SCHEMAS
from procurelens.sources.versioned import VersionedTable
from tests.builders import reading, vendor, write_tables
from tests.conftest import data_root


def test_csv_aliases_are_conformed(spark, tmp_path):
    path = tmp_path / "vendors.csv"
    path.write_text("ID,Name,Category,Contact_Email,rating,unknown\n7,Acme,Software,a@x.example,4.5,z\n8,Beta,Freight,,not-a-number,y\n")
    df = files.read_csv(spark, str(path), "vendor_master")
    rows = {r.vendor_id: r for r in df.collect()}
    assert rows[7].vendor_name == "Acme" and rows[7].email == "a@x.example" and rows[7].rating == 4.5
    assert rows[8].rating is None and rows[8].status is None
    assert df.columns[0] == "vendor_id" and "unknown" not in df.columns
    assert files.read_csv(spark, str(tmp_path / "absent.csv"), "vendor_master").count() == 0


def test_first_available_source_wins(spark, tmp_path):
    empty = tmp_path / "empty.csv"
    empty.write_text("vendor_id,vendor_name\n")
    good = tmp_path / "good.json"
    good.write_text('{"vendor_id": 3, "vendor_name": "Gamma"}\n')
    df = files.read_first_available(spark, [str(tmp_path / "missing.csv"), str(empty), str(good)], "vendor_master")
    assert [(r.vendor_id, r.vendor_name) for r in df.collect()] == [(3, "Gamma")]


def test_exports_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, None, 2.5), (2, "b", None)], "id bigint, name string, score double")
    files.export_json(df, str(tmp_path / "j"))
    text = "".join(open(os.path.join(tmp_path / "j", f)).read() for f in os.listdir(tmp_path / "j") if f.endswith(".json"))
    assert '"name":null' in text
    files.export_csv(df, str(tmp_path / "c"), {"id": "Vendor ID"})
    back = spark.read.option("header", True).csv(str(tmp_path / "c"))
    assert back.columns[0] == "Vendor ID" and back.count() == 2


def test_versioned_replace_is_atomic_and_repeatable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id bigint, v string")
    v1 = table.commit(first)
    v2 = table.commit(first)
    assert (v1, v2) == (1, 2)
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    assert [r.rows for r in table.commits().orderBy("version").collect()] == [3, 3]


def test_snapshot_detects_changes(spark, tmp_path):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id bigint, v string")
    b = spark.createDataFrame([(5, 1.5)], "k bigint, w double")
    path = str(tmp_path / "snap")
    manifest = {r.table_name: r for r in files.snapshot_tables({"a": a, "b": b}, path).collect()}
    assert manifest["a"].row_count == 3
    again = files.table_fingerprint(a.repartition(3).orderBy(F.desc("id")), "a").first()
    assert again.content_hash == manifest["a"].content_hash
    swapped = spark.createDataFrame([(1, None), (2, "x"), (1, "x")], "id bigint, v string")
    assert files.table_fingerprint(swapped, "a").first().content_hash != manifest["a"].content_hash
    spark.createDataFrame([(5, 1.6)], "k bigint, w double").write.mode("overwrite").parquet(os.path.join(path, "b"))
    spark.createDataFrame([(1,)], "z bigint").write.mode("overwrite").parquet(os.path.join(path, "c"))
    status = {r.table_name: r.status for r in files.verify_snapshot(spark, path, ["a", "b", "c", "d"]).collect()}
    assert status == {"a": "ok", "b": "changed", "c": "extra"}


def test_describe_matches_pandas(spark):
    root = os.path.join(data_root(), "odd")
    out = {r.column_name: r for r in files.describe_table(read_table(spark, root, "vendor_master")).collect()}
    pdf = pd.read_parquet(os.path.join(root, "vendor_master.parquet"))
    rating = pdf["rating"].dropna()
    assert out["rating"].non_null == len(rating)
    assert np.isclose(out["rating"].std, rating.std(ddof=1))
    assert np.isclose(out["rating"].q1, np.quantile(rating, 0.25))
    status = pdf["status"].dropna()
    counts = status.value_counts()
    top = sorted(counts[counts == counts.max()].index)[0]
    assert out["status"].distinct == status.nunique() and out["status"].mode == top and out["status"].mode_count == counts.max()


def test_search_ignores_the_case_of_the_text(spark):
    df = read_table(spark, os.path.join(data_root(), "sf0.001"), "vendor_master")
    assert files.search_rows(df, "FREIGHT").count() == files.search_rows(df, "freight").count() > 0
    assert files.search_rows(df, ".*").count() == 0


def test_new_vendor_requests(spark):
    rows = [vendor(10, name="Zed"), vendor(11, name="  "), vendor(12, category=None), vendor(13, name="Able", status=None, value=None)]
    existing = spark.createDataFrame(rows, RAW_SCHEMAS["vendor_master"])
    out = {r.request_id: r for r in intake.validate_new_vendors(existing.withColumnRenamed("vendor_id", "request_id"), existing).collect()}
    assert out[11].reason == "missing name" and out[12].reason == "missing category" and out[11].new_vendor_id is None
    assert out[13].new_vendor_id == 14 and out[10].new_vendor_id == 15
    assert out[13].status == "Active" and float(out[13].contract_value) == 0.0


def _sync_tables(spark, folder):
    early, late = dt.datetime(2024, 6, 1), dt.datetime(2025, 2, 1)
    return write_tables(spark, folder, {"vendor_master": [vendor(i, modified=late if i == 1 else early) for i in range(1, 251)]})


def _marks(df):
    return sorted((r.record_id, r.system) for r in df.collect())


def test_sync_run_repeats_nothing_and_loses_nothing(spark, tmp_path):
    root, folder = _sync_tables(spark, str(tmp_path / "feeds")), str(tmp_path / "sync")
    first = _marks(operations.record_sync_run(spark, root, folder))
    assert first == sorted((i, s) for i in range(1, 251) for s in ("erp", "crm"))
    assert _marks(operations.record_sync_run(spark, root, folder)) == first
    assert spark.read.parquet(f"{folder}/outbox").count() == 500
    # A later run selects the record that changed after its mark.
    assert _marks(operations.record_sync_run(spark, root, folder, "2025-01-02 00:00:00")) == [(1, "crm"), (1, "erp")]


def test_sync_run_resumes_after_a_stop(spark, tmp_path):
    root = _sync_tables(spark, str(tmp_path / "feeds"))
    whole = _marks(operations.record_sync_run(spark, root, str(tmp_path / "whole"), batches_per_commit=1))
    folder = tmp_path / "stopped"
    # What a run leaves that stopped after delivering the last group and before marking it.
    shutil.copytree(tmp_path / "whole" / "outbox", folder / "outbox")
    shutil.copytree(tmp_path / "whole" / "new_marks", folder / "new_marks", ignore=shutil.ignore_patterns("part=3"))
    assert _marks(operations.record_sync_run(spark, root, str(folder), batches_per_commit=1)) == whole
    assert spark.read.parquet(str(folder / "outbox")).count() == len(whole)


def test_appending_twice_repeats_no_id(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "feeds"), {"vendor_master": [vendor(1), vendor(2, name="Bolt")], "performance_metrics": [reading(5, 1, dt.date(2024, 1, 1))]})
    target = str(tmp_path / "target")
    for _ in range(2):
        operations.append_new_vendors(spark, root, target)
        operations.append_performance_rows(spark, root, target)
    ids = [r.vendor_id for r in VersionedTable(spark, f"{target}/vendors").read().collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6]
    assert VersionedTable(spark, f"{target}/performance").read().count() == 1


def test_null_array_elements_change_the_fingerprint(spark):
    frames = [spark.createDataFrame([(v,)], "a array<string>") for v in (["x"], ["x", None], [], [None], None)]
    assert len({files.table_fingerprint(f, "t").first().content_hash for f in frames}) == 5


def test_overlay_keeps_the_primary_row_whole(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {"vendor_master": [vendor(1, email=None)]})
    rows = [(i, "Stored", "s@x.example", None, None, "Active", None, None, None, None, None) for i in (1, 2)]
    spark.createDataFrame(rows, APPLICATION_SCHEMAS["stored_vendors"]).write.mode("overwrite").parquet(f"{root}/stored_vendors.parquet")
    out = {r.vendor_id: r for r in operations.vendor_overlay(spark, root).collect()}
    assert out[1].source == "primary" and out[1].email is None
    assert out[2].source == "fallback" and out[2].vendor_name == "Stored" and len(out) == 2


def test_data_health_counts_rows(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"vendor_master": [vendor(1), vendor(1)]})
    out = {r.dataset: r for r in files.data_health(spark, {"vendor_master": os.path.join(folder, "vendor_master.parquet"), "audits": os.path.join(folder, "audits.parquet")}).collect()}
    assert out["vendor_master"].rows == 2 and not out["vendor_master"].is_empty
    assert out["audits"].rows == 0 and out["audits"].is_empty
    assert out["vendor_master"].size_bytes > 0 and isinstance(out["vendor_master"].last_update, dt.datetime)
