"""Duplicate vendors and tables that several writers append to (all rows are made up)."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from procurelens.operators import duplicates
from procurelens.plans.common import lasting_folder
from procurelens.session import workspace_root
from procurelens.sources.versioned import TableChanged, VersionedTable

VENDOR = "vendor_id bigint, vendor_name string, email string, phone string, source string"


def test_a_chain_by_email_then_phone_is_one_group(spark):
    rows = [(3, "Acme  Ltd", "a@x.example", "1", "primary"), (7, " acme ltd", "A@X.example ", "2", "fallback"), (5, "ACME\tLTD", "", "2", "primary"), (9, "Acme Ltd", None, None, "primary"), (1, "Other", "a@x.example", "1", "primary")]
    found = duplicates.duplicate_vendors(spark.createDataFrame(rows, VENDOR)).collect()
    assert {(r.vendor_id, r.group_id, r.group_size) for r in found} == {(3, 3, 3), (5, 3, 3), (7, 3, 3)}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    # A long chain in mixed order, and random links around it.
    chain = rng.sample(range(200), 60)
    links = list(zip(chain, chain[1:], strict=False)) + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    group = {i: i for link in links for i in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = duplicates.connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.id: r.group_id for r in found} == group and len(found) == len(group)
    assert duplicates.connected_groups(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


def test_a_merged_vendor_takes_the_first_value_that_a_member_has(spark):
    rows = [(1, "Acme", " ", "1", "fallback"), (2, "Acme", None, "1", "primary"), (3, "Acme", "b@x.example", "1", "fallback"), (4, None, None, None, "primary")]
    vendors = spark.createDataFrame(rows, VENDOR)
    survivors = duplicates.surviving_ids(vendors)
    merged = {r.vendor_id: r for r in duplicates.merged_vendors(vendors, survivors).collect()}
    assert merged[1].merged_ids == [1, 2, 3] and merged[1].email == "b@x.example" and merged[4].merged_ids == [4]
    facts = duplicates.under_surviving_ids(spark.createDataFrame([(3, "x"), (4, "y"), (99, "z"), (None, "n")], "vendor_id bigint, v string"), survivors)
    assert {(r.vendor_id, r.v) for r in facts.collect()} == {(1, "x"), (4, "y"), (99, "z"), (None, "n")}


def test_writers_at_the_same_time_lose_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit(spark.range(3))
    with ThreadPoolExecutor(6) as pool:
        versions = list(pool.map(lambda i: table.append(spark.range(10 * i, 10 * i + 2)), range(1, 7)))
    assert sorted(versions) == list(range(2, 8))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, *(10 * i + k for i in range(1, 7) for k in range(2))]
    # An append writes its own rows only.
    assert sorted(r.rows for r in table.commits().collect()) == [2] * 6 + [3]
    with pytest.raises(TableChanged):
        table.append(spark.range(1), after=3)
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda _: table.append_new(spark.range(70, 75), "id"), range(3)))
    assert table.read().where("id >= 70").count() == 5 and table.read(1).count() == 3
    table.commit(spark.range(1))
    assert table.read().count() == 1


def test_lasting_folders_are_the_same_for_the_next_session(spark):
    sc = spark.sparkContext
    before, own = lasting_folder(spark, "log", "/feeds"), sc.getCheckpointDir()
    # What a new session does with the same setting.
    sc.setCheckpointDir(own.rsplit("/", 1)[0])
    assert sc.getCheckpointDir() != own and lasting_folder(spark, "log", "/feeds") == before and before.startswith(workspace_root(spark))
