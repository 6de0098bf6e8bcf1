"""Operators in a row over one table whose extra columns clash with names that they use inside (all rows are made up)."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from procurelens.llm import credentials, decontamination, line_dedup, near_duplicates, toxicity
from procurelens.llm.common import unused_name

CLASHING = ["toxicity", "removed_lines", "_key", "_blocks", "_first_id", "_listed_id", "_stays", "_rows", "_found_id", "_text", "text_key", "doc", "gone", "mark", "first_id", "fp", "n", "words"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.randrange(500)) for _ in range(n))


def test_extra_columns_may_have_any_name(spark):
    passage = prose(1, 20)
    texts = [f"{prose(2, 40)}\n{passage}", f"{passage}\n{prose(3, 40)}", prose(4, 50), prose(4, 50), prose(5, 60), "", None]
    docs = spark.createDataFrame([(i, t, *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)], "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING))
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, prose(5, 60))], "item_id long, text string")
    score, removed = unused_name(docs, "toxicity"), unused_name(docs, "removed_lines")
    kept = toxicity.with_scores(docs, toxicity.train(docs, labels), score).where(F.col(score) < 0.5).drop(score)
    edited = line_dedup.remove_repeated_passages(kept, removed=removed).where(F.col(removed) < 1000).drop(removed)
    left = decontamination.drop_contaminated(near_duplicates.drop_near_duplicates(edited), items)
    assert left.columns == docs.columns
    rows = {r.doc_id: r for r in left.collect()}
    assert {i: r.text for i, r in rows.items()} == {0: texts[0], 1: prose(3, 40), 2: texts[2], 3: ""} and all(r[c] == f"{c}{i}" for i, r in rows.items() for c in CLASHING)


def test_items_that_begin_alike_take_seconds(spark):
    start = prose(0, 12)
    items = [f"{start} {prose(100 + i, 10 + i % 40)}" for i in range(2000)]
    docs = spark.createDataFrame([(i, f"{prose(i + 5000, 5)} {items[i] if i < 20 else start} {prose(i + 6000, 60)}") for i in range(300)], "doc_id long, text string")
    begun = time.monotonic()
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(i, i) for i in range(20)} and time.monotonic() - begun < 60


def test_shingles_in_turns_give_the_same_items(spark, monkeypatch):
    items = [prose(i, 30) for i in range(20)]
    docs = spark.createDataFrame([(i, f"{prose(i + 50, 9)} {items[i % 20]} {prose(i + 90, 9)}") for i in range(40)], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "MOST_SENT", 100)
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert Counter((r.doc_id, r.item_id, r.first_word) for r in found) == Counter((i, i % 20, 9) for i in range(40))


def test_endpoints_match_the_pattern_and_take_linear_time():
    pattern = re.compile(r"""(?a)\b[a-z][a-z0-9+.-]*://[^\s"'<>]+""")
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "-", "9", "://", " ", "é", "B", "http", '"', "_"]) for _ in range(rng.randrange(30))) for _ in range(3000)]
    for text in texts:
        assert credentials.endpoints(text) == [(m.start(), m.end(), "endpoint") for m in pattern.finditer(text)]
    begun = time.monotonic()
    credentials.scan("a-" * 500_000 + "://x", 200)
    assert time.monotonic() - begun < 10
