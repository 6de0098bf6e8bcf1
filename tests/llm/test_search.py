"""Ranked search, nearest vectors and spelling variants against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from procurelens.llm import lexical, nearest, spelling

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: Extra columns with names that the operators use inside.
EXTRA = "terms string, n long, item long, score long, rank int, key string, cell int, unit string, id long, word string"
NONE = (None,) * 10


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_documents(texts, items, count):
    terms = [Counter(TERM.findall(lowered(t))) for t in texts]
    documents, total = sum(map(bool, terms)), sum(t.total() for t in terms)
    holding = Counter(t for c in terms for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, held in enumerate(terms):
            typical = 50 + 50 * held.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 20 * typical)) for t in set(TERM.findall(lowered(text))))
            scores.append((-score, i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count]) if s < 0}
    return out


def test_ranked_documents_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "日本", "x-y", "A1"]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(64)], k=rng.randrange(1, 60))) for _ in range(300)]
    texts += [texts[0], texts[0], "", None, "!?", "w1 " * 20000]
    items = [(i, " ".join(rng.sample(words, 8))) for i in range(12)] + [(20, None), (21, ""), (22, "unknown"), (None, "w3 ärger")]
    docs = spark.createDataFrame([(i, t, *NONE) for i, t in enumerate(texts)], "doc_id long, text string, " + EXTRA)
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for name, value in (("BUCKET", 16), ("FIRST_LOOK", 20), ("TERMS_AT_ONCE", 40)):
        monkeypatch.setattr(lexical, name, value)
    found = lexical.search_documents(docs, benchmark, 10).collect()
    assert {(r.item_id, r.rank, r.doc_id, r.score) for r in found} == best_documents(texts, items, 10)
    assert len(found) == len({(r.item_id, r.rank) for r in found})


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in lexical.search_documents(docs, items).orderBy("rank").collect()] == [(1, 1), (2, None)]
    assert lexical.search_documents(docs.limit(0), items).isEmpty() and lexical.search_documents(docs, items.limit(0)).isEmpty()


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, *NONE) for i, v in rows], "vec_id long, embedding array<double>, " + EXTRA)


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16)).repeat(75, axis=0) + 0.4 * rng.normal(size=(3000, 16))
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    found = {}
    for r in nearest.nearest_vectors(vectors(spark, enumerate(points.tolist())), spelling.F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 3000, 50):
        near = units @ units[q]
        near[q] = -2
        got = [found[q][rank] for rank in range(1, 6)]
        assert all(abs(near[i] - s) < 1e-12 for i, s in got) and [s for _, s in got] == sorted((s for _, s in got), reverse=True)
        hits += len({i for i, _ in got} & set(np.argsort(-near)[:5].tolist()))
    assert len(found) == 60 and hits >= 0.9 * 300


def test_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0, 2.0]) for i in range(0, 120)] + [(200, [2e200, 1e200, 0.0]), (300, [0.0, 0.0, -1e-300])]
    odd = [(400, None), (401, [0.0, 0.0, 0.0]), (402, [1.0, None, 1.0]), (403, [float("nan"), 1.0, 1.0]), (404, [float("inf"), 1.0, 1.0]), (405, []), (406, [1.0, 2.0]), (None, [1.0, 2.0, 2.0]), (5, [1.0, 2.0, 2.0])]
    asked = nearest.F.col("vec_id").isin(0, 3, 110, 200, 400, 401, 406)
    found = {}
    for r in nearest.nearest_vectors(vectors(spark, rows + odd), asked, 3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {0: [1, 2, 3], 3: [0, 1, 2], 110: [0, 1, 2], 200: [0, 1, 2]}
    few = nearest.nearest_vectors(vectors(spark, rows[-2:]), asked, 3).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in few] == [(200, 1, 300, 0.0)]
    assert nearest.nearest_vectors(vectors(spark, odd[:4]), asked).isEmpty()


def test_variants_match_brute_force(spark):
    rng = random.Random(4)
    count = Counter({"bookkeeper": 700, "bokkeeper": 60, "bookeeper": 90, "boooookkeeper": 5, "élèveé": 50, "élèvee": 5, "a" * 5000: 30, "a" * 5001: 5})
    for _ in range(300):
        count["".join(rng.choice("abc") for _ in range(rng.randrange(3, 8)))] += rng.choice([1, 5, 9, 40, 300])
    texts = [f"{word.title() if word.isascii() else word}。" * n for word, n in count.items()] + ["", None, "12 _ Δ"]
    docs = spark.createDataFrame([(t, *NONE) for t in texts], "text string, " + EXTRA)
    kept = {w: n for w, n in count.items() if len(w) >= 4 and n >= 5}
    letters = "abceéèkloprvs"

    def near(word):
        cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        if len(word) > 100:
            return {w for w in kept if w[:50] == word[:50]} - {word}
        return {w for a, b in cut for w in (a + b[1:], *(a + c + b[1:] for c in letters), *(a + c + b for c in letters)) if w in kept} - {word}

    found = {r.word: r for r in spelling.spelling_variants(docs, 4).collect()}
    assert found.keys() == kept.keys()
    for word, row in found.items():
        form = min(near(word), key=lambda w: (-kept[w], w), default=None)
        form = form if form and kept[form] >= 5 * kept[word] else None
        assert (row.n, row.n_near, row.form, row.form_n) == (kept[word], len(near(word)), form, kept.get(form))
        assert row.root == (found[form].root if form else word)
    assert spelling.spelling_variants(docs.limit(0)).isEmpty()
