"""Ranked search of documents for the words of a set of queries.

Every document is a vector with one number for each query term that it holds,
the term's impact.  Vectors are looked at in buckets of falling length.  By the
inequality of Cauchy and Schwarz no document of a bucket can score more than the
query's length times the bucket's greatest, so a bucket below a query's 50th
best score so far is passed over.  Inside a bucket the query's weightiest terms
are added up first and the same inequality bounds the rest; only documents that
can still get into the list are scored, exactly and in integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from procurelens.llm.common import blocks, map_texts, read_terms, stored
from procurelens.session import ship_with_tasks

#: Query terms that a task holds at once, about; more queries are searched for in turns.
TERMS_AT_ONCE = 1_000_000
#: Documents that are ranked first, about, to know early what a score must reach.
FIRST_LOOK = 5_000
#: Terms of documents that a task compares at once, and documents in a bucket.
BLOCK = 4_000_000
BUCKET = 2_048
#: The part of a query's squared length that is added up before documents are given up.
FOCUS = 0.8
#: Stands for a missing document id while sorting.
NO_ID = np.iinfo(np.int64).max


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times): each document's number of terms, and how often it holds which of the numbered ones."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def compute(texts: list[str | None]) -> dict[str, list]:
        known = sent.value
        size, terms, times = [], [], []
        for text in texts:
            words = read_terms(text)
            held = Counter(map(known.get, words))
            held.pop(None, None)
            size.append(len(words))
            terms.append(list(held))
            times.append(list(held.values()))
        return {"n": size, "terms": terms, "times": times}

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), compute, "n long, terms array<int>, times array<long>")


def weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """The weight of terms that ``holding`` of all ``documents`` have."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


class Best:
    """The best documents of every query so far."""

    def __init__(self, start: np.ndarray, count: int):
        self.limit, self.count = start.copy(), count
        self.scores = [np.empty(0, np.int64)] * len(start)
        self.ids = [np.empty(0, np.int64)] * len(start)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        order = np.lexsort((ids, -scores))[: self.count]
        self.scores[query], self.ids[query] = scores[order], ids[order]
        if len(order) == self.count:
            self.limit[query] = max(self.limit[query], scores[order[-1]])


def search_bucket(best: Best, ids: np.ndarray, length: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, queries: list[tuple]) -> None:
    """Add the documents of one bucket to ``best``; ``rows`` says which of them each term and impact belongs to."""
    order = np.argsort(terms, kind="stable")
    rows, terms, impacts = rows[order], terms[order], impacts[order]
    for number, (wanted, weight, focus, size, rest) in enumerate(queries):
        # One more than the limit's rounding can hide.
        limit = best.limit[number] * (1 - 1e-9) - 1
        if size * length.max() < limit:
            continue
        a, b = np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, side="right")

        def places(part: slice) -> tuple[np.ndarray, np.ndarray]:
            held = b[part] - a[part]
            starts = np.repeat(a[part] - np.cumsum(held) + held, held)
            return starts + np.arange(held.sum()), np.repeat(weight[part], held)

        at, factor = places(slice(0, focus))
        score, mass = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        np.add.at(score, rows[at], factor * impacts[at])
        np.add.at(mass, rows[at], impacts[at].astype(np.float64) ** 2)
        possible = score + rest * np.sqrt(np.maximum(length**2 - mass, 0)) >= limit
        if not possible.any():
            continue
        at, factor = places(slice(focus, len(wanted)))
        kept = possible[rows[at]]
        np.add.at(score, rows[at[kept]], factor[kept] * impacts[at[kept]])
        found = np.flatnonzero(possible & (score > 0) & (score >= best.limit[number]))
        if len(found):
            best.add(number, score[found], ids[found])


def search(vectors: DataFrame, items: list[tuple[int, np.ndarray]], weight: np.ndarray, documents: int, total: int, start: np.ndarray, count: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each task for every item, all that reach ``start`` and the overall lists among them."""
    ship_with_tasks(__name__)
    queries = []
    for terms in items:
        terms = terms[np.argsort(-weight[terms], kind="stable")]
        squares = np.cumsum(weight[terms].astype(np.float64) ** 2)
        whole = squares[-1] if len(terms) else 0.0
        focus = int(np.searchsorted(squares, FOCUS * whole)) + 1
        queries.append((terms, weight[terms], focus, whole**0.5, max(0.0, whole - squares[min(focus, len(terms)) - 1]) ** 0.5 if len(terms) else 0.0))
    sent = vectors.sparkSession.sparkContext.broadcast((queries, start))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, start = sent.value
        best = Best(start, count)
        for batch in batches:
            held = np.diff(batch.column("terms").offsets.to_numpy())
            for a, b in blocks(held.tolist(), BLOCK):
                part = batch.slice(a, b - a)
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                size = part.column("n").to_numpy()
                rows = np.repeat(np.arange(b - a), held[a:b])
                terms, times = (part.column(c).flatten().to_numpy() for c in ("terms", "times"))
                typical = 50 + 50 * size * documents // total
                impacts = 1_000_000_000 * times // (1000 * times + 20 * typical[rows])
                length = np.sqrt(np.bincount(rows, impacts.astype(np.float64) ** 2, minlength=b - a))
                place = np.empty(b - a, np.int64)
                order = np.argsort(-length, kind="stable")
                place[order] = np.arange(b - a)
                for first in range(0, b - a, BUCKET):
                    members = order[first : first + BUCKET]
                    inside = (place[rows] >= first) & (place[rows] < first + BUCKET)
                    search_bucket(best, ids[members], length[members], place[rows[inside]] - first, terms[inside], impacts[inside], queries)
        for number, (scores, ids) in enumerate(zip(best.scores, best.ids, strict=True)):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item long, doc_id long, score long")


def ranked(found: DataFrame, key: str, count: int) -> DataFrame:
    """``found`` with ``rank``: the ``count`` highest scores of each ``key``, equal ones by ``doc_id``."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def search_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``count`` best documents for the words of each item.

    A term is a run of letters and digits, all characters outside ASCII among
    them, with A-Z in lower case.  A term weighs more the fewer documents hold it,
    and counts for less with each repetition and in long documents.  Only scores
    above 0 are listed, equal ones by ``doc_id`` with NULL last.

    Each row of ``docs`` is a document, also where ids or texts repeat.  Rows of
    ``items`` with the same id, NULL included, are one item with the terms of all.
    NULL and empty texts have no terms: such documents don't count and such
    items find nothing.  Other columns are not read.
    """
    spark = docs.sparkSession
    split = map_texts(items, lambda texts: {"terms": [list(set(read_terms(t))) for t in texts]}, "terms array<binary>", keep=("item_id",))
    split = stored(split.select("item_id", F.explode("terms").alias("term")).distinct(), "item-terms")
    turns = -(-split.count() // TERMS_AT_ONCE)
    out = spark.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for turn in range(turns):
        # About TERMS_AT_ONCE terms, whatever the number of items.
        part = split.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()
        numbers = {term: i for i, term in enumerate(sorted({bytes(t) for r in part for t in r.terms}))}
        vectors = stored(term_vectors(docs, numbers), "term-vectors")
        documents, total, rows = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        if not documents:
            break
        least = vectors.agg(F.percentile_approx(F.size("terms"), max(0.0, 1 - FIRST_LOOK / rows))).first()[0]
        holding = np.zeros(len(numbers), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row["term"]] = row["count"]
        weight = weights(documents, holding)
        wanted = [np.array([numbers[bytes(t)] for t in r.terms], np.int64) for r in part]
        # The 50th best of any documents is a score that the 50th best of all reaches.
        longest = vectors.where(F.size("terms") >= least)
        first = ranked(search(longest, wanted, weight, documents, total, np.zeros(len(part), np.int64), count), "item", count)
        start = np.zeros(len(part), np.int64)
        for row in first.where(F.col("rank") == count).select("item", "score").collect():
            start[row["item"]] = row["score"]
        found = ranked(search(vectors, wanted, weight, documents, total, start, count), "item", count)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(part)], split.select(F.lit(0).cast("long").alias("item"), "item_id").schema)
        out = out.unionByName(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return out
