"""Nearest vectors by cosine, found with an inverted multi-index.

The two halves of every vector are quantised separately, so a few hundred
centroids a half make a fine grid of cells.  A search walks the pairs of
centroids by the sum of their two distances, with a heap, until the cells it has
met hold enough vectors, and ranks those vectors by their exact cosine.  How
many are enough is measured: for a few vectors the true neighbours are found by
comparing them with all others, and the walk must reach the wanted part of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from procurelens.llm.common import stored
from procurelens.session import ship_with_tasks

#: Vectors that the centroids are learned from, at most.
SAMPLE = 50_000
#: Vectors whose true neighbours set how far a search goes.
TRIALS = 100
#: Vectors in a cell on average, as long as there are fewer centroids than the limit for each half.
CELL_SIZE = 200
MOST_CENTROIDS = 1024
#: Vectors of one cell, and searches that meet it, that are compared at once, about.
TILE = 1000


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows of ``vectors`` at length one, in double precision; rows of any finite size, but not zero."""
    vectors = vectors.astype(np.float64)
    # A power of two near the largest component: dividing by it is exact and keeps squares in range.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of every vector; the first is the shorter one if the length is odd."""
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the squared length of each point, which is the same for all centroids."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def centroids(points: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """``count`` centroids of ``points`` by k-means, the same on every run."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:count]]
    for _ in range(steps):
        nearest = np.concatenate([distances(points[a : a + 4096], centres).argmin(axis=1) for a in range(0, len(points), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(centres))
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def cells_of(units: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The number of each vector's cell."""
    first, second = (distances(h, b).argmin(axis=1) for h, b in zip(halves(units), books, strict=True))
    return first * len(books[1]) + second


def walk(first: np.ndarray, second: np.ndarray, held: np.ndarray) -> Iterator[int]:
    """The cells that hold anything, by the sum of the distances ``first`` and ``second`` of their centroids, smallest first."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if held[cell]:
            yield cell
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))


def best_of(asked: np.ndarray, entries: np.ndarray, first_ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``asked``, row of ``entries``, cosine) of each asked vector's ``count`` nearest entries; equal ones by id."""
    near = asked @ entries.T
    limit = np.partition(near, -count, axis=1)[:, -count] if near.shape[1] > count else np.full(len(near), -2.0)
    # The product may differ in its last digits from place to place, so what is close to the limit is computed again, row by row.
    q, e = np.nonzero(near >= limit[:, None] - 1e-9)
    score = (asked[q] * entries[e]).sum(axis=1)
    order = np.lexsort((first_ids[e], -score, q))
    q, e, score = q[order], e[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < count], e[place < count], score[place < count]


def read_vectors(column: pa.Array) -> np.ndarray:
    """The rows of an Arrow column of packed double-precision vectors."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def different_vectors(vectors: DataFrame, vector: str, copies: int) -> tuple[DataFrame, DataFrame]:
    """``(rows, entries)``: (vec_id, key) of every usable row, and (key, unit, ids) of every different vector.

    ``ids`` holds the ``copies`` smallest ids that have the vector.
    """
    ship_with_tasks(__name__)
    given = vectors.where("vec_id is not null").select("vec_id", F.col(vector).cast("array<double>").alias("v"))
    usable = given.where("size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    common = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                given = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                keys = [xxhash.xxh3_128_digest(row.tobytes()) for row in given]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array([row.tobytes() for row in unit(given)], pa.binary())], names=["vec_id", "key", "unit"])

    same_length = usable.where(F.size("v") == (common["n"] if common else 0))
    packed = same_length.mapInArrow(pack, "vec_id long, key binary, unit binary")
    rows = stored(packed.groupBy("vec_id").agg(F.min(F.struct("key", "unit")).alias("one")).select("vec_id", "one.*"), "vectors")
    smallest = rows.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))).where(F.col("place") <= copies)
    entries = smallest.groupBy("key").agg(F.first("unit").alias("unit"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    return rows.select("vec_id", "key"), stored(entries, "different-vectors")


def needed(trials: np.ndarray, entries: DataFrame, books: tuple[np.ndarray, np.ndarray], held: np.ndarray, count: int, recall: float) -> int:
    """How many vectors a search must meet to reach the part ``recall`` of the true neighbours of ``trials``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                q, e, score = best_of(trials, read_vectors(batch.column(0)), np.arange(batch.num_rows), count)
                yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(batch.column(1).to_numpy()[e]), pa.array(score)], names=["trial", "cell", "score"])

    found = entries.select("unit", "cell").mapInArrow(compare, "trial long, cell long, score double")
    place = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score")))
    true = found.withColumn("place", place).where(F.col("place") <= count).select("trial", "cell").collect()
    first, second = (distances(h, b) for h, b in zip(halves(trials), books, strict=True))
    met = []
    for t in range(len(trials)):
        order = np.fromiter(walk(first[t], second[t], held), np.int64)
        total = dict(zip(order.tolist(), np.cumsum(held[order]).tolist(), strict=True))
        met += [total[r.cell] for r in true if r.trial == t]
    return int(np.sort(met)[int(np.ceil(recall * len(met))) - 1])


def nearest_vectors(vectors: DataFrame, asked: Column, count: int = 5, vector: str = "embedding", recall: float = 0.96) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows of each row of ``vectors`` for which ``asked`` is true.

    ``asked`` is a condition on ``vec_id``.  ``score`` is the cosine, ranks start
    at 1 and equal scores are ordered by ``vec_id``.  ``recall`` is the part of the
    true neighbours that the searches are set to find; all vectors are indexed.

    Rows take no part if their id or vector is NULL, or if the vector is empty,
    zero, holds NULL or a number that is not finite, or has another length than
    most.  An id on several rows counts once, with one of its vectors.  Equal
    vectors are searched once and take one place in the index, however many
    rows have them.  Other columns are not read.
    """
    spark = vectors.sparkSession
    made = "query_id long, rank int, vec_id long, score double"
    # One more than asked for, since a row finds itself.
    most = count + 1
    rows, entries = different_vectors(vectors, vector, most)
    total = entries.count()
    if not total:
        return spark.createDataFrame([], made)
    sample = read_vectors(pa.array([bytes(r.unit) for r in entries.orderBy("key").limit(SAMPLE).select("unit").collect()]))
    size = int(np.clip(round((total / CELL_SIZE) ** 0.5), 1, min(MOST_CENTROIDS, len(sample))))
    books = tuple(centroids(half, size) for half in halves(sample))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells_of(read_vectors(batch.column(1)), books))], names=["key", "unit", "ids", "cell"])

    entries = stored(entries.mapInArrow(place, "key binary, unit binary, ids array<long>, cell long"), "cells")
    # At most MOST_CENTROIDS squared rows.
    in_cell = entries.groupBy("cell").count().collect()
    held = np.zeros(size * size, np.int64)
    held[[r.cell for r in in_cell]] = [r["count"] for r in in_cell]
    budget = needed(sample[:TRIALS], entries, books, held, most, recall)
    sent = spark.sparkContext.broadcast(held)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = (distances(h, b) for h, b in zip(halves(read_vectors(batch.column(1))), books, strict=True))
            visits = []
            for t in range(batch.num_rows):
                met, cells = 0, []
                for cell in walk(first[t], second[t], held):
                    cells.append(cell)
                    met += held[cell]
                    if met >= budget:
                        break
                visits.append(cells)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int64()))], names=["key", "unit", "cells"])

    questions = rows.where(asked)
    searches = entries.join(questions.select("key").distinct(), "key", "left_semi").select("key", "unit")
    visits = searches.mapInArrow(visit, "key binary, unit binary, cells array<long>").select("key", "unit", F.explode("cells").alias("cell"))
    visits = stored(visits, "visits")

    def tiles(side: DataFrame, name: str, *columns: str) -> DataFrame:
        """The rows of each cell in groups of about ``TILE``, so that a crowded cell is dealt over many tasks."""
        parts = F.broadcast(side.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("parts")))
        dealt = side.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
        return dealt.groupBy("cell", "part").agg(F.collect_list(F.struct(*columns)).alias(name)).drop("part")

    pairs = tiles(visits, "asked", "key", "unit").join(tiles(entries, "there", "unit", "ids"), "cell").select("asked", "there")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, there in zip(batch.column(0), batch.column(1), strict=True):
                keys, questions = asked.values.flatten()
                units, ids = there.values.flatten()
                first = pc.list_element(ids, 0).to_numpy()
                q, e, score = best_of(read_vectors(questions), read_vectors(units), first, most)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(q)), ids.take(pa.array(e)), pa.array(score)], names=["key", "ids", "score"])

    found = pairs.mapInArrow(rank, "key binary, ids array<long>, score double").select("key", "score", F.explode("ids").alias("vec_id"))
    place_of = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("place", place_of).where(F.col("place") <= most).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, count)
    listed = questions.withColumnRenamed("vec_id", "query_id").join(best, "key").select("query_id", F.posexplode(others).alias("at", "one"))
    return listed.select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score")
