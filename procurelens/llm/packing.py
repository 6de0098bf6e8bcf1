"""Packing documents into token sequences of fixed capacity.

Best fit needs to know only how many pieces have each length, so the plan is
made on that histogram: its size depends on the capacity, not on the corpus.
It says which ranks among the pieces of one length go to which sequences; the
pieces then find their places by their rank within their length.
"""

from __future__ import annotations

import base64
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.llm.common import map_texts, stored

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The only special token of the vocabulary.
END_OF_TEXT = "<|endoftext|>"


def tokenized_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of each whole text and ``end_id``, cut to ``capacity``.

    ``ranks_file`` holds a byte-level vocabulary, one base64 token and its id a
    line.  ``END_OF_TEXT`` inside a text is one token, with the id after the last
    of the file.  All pieces but the first are full.  ``ids`` holds little-endian 32-bit numbers.
    A NULL or empty text is the end mark alone.
    """
    with open(ranks_file, "rb") as lines:
        ranks = lines.read()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    encoders: list = []

    def compute(texts: list[str | None]) -> dict[str, list]:
        if not encoders:
            import tiktoken

            pairs = (line.split() for line in shared.value.splitlines())
            ranks = {base64.b64decode(t): int(n) for t, n in pairs}
            encoders.append(tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1}))
        out = []
        for text in texts:
            ids = np.array([*encoders[0].encode(text or "", allowed_special="all"), end_id], "<u4")
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            out.append([{"piece": i, "start": a, "length": b - a, "ids": ids[a:b].tobytes()} for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])
        return {"pieces": out}

    made = "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    return map_texts(docs, compute, made).select("doc_id", F.inline("pieces"))


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, from_rank, to_rank, first_sequence, per_sequence, offset) rows that place every piece.

    Best-fit decreasing: each length, longest first, goes to the sequences with
    the least room that takes it.  Sequences with equal room form groups of
    consecutive numbers and are filled together, so a length takes one step per
    group, however many pieces it has.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    opened, plan = 0, []
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            free = min((r for r, groups in room.items() if r >= length and groups), default=None)
            if free is None:
                free, each = capacity, capacity // length
                first, size = opened, -(-left // each)
                opened += size
            else:
                each = free // length
                first, size = room[free].pop()
            full, rest = min(size, left // each), 0
            if full:
                plan.append((length, rank, rank + full * each, first, each, capacity - free))
                room[free - each * length].append((first, full))
                rank, left = rank + full * each, left - full * each
            if left and full < size:  # fewer than fill one more sequence
                rest = left
                plan.append((length, rank, rank + rest, first + full, rest, capacity - free))
                room[free - rest * length].append((first + full, 1))
                rank, left = rank + rest, 0
            used = full + bool(rest)
            if used < size:
                room[free].append((first + used, size - used))
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each goes.

    ``pieces`` has a column ``length`` from 1 to ``capacity`` and any others,
    which are carried along.  Sequences are filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    # The task that made a row and its number there; ranks count on from task to task.
    rows = stored(pieces.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "pieces")
    place = F.row_number().over(Window.partitionBy("length", "task").orderBy("row")) - 1
    counts = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    bases = counts.select("length", "task", F.coalesce(before, F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(histogram, capacity)
    slots = spark.createDataFrame(plan, "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, at long")
    ranked = rows.withColumn("place", place).join(bases, ["length", "task"]).withColumn("rank", F.col("base") + F.col("place"))
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= from_rank and rank < to_rank")
    sequence = F.expr("first_sequence + (rank - from_rank) div per_sequence").alias("sequence_id")
    offset = F.expr("at + (rank - from_rank) % per_sequence * length").alias("offset")
    return placed.select(*pieces.columns, sequence, offset)
