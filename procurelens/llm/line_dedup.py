"""Removal of passages that an earlier document already has.

Lines are compared by hash.  A run of lines that is just long enough to count
and that several documents share leads each of them to the first document that
has it, so a frequent run costs one pair per document rather than one per pair
of documents.  Each such pair is aligned line by line with patience diff, and
the common blocks go from the later document.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from procurelens.llm.common import stored
from procurelens.session import ship_with_tasks

#: All characters that Unicode counts as white space.
WHITE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first member, in which the second rises too."""
    ends: list[int] = []
    tops: list[int] = []
    below: list[int] = []
    for at, (_, j) in enumerate(pairs):
        pile = bisect_left(ends, j)
        below.append(tops[pile - 1] if pile else -1)
        ends[pile : pile + 1] = [j]
        tops[pile : pile + 1] = [at]
    at, chain = (tops[-1] if tops else -1), []
    while at >= 0:
        chain.append(pairs[at])
        at = below[at]
    return chain[::-1]


def common_blocks(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """(from, to) of the runs of lines in ``later`` that ``earlier`` has as well, each run unbroken in both.

    Lines that occur once in both texts are the anchors; the longest chain in
    the order of both is kept and each anchor grows while its neighbours agree.
    What is left and still occurs in ``earlier``, moved or repeated, is matched
    run by run.
    """
    once_here, once_there = Counter(later), Counter(earlier)
    where: dict[int, int] = {}
    for j, line in enumerate(earlier):
        where.setdefault(line, j)
    anchors = [(i, where[line]) for i, line in enumerate(later) if once_here[line] == 1 and once_there.get(line) == 1]
    taken = [False] * len(later)
    blocks = []

    def grow(i: int, j: int) -> None:
        a, b = i, i + 1
        while a > 0 and j - (i - a) > 0 and not taken[a - 1] and later[a - 1] == earlier[j - (i - a) - 1]:
            a -= 1
        while b < len(later) and j + b - i < len(earlier) and not taken[b] and later[b] == earlier[j + b - i]:
            b += 1
        taken[a:b] = [True] * (b - a)
        blocks.append((a, b))

    for i, j in rising(anchors):
        if not taken[i]:
            grow(i, j)
    for i, line in enumerate(later):
        if not taken[i] and line in where:
            grow(i, where[line])
    return sorted(blocks)


def shortest_runs(words: list[int], least_words: int) -> list[tuple[int, int]]:
    """(from, to) of the runs of lines that reach ``least_words``, but not without their last line, or not without their first.

    ``words`` counts the words of each line.  Whatever passage of
    ``least_words`` or more is taken, such runs inside it hold all of its words.
    """
    total = [0, *accumulate(words)]
    runs = set()
    for i, n in enumerate(words):
        if n:
            end = bisect_left(total, total[i] + least_words, i + 1)
            if end < len(total):
                runs.add((i, end))
            start = bisect_right(total, total[i + 1] - least_words, 0, i + 1) - 1
            if start >= 0:
                runs.add((start, i + 1))
    return sorted(runs)


def shared_runs(later: list[int], words: list[int], earlier: list[int], least_words: int) -> list[tuple[int, int]]:
    """The shortest runs of two lines or more in ``later`` that stand unbroken anywhere in ``earlier``."""
    runs = [(a, b) for a, b in shortest_runs(words, least_words) if b - a > 1]
    if not runs:
        return []
    count = dict(zip(later, words, strict=True))
    there = shortest_runs([count.get(line, least_words) for line in earlier], least_words)
    known = {tuple(earlier[a:b]) for a, b in there if b - a > 1}
    return [(a, b) for a, b in runs if tuple(later[a:b]) in known]


def merged(blocks: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same lines in as few blocks as possible."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(blocks):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def hashed_runs(texts: DataFrame, least_words: int) -> DataFrame:
    """(text_key, first_id, run): the hash of each different shortest run of each row of ``texts``."""
    ship_with_tasks(__name__)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for lines, words in zip(batch["lines"], batch["words"], strict=True):
                runs = shortest_runs(words.tolist(), least_words)
                found.append({int(lines[a]) if b - a == 1 else int.from_bytes(blake2b(lines[a:b].tobytes(), digest_size=8).digest(), "little", signed=True) for a, b in runs})
            owners = batch[["text_key", "first_id"]].loc[batch.index.repeat([len(f) for f in found])]
            yield owners.assign(run=[h for f in found for h in f])

    made = StructType([texts.schema["text_key"], texts.schema["first_id"], StructField("run", LongType())])
    return texts.select("text_key", "first_id", "lines", "words").mapInPandas(run, made)


def repeated_blocks(pairs: DataFrame, least_words: int) -> DataFrame:
    """(text_key, blocks) for each row of ``pairs`` (text_key, lines, words, earlier_lines)."""
    ship_with_tasks(__name__)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for lines, words, earlier in zip(batch["lines"], batch["words"], batch["earlier_lines"], strict=True):
                later, before = lines.tolist(), earlier.tolist()
                found = [(a, b) for a, b in common_blocks(later, before) if words[a:b].sum() >= least_words]
                # A run may lie across two blocks, or stand at another place than the one its lines were aligned with.
                found += shared_runs(later, words.tolist(), before, least_words)
                out.append([{"a": a, "b": b} for a, b in merged(found)])
            yield pd.DataFrame({"text_key": batch["text_key"], "blocks": out})

    return pairs.mapInPandas(run, "text_key long, blocks array<struct<a: int, b: int>>").where("size(blocks) > 0")


#: Values that mark the texts with an edit; texts without a mark are never moved.
MARKS = 1 << 20


def remove_repeated_passages(docs: DataFrame, least_words: int = 8, removed: str = "removed_lines") -> DataFrame:
    """``docs`` without the passages that an earlier document has, and with the number of lines removed in a new column ``removed``.

    Documents are ordered by ``doc_id``.  A passage is one or more whole lines
    with ``least_words`` words or more in total; white space around a line does
    not count, and an empty line next to a passage may stay.  The first document with a passage keeps it.  A later copy of a
    whole text loses all of its lines.  No row is dropped: a text may end up
    empty.  Rows with a NULL id or text stay as they are, and so do equal texts
    under one id.  Other columns may have any name but ``removed``.
    """
    source = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), F.transform(F.split("text", "\n", -1), lambda x: F.trim(x, F.lit(WHITE))).alias("l"))
    lines = source.select(
        "doc_id",
        "text_key",
        F.transform("l", lambda x: F.xxhash64(x)).alias("lines"),
        F.transform("l", lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, r"\s+")))).alias("words"),
    )
    # One row per different text; its copies are settled by the first id alone.
    texts = lines.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.first("lines").alias("lines"), F.first("words").alias("words"))
    texts = stored(texts, "lines")
    each = hashed_runs(texts, least_words)
    homes = each.groupBy("run").agg(F.min(F.struct("first_id", "text_key")).alias("home"), F.count("*").alias("texts")).where("texts > 1")
    # Written first, so that the join below gets its rows straight from exchanges and a very common run can be split.
    homes = stored(homes, "shared-runs")
    pairs = each.join(homes, "run").where("text_key <> home.text_key").select("text_key", F.col("home.text_key").alias("earlier_key")).distinct()
    earlier = texts.select(F.col("text_key").alias("earlier_key"), F.col("lines").alias("earlier_lines"))
    aligned = pairs.join(texts.select("text_key", "lines", "words"), "text_key").join(earlier, "earlier_key")
    found = repeated_blocks(aligned.select("text_key", "lines", "words", "earlier_lines"), least_words)
    blocks = found.groupBy("text_key").agg(F.flatten(F.collect_list("blocks")).alias("_blocks"))
    copied = texts.where("first_id < last_id and aggregate(words, 0, (n, x) -> n + x) >= " + str(int(least_words)))
    edits = stored(copied.select("text_key", "first_id").join(blocks, "text_key", "full"), "repeated-lines")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    # At most MARKS rows at any size of the corpus.
    marks = F.broadcast(edits.select(F.pmod("text_key", F.lit(MARKS)).alias("mark")).distinct())
    marked = F.pmod("text_key", F.lit(MARKS)) == F.col("mark")
    # The edits grow with the corpus, so they are never broadcast.
    edited = rows.join(marks, marked, "left_semi").join(edits.hint("merge"), "text_key", "left")
    whole, text = F.col("doc.doc_id") > F.col("first_id"), F.col("doc.text")
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.exists("_blocks", lambda b: (b["a"] <= i) & (i < b["b"])))
    some = F.col("_blocks").isNotNull() & F.col("doc.doc_id").isNotNull()
    new = F.when(whole, F.lit("")).when(some, F.array_join(kept, "\n")).otherwise(text)
    gone = F.when(whole, F.size(lines)).when(some, F.size(lines) - F.size(kept)).otherwise(0)
    edited = edited.select(F.col("doc").withField("text", new).alias("doc"), gone.alias("gone"))
    out = edited.unionByName(rows.join(marks, marked, "left_anti").select("doc", F.lit(0).alias("gone")))
    return out.select("doc.*", F.col("gone").alias(removed))
