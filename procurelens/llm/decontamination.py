"""Finding benchmark items inside documents.

An item may stand anywhere in a text, so it is compared with windows of its own
length.  Windows without any five-word shingle of the item cannot be similar
and are never formed.  Each remaining window gets a SimHash; multi-index blocks
find every item of the window's length whose fingerprint lies within the radius,
and the exact similarity of weighted shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.common import let, stored, words_of

SHINGLE = 5
#: Bits in which fingerprints may differ, and the blocks they are cut into.  Of passages with a similarity of 0.8, far fewer than one in a hundred differ in more.
RADIUS, BLOCKS = 19, 5
#: Benchmark shingles that are sent to every task at once; more are looked for in turns.
MOST_SENT = 2_000_000


def shingles(words: Column) -> Column:
    """The hash of each run of ``SHINGLE`` words, repeats included; empty for fewer words."""

    def hashed(words: Column) -> Column:
        places = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(*[words[i + k] for k in range(SHINGLE)]))

    return let(words, hashed)


def simhash(hashes: Column) -> Column:
    """The 64-bit SimHash of an array of hashes: a bit is set if more than half of them have it."""

    def bits(hashes: Column) -> Column:
        one = F.lit(1).cast("long")
        ones = lambda b: F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1))
        add = lambda f, b: F.when(2 * ones(b) > F.size(hashes), f.bitwiseOR(F.call_function("shiftleft", one, b))).otherwise(f)
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)

    return let(hashes, bits)


def within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``windows`` and ``items`` of one length ``n`` whose fingerprints ``fp`` differ in at most ``RADIUS`` bits.

    Two such fingerprints differ in at most ``RADIUS // BLOCKS`` bits of some
    block.  Items are listed under every value that near to theirs, so equality
    of one block finds all pairs.
    """
    width = -(-64 // BLOCKS)
    parts = F.expr(f"transform(sequence(0, {BLOCKS - 1}), b -> named_struct('block', b, 'value', shiftrightunsigned(fp, b * {width}) & {(1 << width) - 1}L))")
    near = F.expr(f"filter(sequence(0L, {(1 << width) - 1}L), m -> bit_count(m) <= {RADIUS // BLOCKS})")
    listed = items.select("item_id", "n", F.col("fp").alias("item_fp"), F.inline(parts)).withColumn("mask", F.explode(near))
    listed = listed.select("item_id", "n", "item_fp", "block", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    probes = windows.select("window", "n", "fp", F.inline(parts))
    # Each item stands in the list some two thousand times, which the planner cannot know.
    pairs = probes.join(listed.hint("merge"), ["n", "block", "value"]).where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
    return pairs.select("window", "n", "item_id").distinct()


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles of two arrays, each counted as often as it occurs."""

    def ratio(x: Column) -> Column:
        count = lambda side, v: F.size(F.filter(x[side], lambda y: y == v))
        shared = F.aggregate(F.array_distinct(x["a"]), F.lit(0), lambda n, v: n + F.least(count("a", v), count("b", v)))
        return let(shared, lambda n: n / (F.size(x["a"]) + F.size(x["b"]) - n))

    return let(F.struct(a.alias("a"), b.alias("b")), ratio)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, similarity): where a document holds an item of ``benchmark``.

    Words are compared in lower case.  One row for each document and item with a
    similarity of at least ``similarity``, at the best place (ties: the first).
    Items under five words are too short to tell and are never found, and
    neither is anything in a NULL or empty text.  Rows with the same ``doc_id``
    count as one document.  Other columns are not read.
    """
    items = benchmark.where("item_id is not null").select("item_id", words_of(F.lower("text")).alias("words")).where(F.size("words") >= SHINGLE)
    items = items.withColumn("hashes", shingles(F.col("words"))).withColumn("fp", simhash(F.col("hashes"))).withColumn("n", F.size("words"))
    items = stored(items.select("item_id", "hashes", "fp", "n"), "benchmark-items")
    marks = stored(items.select("n", F.posexplode("hashes").alias("item_at", "hash")).distinct(), "benchmark-shingles")
    words = docs.select("doc_id", words_of(F.lower("text")).alias("words"))
    placed = words.select("doc_id", "words", F.posexplode_outer(shingles(F.col("words"))).alias("at", "hash"))
    first = F.expr("greatest(0, least(at - item_at, size(words) - n))")
    turns = max(1, -(-marks.count() // MOST_SENT))
    windows = None
    for turn in range(turns):
        found = placed.join(F.broadcast(marks.where(F.pmod("hash", F.lit(turns)) == turn)), "hash").select("doc_id", first.alias("first_word"), "n", "words")
        found = found.select("doc_id", "first_word", "n", F.array_join(F.expr("slice(words, first_word + 1, n)"), " ").alias("window"))
        windows = found if windows is None else windows.unionByName(found)
    windows = stored(windows.distinct(), "benchmark-windows")
    # Copied passages give equal windows, which are compared once.
    texts = windows.select("window", "n").distinct().withColumn("hashes", shingles(F.split("window", " ")))
    texts = stored(texts.withColumn("fp", simhash(F.col("hashes"))), "window-fingerprints")
    pairs = within_radius(texts, items).join(texts.select("window", "n", "hashes"), ["window", "n"]).join(items.select("item_id", "n", F.col("hashes").alias("item_hashes")), ["item_id", "n"])
    alike = pairs.withColumn("similarity", weighted_similarity(F.col("hashes"), F.col("item_hashes"))).where(F.col("similarity") >= similarity)
    found = windows.join(alike.select("window", "n", "item_id", "similarity"), ["window", "n"])
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold an item of ``benchmark``; rows with a NULL id stay."""
    found = stored(find_benchmark_items(docs, benchmark, similarity).select(F.col("doc_id").alias("_found_id")).distinct(), "contaminated-ids")
    return docs.join(found, docs["doc_id"] == found["_found_id"], "left_anti")
