"""Near-duplicate groups by SimHash.

Every text gets a 64-bit fingerprint.  Fingerprints that differ in at most
``max_bits`` bits are linked, and linked texts form a group.  The links come
from a self-join of the binary trie of all distinct fingerprints: pairs of
nodes are walked down together, each pair carries the number of bits in which
its two prefixes differ, and a pair is given up as soon as that number exceeds
the budget.  The top of the trie is walked while the work is dealt out, one
group of rows for each surviving pair of top nodes, and further down where very
many fingerprints begin alike; each task walks the rest for its pair, level by
level on sorted arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.common import map_texts, stored
from procurelens.session import ship_with_tasks

#: Distinct fingerprints under one top node, about: bounds the memory of a task.
NODE_SIZE = 1_000_000
#: Node pairs expanded at once inside a task.
PAIR_BLOCK = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased, words are runs without ASCII white space, a shorter
    text is one shingle.  A bit is set if more than half of the shingles' 64-bit
    hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    digest = xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    hashes = np.fromiter((digest(b" ".join(run), 42) for run in runs), "<u8", len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``fp``: one row per document, ``fp`` being the fingerprint as a signed long."""

    def compute(texts: list[str | None]) -> dict[str, np.ndarray]:
        return {"fp": np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, compute, "fp long", keep=keep)


def trie_links(left: np.ndarray, right: np.ndarray, depth: int, used: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``left`` x ``right`` whose fingerprints differ in at most ``max_bits`` bits.

    Both arrays are sorted and distinct, and each lies under one trie node of
    the given depth; ``used`` is the number of bits in which the two nodes'
    prefixes differ.  If both arrays are the same object, each pair comes once.
    """
    same = left is right
    found: list[tuple[np.ndarray, np.ndarray]] = []
    start = np.array([[0, len(left), 0, len(right), used]], np.int64)
    todo = [(depth, start)]
    while todo:
        level, pairs = todo.pop()
        if len(pairs) > PAIR_BLOCK:
            half = len(pairs) // 2
            todo += [(level, pairs[:half]), (level, pairs[half:])]
            continue
        a0, a1, b0, b1, bits = pairs.T
        # Two leaves: the remaining bits are compared at once.
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
            if same:
                near &= i < j
            found.append((i[near], j[near]))
            a0, a1, b0, b1, bits = (x[~single] for x in (a0, a1, b0, b1, bits))
        if not len(a0) or level == 64:
            continue
        # Where each node's fingerprints with the next bit set begin.
        bit = np.uint64(1) << np.uint64(63 - level)
        keep = ~((bit << np.uint64(1)) - np.uint64(1)) if level else np.uint64(0)
        am = np.searchsorted(left, (left[a0] & keep) | bit)
        bm = np.searchsorted(right, (right[b0] & keep) | bit)
        children = [(a0, am, b0, bm, bits), (am, a1, bm, b1, bits), (a0, am, bm, b1, bits + 1)]
        mirrored = (am, a1, b0, bm, bits + 1)
        if same:  # below a node paired with itself, one of the two crossings is enough
            cross = a0 != b0
            mirrored = tuple(x[cross] for x in mirrored)
        below = np.concatenate([np.stack(c, axis=1) for c in (*children, mirrored)])
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= max_bits)]
        if len(below):
            todo.append((level + 1, below))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value with the smallest value of its connected part: as many links as values, at most."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
        if (root == before).all():
            break
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def deal_down(rows: DataFrame, depth: int, levels: int, max_bits: int) -> DataFrame:
    """Deal fingerprints out from pairs of trie nodes at ``depth`` to the pairs ``levels`` below that may hold a link.

    A row (p, q, used, second, fp) stands for ``fp`` under the pair of prefixes p and
    q, which differ in ``used`` bits; ``second`` says that it lies under q.
    """

    def patterns(budget: int) -> Column:
        return F.array(*[F.lit(x).cast("long") for x in range(1 << levels) if x.bit_count() <= budget])

    differing = F.coalesce(*[F.when(F.col("used") == used, patterns(max_bits - used)) for used in range(max_bits + 1)])
    below = F.shiftrightunsigned("fp", 64 - depth - levels).bitwiseAND(F.lit((1 << levels) - 1).cast("long"))
    own = F.shiftleft(F.when(F.col("second"), F.col("q")).otherwise(F.col("p")), levels).bitwiseOR(below)
    other = F.shiftleft(F.when(F.col("second"), F.col("p")).otherwise(F.col("q")), levels).bitwiseOR(below.bitwiseXOR(F.col("bits")))
    dealt = rows.withColumn("bits", F.explode(differing)).select(own.alias("own"), other.alias("other"), (F.col("used") + F.bit_count("bits")).alias("used"), "fp")
    return dealt.select(F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "used", (F.col("own") > F.col("other")).alias("second"), "fp")


def walk_pairs(rows: DataFrame, depth: int, max_bits: int) -> DataFrame:
    """(a, b): links that span the connected parts found under each pair of trie nodes at ``depth``."""

    def walk(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        values = found["fp"].to_numpy(np.int64).view(np.uint64)
        second = found["second"].to_numpy(bool)
        left = np.sort(values[~second])
        right = left if key[0] == key[1] else np.sort(values[second])
        if not len(left) or not len(right):
            return pd.DataFrame({"a": np.empty(0, np.int64), "b": np.empty(0, np.int64)})
        i, j = trie_links(left, right, depth, int(found["used"].iloc[0]), max_bits)
        a, b = spanning_links(left[i], right[j])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return rows.groupBy("p", "q").applyInPandas(walk, "a long, b long")


def hamming_links(fps: DataFrame, max_bits: int = 2, node_size: int = NODE_SIZE) -> DataFrame:
    """(a, b): links that connect all values of ``fps.fp`` within ``max_bits`` bits of each other.

    ``fps`` holds distinct longs.  A task reports for its pair of trie nodes
    only links that span the connected parts it found, so a large group of near
    copies costs one row per member, not one per pair.  A pair with more than
    four times ``node_size`` fingerprints is never one task's work: its rows are
    dealt on to the nodes below.
    """
    ship_with_tasks(__name__)
    levels = max(5, int(np.ceil(np.log2(max(1, fps.count() / node_size)))))
    rows = fps.selectExpr("0L p", "0L q", "0 used", "false second", "fp")
    depth, links = 0, None
    while True:
        rows = deal_down(rows, depth, levels, max_bits)
        depth += levels
        sizes = rows.groupBy("p", "q").agg(F.count("*").alias("n"), (F.max("second") != F.min("second")).alias("both"))
        # At most one pair for every 4 * node_size rows, so the table is small enough to send to all tasks.
        full = stored(sizes.where(F.col("n") > 4 * node_size).select("p", "q", "both"), "full-nodes")
        if depth == 64 or full.isEmpty():
            last = walk_pairs(rows, depth, max_bits)
            return links.unionByName(last) if links else last
        done = walk_pairs(rows.join(F.broadcast(full), ["p", "q"], "left_anti"), depth, max_bits)
        links = links.unionByName(done) if links else done
        # Two different nodes of which one is empty have no link.
        rows = rows.join(F.broadcast(full.where("p = q or both").select("p", "q")), ["p", "q"])
        levels = min(4, 64 - depth)


def connected(links: DataFrame) -> DataFrame:
    """(node, root): every value that occurs in ``links`` (a, b) with the smallest value connected to it.

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest one, then its smaller neighbours do.  Paths shorten by
    half in each round, and all steps are grouped minima and joins.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    if edges.isEmpty():
        return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        moved = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = stored(moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        # A forest of stars: no root is below another node.
        if after.join(after.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty() and after.groupBy("u").count().where("count > 1").isEmpty():
            break
        edges = after
    roots = after.select("v").distinct()
    return after.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots.select(F.col("v").alias("node"), F.col("v").alias("root")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(doc_id, fp, component_id): each document with the smallest ``doc_id`` of its near-duplicate group.

    One row per row of ``docs``, in no order.  A document alone in its group has
    its own id.  NULL and empty texts share fingerprint 0 and are linked like
    any others; NULL ids never become a group's id unless the whole group has
    none.  ``keep`` names the columns of ``docs`` to carry along, ``doc_id`` among
    them; others are not read.
    """
    fps = stored(fingerprints(docs, shingle_words, keep), "fingerprints")
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(distinct, "distinct-fingerprints")
    groups = connected(hamming_links(distinct.select("fp"), max_bits))
    labelled = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(names, "root").select("fp", "component_id")
    return fps.join(named, "fp").select(*keep, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    If that id occurs on several rows, one of the group's own stays.  Rows without
    an id cannot be told apart and all stay.

    Most documents have no near copy, so the texts are joined with the ids that
    need a decision, not with those that stay.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    groups = near_duplicate_groups(keyed, shingle_words, max_bits, ("doc_id", "text_key"))
    ids = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("_listed_id"))
    ids = ids.agg(F.min(F.expr("if(doc_id = component_id, text_key, null)")).alias("_stays"), F.count("*").alias("_rows"))
    listed = stored(ids.where("_stays is null or _rows > 1"), "copied-ids")
    alone = docs.join(listed, docs["doc_id"] == listed["_listed_id"], "left_anti")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_listed_id"), F.xxhash64("text").alias("_stays"))
    first = rows.join(listed.where("_stays is not null").select("_listed_id", "_stays"), ["_listed_id", "_stays"]).dropDuplicates(["_listed_id"])
    return alone.unionByName(first.select("doc.*"))
