"""Spelling variants: words of a corpus that differ by one letter, grouped below the commonest spelling.

Cut a word at any place: what stands before the cut is a node of the trie of all
words, what stands after it a node of the trie of all reversed words.  A word is
listed under such a pair of nodes once for each of its letters, with that letter
left out, and once for each place where a letter could be put in.  Words that
meet under a pair differ by exactly one letter, so a single grouping by two
integers finds all neighbours, and no pair holds more words than there are
letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.common import blocks, stored
from procurelens.session import ship_with_tasks

#: By Latin-1 byte: letters as they are, A-Z in lower case, everything else a space.
LETTER_BYTES = bytes(b if b >= 0xC0 or chr(b).isalpha() and b < 128 else 32 for b in range(256)).lower()


def word_counts(docs: DataFrame, least_length: int) -> DataFrame:
    """(word, n): how often each word of ``least_length`` letters or more occurs; letters are A-Z, a-z and U+00C0 to U+00FF."""
    ship_with_tasks(__name__)
    ship_with_tasks(blocks.__module__)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for a, b in blocks([len(t) for t in texts.cast(pa.binary()).to_pylist()]):
                count: Counter[bytes] = Counter()
                for text in texts.slice(a, b - a).to_pylist():
                    # Characters beyond Latin-1 become question marks, which separate words.
                    count.update(text.encode("latin-1", "replace").translate(LETTER_BYTES).split())
                words = [w for w in count if len(w) >= least_length]
                yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([count[w] for w in words], pa.int64())], names=["word", "n"])

    counted = docs.where("text is not null").select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def node_numbers(letters: list[str]) -> list[int]:
    """The numbers of the trie nodes on the way through ``letters``, the root first.

    A node's number is the 64-bit hash of its path, so that all tasks agree on it.
    """
    path = xxhash.xxh3_64()
    numbers = [path.intdigest()]
    for letter in letters:
        path.update(letter.encode("utf-32-le"))
        numbers.append(path.intdigest())
    return numbers


def node_pairs(words: DataFrame) -> DataFrame:
    """(before, after, kind, id, n): the node pairs under which each of ``words`` (id, word, n) is listed.

    ``kind`` is 0 where a letter was left out, 1 where it was left out of a row of
    equal letters behind the first, and 2 where the word is whole.
    """
    ship_with_tasks(__name__)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, counts = (c.to_pylist() for c in batch.columns)
            for at in range(0, len(ids), 1000):
                out: list[tuple[int, int, int, int, int]] = []
                for i, word, n in zip(ids[at : at + 1000], words[at : at + 1000], counts[at : at + 1000], strict=True):
                    before, after = node_numbers(word), node_numbers(word[::-1])[::-1]
                    out += [(before[k], after[k + 1], int(k > 0 and word[k] == word[k - 1]), i, n) for k in range(len(word))]
                    out += [(b, a, 2, i, n) for b, a in zip(before, after, strict=True)]
                columns = list(zip(*out, strict=True))
                nodes = [pa.array(c, pa.uint64()).view(pa.int64()) for c in columns[:2]]
                yield pa.RecordBatch.from_arrays([*nodes, pa.array(columns[2], pa.int8()), *(pa.array(c, pa.int64()) for c in columns[3:])], names=["before", "after", "kind", "id", "n"])

    return words.select("id", "word", "n").mapInArrow(run, "before long, after long, kind byte, id long, n long")


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best): for each of ``words`` with a neighbour, their number and the commonest one (n, id); ties go to the smallest id."""
    met = node_pairs(words).groupBy("before", "after").agg(F.collect_list(F.struct("kind", "id", "n")).alias("words")).where("size(words) > 1")
    # Two words that lack the same letter place were changed there; a whole word and one that lacks a letter differ by it.
    # Leaving out any of several equal letters in a row gives the same word, so only the first counts.
    near = F.expr("transform(words, w -> struct(w.id, filter(words, o -> o.id <> w.id and ((o.kind < 2 and w.kind < 2) or (o.kind + w.kind = 2 and o.kind <> w.kind))) as near))")
    each = met.select(F.explode(near).alias("w")).where("size(w.near) > 0")
    best = F.expr("array_max(transform(w.near, o -> struct(o.n, -o.id as id)))")
    found = each.select("w.id", F.size("w.near").cast("long").alias("n"), best.alias("best")).groupBy("id").agg(F.sum("n").alias("n_near"), F.max("best").alias("best"))
    return found.select("id", "n_near", F.struct("best.n", (-F.col("best.id")).alias("id")).alias("best"))


def last_forms(links: DataFrame) -> DataFrame:
    """``links`` (id, up), which hold no circle, with every ``up`` replaced by the last id on its way.

    Each turn doubles the steps taken, so the number of turns is the logarithm of the longest way.
    """
    while True:
        further = links.select(F.col("id").alias("up"), F.col("up").alias("next"))
        moved = stored(links.join(further, "up", "left").select("id", F.coalesce("next", "up").alias("up"), F.col("next").isNotNull().alias("moved")), "last-forms")
        links = moved.select("id", "up")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root): the words of ``docs`` and the spelling that each is a variant of.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of
    ``least_length`` letters and ``least_count`` occurrences or more.  ``n_near``
    counts the words that differ by one letter, put in, left out or changed.
    ``form`` is the commonest of them, ties going to the first in code-point
    order, if it occurs at least ``ratio`` times as often; otherwise it is NULL.
    ``root`` is the last word reached by going from form to form.

    NULL and empty texts have no words.  Equal rows count each time, and columns
    other than ``text`` are not read.
    """
    words = word_counts(docs, least_length).where(F.col("n") >= least_count)
    # Sorted over all partitions, so ids rise with the words.
    words = stored(words.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored(neighbours(words), "neighbours")
    above = near.join(words.select("id", F.col("n").alias("own")), "id").where(F.col("best.n") >= ratio * F.col("own"))
    above = stored(above.select("id", F.col("best.id").alias("up"), F.col("best.n").alias("form_n")), "forms")

    def named(links: DataFrame, name: str) -> DataFrame:
        return links.join(words.select(F.col("id").alias("up"), F.col("word").alias(name)), "up").drop("up")

    out = words.join(near.select("id", "n_near"), "id", "left").join(named(above, "form"), "id", "left").join(named(last_forms(above.select("id", "up")), "root"), "id", "left")
    return out.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
