"""Quality rules whose cutoffs come with a guarantee.

A text is measured by a few shares (symbols, repeated phrases, repeated lines,
capitals).  For each share and each stratum of the corpus, labelled documents
decide how strict the rule may be: the cutoff is the lowest at which an exact
binomial test shows that fewer than a set part of the good documents would be
lost.  The error of all tests together is bounded (Bonferroni).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.common import let, stored, words_of

#: Shares that rules look at, each a SQL expression over the columns of ``text_measures``.
RULES = {
    "symbols": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "capitals": "n_capital_pairs / n_words",
}
#: Cutoffs a rule can take; a text fails above it.
CUTOFFS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)


def repeated_window_words(words: Column) -> Column:
    """How many of ``words`` lie in three-word windows that occur at least twice.

    A window's 64-bit hash keeps its high bits and takes its position in the low
    ones.  After sorting, equal windows are neighbours, so the work per text is
    that of a sort of numbers, however often a phrase repeats.
    """

    def count(words: Column) -> Column:
        low = F.length(F.bin(F.size(words)))
        high = F.call_function("shiftleft", F.lit(-1).cast("long"), low)
        places = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
        window = lambda i: F.coalesce(F.xxhash64(words[i], words[i + 1], words[i + 2]).bitwiseAND(high).bitwiseOR(i.cast("long")), F.lit(0).cast("long"))
        return let(F.struct(high.alias("high"), F.sort_array(F.transform(places, window)).alias("sorted")), repeated)

    def repeated(x: Column) -> Column:
        same = lambda v, i: v.bitwiseXOR(F.get(x["sorted"], i)).bitwiseAND(x["high"]) == 0
        twice = F.filter(x["sorted"], lambda v, i: F.coalesce(same(v, i - 1), F.lit(False)) | F.coalesce(same(v, i + 1), F.lit(False)))
        return let(F.sort_array(F.transform(twice, lambda v: v.bitwiseAND(F.bitwise_not(x["high"])))), covered)

    def covered(at: Column) -> Column:
        # Each window covers three words, less those that the one before it covers.
        new = F.transform(at, lambda p, i: 3 - F.greatest(F.lit(0).cast("long"), F.coalesce(F.get(at, i - 1) + 3 - p, F.lit(0).cast("long"))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda n, v: n + v)

    return let(words, count)


def text_measures(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the counts that the rules need, for each whole text of ``docs``; all 0 for a NULL text."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keep, text.alias("_text"), words_of(F.col("text")).alias("words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return rows.withColumn("_lines", lines).select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.regexp_count("_text", F.lit(r"\p{Lu}\p{Lu}")).cast("long").alias("n_capital_pairs"),
    )


def binomial_tail(n: str, k: str, rate: float) -> Column:
    """P(at most ``k`` of ``n``) at the given rate, summed term by term in logarithms; 1 where ``k`` reaches the mean."""
    start = f"{n} * ln(1 - {rate}D)"
    step = f"s.t + ln(({n} - j + 1) / j) + ln({rate}D / (1 - {rate}D))"
    terms = f"if({k} = 0, array(), sequence(1L, {k}))"
    total = f"aggregate({terms}, named_struct('t', {start}, 'p', exp({start})), (s, j) -> named_struct('t', {step}, 'p', s.p + exp({step})), s -> s.p)"
    return F.expr(f"if({k} >= {n} * {rate}D, 1D, {total})")


def controlled_cutoffs(labelled: DataFrame, lost: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, rule, cutoff): the lowest cutoff of each rule that provably loses few good documents.

    ``labelled`` has stratum, quality (1: good) and the columns of
    ``text_measures``.  With probability 1 - ``error``, no cutoff in the result
    rejects the share ``lost`` or more of its stratum's good documents.  A
    stratum with too few good documents for the proof gets no row.
    """
    shares = F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(share).alias("share")) for name, share in RULES.items()])
    good = labelled.where("quality = 1 and n_words > 0").select("stratum", F.inline(shares))
    over = [F.count_if(F.col("share") > c).alias(f"over_{i}") for i, c in enumerate(CUTOFFS)]
    counts = good.groupBy("stratum", "rule").agg(F.count("*").alias("n"), *over)
    tests = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.col(f"over_{i}").alias("k")) for i, c in enumerate(CUTOFFS)])
    cells = counts.select("stratum", "rule", "n", F.inline(tests))
    strata = counts.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("strata"))
    tested = cells.crossJoin(F.broadcast(strata)).withColumn("p", binomial_tail("n", "k", lost))
    passed = tested.where(F.col("p") <= error / (len(RULES) * len(CUTOFFS)) / F.col("strata"))
    return passed.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", lost: float = 0.02, error: float = 0.05) -> DataFrame:
    """doc_id, the counts of ``text_measures``, base_failed, failed_rules and kept for each row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows.  ``failed_rules`` names the rules whose cutoff for the document's
    stratum (a column of ``docs``; NULL is a stratum too) the text exceeds.
    ``labels`` has doc_id and quality.  A text without words fails at once.
    """
    name = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    measures = stored(text_measures(docs.select("doc_id", "text", name), "doc_id", "stratum"), "measures")
    truth = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = controlled_cutoffs(measures.join(truth, "doc_id"), lost, error)
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = [F.when(F.expr(f"n_words > 0 and {share} > cutoffs['{rule}']"), F.lit(rule)) for rule, share in RULES.items()]
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    judged = measures.join(by_stratum, "stratum", "left").withColumn("failed_rules", F.array_compact(F.array(*failed))).withColumn("base_failed", base)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("cutoffs", "stratum")
