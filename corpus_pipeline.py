"""From raw documents to packed training sequences, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from procurelens.llm.common import read_table, stored, unused_name
from procurelens.llm.jobs import byte_ranks


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below one half.

    NULL and empty texts get a low score and stay.  Each row is judged by its own
    text; labels of a repeated id apply to all of its rows.
    """
    score = unused_name(docs, "toxicity")
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.with_scores(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go.

    ``n_chars`` follows the text.  Rows with a NULL id or text stay as they are,
    and so do equal texts under one id.
    """
    removed = unused_name(docs, "removed_lines")
    edited = line_dedup.remove_repeated_passages(docs, removed=removed)
    kept = edited.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\s]"))
    return kept.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop(removed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    NULL and empty texts form one group.  A repeated id keeps one row; rows
    without an id all stay.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.

    All rows of an id go if one of them holds an item; rows without an id stay.
    """
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document and their places in sequences of 1024 tokens; NULL and empty texts take one token."""
    return packing.pack(packing.tokenized_pieces(docs, byte_ranks()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written before the next reads it.

    Extra columns of ``documents`` may have any name and stay up to the packing.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
