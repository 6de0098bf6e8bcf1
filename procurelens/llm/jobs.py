"""Runnable jobs over a folder of corpus tables; each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import credentials, decontamination, language, lexical, line_dedup, near_duplicates, nearest, packing, page_text, quality, toxicity
from procurelens.llm.common import held_out, read_table


def byte_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models of the labelled documents outside the holdout."""
    docs = read_table(spark, folder, "documents")
    models = language.train(docs.where(~held_out()))
    found = language.identify_language(docs, models)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.coalesce("lang", F.lit("und")).alias("lang_pred"), "score", "cross_entropy", "accepted")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of those that stand alone."""
    found = credentials.find_credentials(read_table(spark, folder, "documents"))

    def listed(spans: str) -> F.Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    count = {f"n_{kind}": F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)") for kind in ("assign", "access", "hex")}
    base = F.sha2(listed("filter(spans, s -> s.kind in ('assign', 'access', 'hex'))"), 256)
    return found.select("doc_id", *[c.alias(n) for n, c in count.items()], base.alias("base_sha256"), listed("spans").alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document with its offending sentences, learned from labels outside the holdout."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    found = page_text.extract_main_text(pages, page_text.train(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.tokenized_pieces(read_table(spark, folder, "documents"), byte_ranks())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    return quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return decontamination.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for the words of every benchmark item."""
    return lexical.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
