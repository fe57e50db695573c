"""Ready-to-run jobs over a folder of text tables.

Each function takes a session and a folder that holds ``documents``,
``pages``, ``labels`` and ``embeddings`` as Parquet, and applies one operator
of this package to a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm import (
    divergence,
    exact_dedup,
    html_text,
    mixing,
    near_duplicates,
    pieces,
    quality,
    quality_rules,
    token_lengths,
    token_shards,
    top_k,
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(table(spark, base, "pages"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a weighted mix of sources takes from every document."""
    return mixing.mix_sources(table(spark, base, "documents"))


def token_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Documents and remaining tokens for every context length."""
    return token_lengths.length_histogram(token_lengths.count_tokens(table(spark, base, "documents")))


def training_order(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token records in training order."""
    docs = table(spark, base, "documents")
    return token_shards.write_training_order(docs, token_shards.new_folder(docs))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.exact_duplicates(table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches for every hundredth vector among all others."""
    return top_k.exact_top_k(table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its group of near-duplicates."""
    return near_duplicates.near_duplicate_components(table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality.score_quality(table(spark, base, "documents"), table(spark, base, "labels"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them."""
    return pieces.encode(table(spark, base, "documents"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of a language are apart, and by which terms."""
    return divergence.source_divergence(table(spark, base, "documents"))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """For every document, whether it keeps to the quality rules."""
    return quality_rules.apply_rules(table(spark, base, "documents"))
