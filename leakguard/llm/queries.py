"""The corpus operators applied to whole tables: ``query(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakguard.llm import (
    exact_dedup,
    html_text,
    infilling,
    licenses,
    mixing,
    near_duplicates,
    packing,
    passages,
    pii,
    quality,
    sharding,
    whitening,
)

SHARDS = 16


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place of every document, 16 shards of near equal bytes."""
    return sharding.shard_listing(documents(spark, source_dir), SHARDS)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays, after indexing all of them in a new index."""
    return exact_dedup.copies_listing(documents(spark, source_dir), exact_dedup.new_index(spark))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.mix_listing(documents(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere too."""
    return passages.repeats_listing(documents(spark, source_dir))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingles of every document and the group of near copies it belongs to."""
    return near_duplicates.near_duplicate_components(documents(spark, source_dir))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, and words that give it away."""
    return pii.personal_data_listing(documents(spark, source_dir))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality.quality_listing(documents(spark, source_dir))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, source_dir), packing.ranks_path())


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence that a document is, and those its lines name."""
    return licenses.find_licenses(documents(spark, source_dir))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most, at equal variance."""
    return whitening.whitening_listing(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet"))


def infilling_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, and restored from that."""
    return infilling.infilling_listing(documents(spark, source_dir))
