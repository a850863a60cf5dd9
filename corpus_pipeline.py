"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the documents of the next stage.  All but
the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leakguard.llm import exact_dedup, mixing, near_duplicates, packing, quality
from leakguard.sources.storage import work_location


def reject_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return quality.good_documents(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(docs, exact_dedup.new_index(spark))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return near_duplicates.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.ranks_path())


STAGES = [
    ("quality", reject_poor_documents),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in turn over the documents table; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    folder = work_location(spark, "pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
