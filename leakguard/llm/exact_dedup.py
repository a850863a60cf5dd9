"""Exact de-duplication against a persistent index of text digests.

The index is a table of (digest, doc_id), one row per distinct text ever
accepted, bucketed and sorted by digest.  A new batch is hashed, grouped by
digest, anti-joined with the index and the digests that are new are appended:
the index side of that join is read as it lies, without a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.keyed import join_per_key, without_keys
from leakguard.llm.text import ascii_lower, free_name, whole_text
from leakguard.operators.materialize import cut_lineage
from leakguard.sources.storage import work_location

INDEX_BUCKETS = 64


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text with A-Z lower-cased; a null text counts as an empty one."""
    return F.unhex(F.sha2(ascii_lower(whole_text(text)), 256))


class DigestIndex:
    """The digests of all texts accepted so far, kept at ``location`` across sessions."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = INDEX_BUCKETS) -> None:
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, doc_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Index a batch and return a verdict per row: doc_id, digest, keep_id, group_size.

        ``keep_id`` names the document that stays for the row's text: the one
        indexed earlier, else the largest doc_id of the batch (null ids come
        last).  ``group_size`` counts the batch's rows with that text.  Adding
        a batch again changes neither the index nor the verdicts, so a failed
        run can simply be repeated.
        """
        digested = cut_lineage(docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(text).alias("digest")))
        groups = digested.groupBy("digest").agg(F.max("doc_id").alias("newest_id"), F.count(F.lit(1)).alias("group_size"))
        new = groups.join(self.rows(), "digest", "left_anti").select("digest", F.col("newest_id").alias("doc_id"))
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        kept = self.rows().withColumnRenamed("doc_id", "keep_id")
        verdicts = cut_lineage(groups.join(kept, "digest").select("digest", "keep_id", "group_size"))
        return join_per_key(digested, verdicts, "digest", "group_size").select("doc_id", "digest", "keep_id", "group_size")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a folder of its own under the session's shared folder."""
    return DigestIndex(spark, work_location(spark, "digest-index", uuid.uuid4().hex))


def copies_listing(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: the copy that stays, how many there are, and the digest of the normalised text."""
    return index.add(docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row for each text that the index did not hold before, all columns unchanged.

    Of equal texts the row with the largest doc_id stays, a null doc_id being
    the smallest; of rows that repeat both, any one.  An empty table stays empty.
    """
    verdicts = cut_lineage(index.add(docs))
    dropped = verdicts.where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("doc_id", "digest")
    repeated = (
        verdicts.where(F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("group_size") > 1))
        .groupBy("doc_id", "digest")
        .count()
        .where("count > 1")
        .select("doc_id", "digest")
    )
    digest = free_name(docs, "_digest")
    marked = docs.withColumn(digest, text_digest())

    def matching(keys: DataFrame) -> Column:
        return marked["doc_id"].eqNullSafe(keys["doc_id"]) & (marked[digest] == keys["digest"])

    gone = cut_lineage(dropped.unionByName(repeated).distinct())
    kept = without_keys(marked, gone, matching(gone))
    if not repeated.isEmpty():  # a table whose ids are unique is not read again
        kept = kept.unionByName(marked.join(repeated, matching(repeated), "left_semi").dropDuplicates(["doc_id", digest]))
    return kept.drop(digest)
