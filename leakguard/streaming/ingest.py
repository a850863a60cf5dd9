"""Exactly-once ingest of documents, invoice-line extracts and case events.

Each job is a ``foreachBatch`` sink with a checkpoint, triggered with
``availableNow`` (process what is there, then stop).  The keys seen so far are
kept in the stream's own state, so a batch looks up only the keys it brings and
reads nothing that landed before.  Every micro-batch is written to its own
``batch_id=N`` folder with overwrite; a batch that is replayed after a failure
starts from the state before it and writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakguard.operators.expectations import Expectation, expectation_counts, union_all
from leakguard.sources import storage
from leakguard.sources.tables import SCHEMAS
from leakguard.streaming.sources import empty_files, split_by_schema

DOC_KINDS = ("contract", "invoice", "other")
DOC_EXPECTATIONS = [Expectation("has_content", "length > 0", "warn")]
DOC_SCHEMA = T.StructType(
    list(SCHEMAS["doc_files"].fields)
    + [T.StructField("doc_kind", T.StringType(), True), T.StructField("has_content", T.BooleanType(), True)]
)
LINE_TYPES = ("LINE", "ADJUSTMENT")
QUARANTINE_SCHEMA = T.StructType(list(SCHEMAS["invoice_lines"].fields) + [T.StructField("quarantine_reason", T.StringType(), True)])
BAD_FILES = "path string, quarantine_reason string"
EVENT_SCHEMA = T.StructType(list(SCHEMAS["case_events"].fields) + [T.StructField("late", T.BooleanType(), True)])
LATE_AFTER_HOURS = 24


# State that does not have to fit in memory: on the executors' disks, backed up with the checkpoint.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available once, exactly-once via the checkpoint, then stop."""
    stream.sparkSession.conf.set(*STATE_STORE)
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """The first row of every ``key``, however much later its copies arrive: keys never leave the state."""
    return stream.dropDuplicates([key])


def doc_kind(path: F.Column) -> F.Column:
    return (
        F.when(path.startswith("landing/contracts/"), "contract")
        .when(path.startswith("landing/invoices/"), "invoice")
        .otherwise("other")
    )


def ingest_documents(stream: DataFrame, bronze_root: str, checkpoint: str) -> None:
    """Land new .pdf files (any letter case) once each, one bronze table per document kind."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("doc_kind", doc_kind(F.col("path"))).withColumn("has_content", F.col("length") > 0).persist()
        for kind in DOC_KINDS:
            storage.write_batch(new.where(F.col("doc_kind") == kind), f"{bronze_root}/{kind}", batch_id)
        storage.write_batch(
            expectation_counts(new, "doc_file_ingest", DOC_EXPECTATIONS).withColumn("batch", F.lit(batch_id)),
            f"{bronze_root}/_expectations",
            batch_id,
        )
        new.unpersist()

    run_available(first_arrivals(stream.where(F.lower("path").endswith(".pdf")), "path"), handle, checkpoint)


def read_documents(spark: SparkSession, bronze_root: str) -> DataFrame:
    return union_all([storage.read_batches(spark, f"{bronze_root}/{k}", DOC_SCHEMA) for k in DOC_KINDS]).drop("batch_id")


def quarantine_reason() -> F.Column:
    checks = [(F.col(c).isNull(), f"{c} is NULL") for c in ("line_id", "trx_id", "quantity", "unit_selling_price", "extended_amount")]
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, text).otherwise(reason)
    bad_type = F.col("line_type").isNull() | ~F.col("line_type").isin(*LINE_TYPES)
    return F.coalesce(reason, F.when(bad_type, F.lit("line_type not LINE or ADJUSTMENT")))


def ingest_invoice_lines(files: DataFrame, folder: str, root: str) -> None:
    """Land accepted invoice lines once per line_id; rows and whole files that break the schema go to quarantine.

    ``files`` streams the paths of new extracts in ``folder``.  Those that
    cannot be read, or have a column of another type, are listed in
    ``quarantine_files``.  The rows of the others are sorted into
    ``quarantine`` and ``accepted``, and a second stream takes each accepted
    line to ``bronze`` when its line_id first arrives.
    """
    spark = files.sparkSession
    schema = SCHEMAS["invoice_lines"]

    def admit(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]  # at most FILES_PER_BATCH
        good, bad = split_by_schema(spark, paths, schema) if paths else ([], [])
        refused = [(path, "columns do not match the declared schema") for path in bad]
        storage.write_batch(spark.createDataFrame(refused, BAD_FILES), f"{root}/quarantine_files", batch_id)
        reader = spark.read.schema(schema)
        lines = reader.parquet(*good) if good else spark.createDataFrame([], schema)
        tagged = lines.withColumn("quarantine_reason", quarantine_reason()).persist()
        storage.write_batch(tagged.where(F.col("quarantine_reason").isNotNull()), f"{root}/quarantine", batch_id)
        storage.write_batch(tagged.where(F.col("quarantine_reason").isNull()).select(*schema.fieldNames()), f"{root}/accepted", batch_id)
        tagged.unpersist()

    run_available(files, admit, f"{root}/_checkpoint")
    # The file stream never mentions files without any content: these are listed as the folder has them now.
    torn = [(path, "empty file") for path in empty_files(spark, folder)]
    storage.write_batch(spark.createDataFrame(torn, BAD_FILES), f"{root}/quarantine_files", -1)
    if storage.exists(spark, f"{root}/accepted"):
        accepted = first_arrivals(spark.readStream.schema(schema).parquet(f"{root}/accepted/*"), "line_id")
        run_available(accepted, lambda batch, batch_id: storage.write_batch(batch, f"{root}/bronze", batch_id), f"{root}/_checkpoint_lines")


def land_case_events(stream: DataFrame, bronze_root: str, checkpoint: str) -> None:
    """Land each case event once, sorted by event time per batch, counting late arrivals.

    Files may arrive in any order, so no watermark decides what is too old.
    """
    late = F.col("ingest_ts") > F.col("event_ts") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    marked = stream.withColumn("late", F.coalesce(late, F.lit(False)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.repartitionByRange("event_ts", "event_id").sortWithinPartitions("event_ts", "event_id").persist()
        storage.write_batch(new, bronze_root, batch_id)
        metrics = new.agg(F.count(F.lit(1)).alias("events"), F.count_if("late").alias("late_events"))
        storage.write_batch(metrics.withColumn("batch", F.lit(batch_id)), f"{bronze_root}_metrics", batch_id)
        new.unpersist()

    run_available(first_arrivals(marked, "event_id"), handle, checkpoint)


def read_case_events(spark: SparkSession, bronze_root: str) -> DataFrame:
    return storage.read_batches(spark, bronze_root, EVENT_SCHEMA).drop("batch_id")
