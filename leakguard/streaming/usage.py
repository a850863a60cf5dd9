"""Monthly network usage per circuit, kept current as usage records arrive.

Both the record ids seen so far and the running sums of every month live in the
stream's state.  A micro-batch therefore reads its own records only, and a
record that comes weeks late corrects the month in which the usage began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakguard.sources import storage
from leakguard.streaming.ingest import first_arrivals, run_available

MONTH_KEYS = ["circuit_id", "usage_type", "usage_month"]
ROLLUP_SCHEMA = T.StructType([
    T.StructField("circuit_id", T.StringType()), T.StructField("usage_type", T.StringType()),
    T.StructField("usage_month", T.DateType()), T.StructField("records", T.LongType()),
    T.StructField("total_quantity", T.DoubleType()), T.StructField("expected_amount", T.DoubleType()),
    T.StructField("rated_amount", T.DoubleType()), T.StructField("unrated_records", T.LongType()),
    T.StructField("last_received_ts", T.TimestampNTZType()),
])


def monthly_sums(records: DataFrame) -> DataFrame:
    """Sums per circuit, usage type and month of the start, over distinct records that mediation did not mark as repeats."""
    month = F.trunc(F.col("start_ts").cast("date"), "month").alias("usage_month")
    counted = records.where(F.col("mediation_status") != "DUPLICATE_DETECTED")
    return first_arrivals(counted, "usage_id").groupBy("circuit_id", "usage_type", month).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("unit_rate")).alias("expected_amount"),
        F.coalesce(F.sum("rated_amount"), F.lit(0.0)).alias("rated_amount"),
        F.count_if(F.col("rated_amount").isNull()).alias("unrated_records"),
        F.max("received_ts").alias("last_received_ts"),
    )


def roll_up_usage(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Keep the monthly sums under ``root``; each batch writes the months it changed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        storage.write_changes(batch, root, batch_id, MONTH_KEYS)

    run_available(monthly_sums(stream), handle, checkpoint, output_mode="update")


def read_monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_changes(spark, root, ROLLUP_SCHEMA, MONTH_KEYS)
