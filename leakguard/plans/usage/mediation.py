"""Network usage lost or charged twice between the network and the bill.

A network element may send a record again, and it then arrives under a new id.
Records of one event agree in circuit, type, start and quantity, so an event
counts as charged when any of its records was rated; further rated ones are
charged twice.  A failed record that came through when sent again is no loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard.sources.tables import read_table

EVENT = ["circuit_id", "usage_type", "start_ts", "quantity"]
ISSUES = {"FAILED": "FAILED_MEDIATION", "SUPPRESSED": "SUPPRESSED", "PROCESSED": "NOT_RATED"}


def mediation_rows(records: DataFrame) -> DataFrame:
    """Usage records that were not charged, or charged although another record of the event was."""
    event = Window.partitionBy(*EVENT)  # the few records of one start on one circuit
    j = records.dropDuplicates(["usage_id"]).withColumns({
        "charged_id": F.min(F.when(F.col("rated_amount").isNotNull(), F.col("usage_id"))).over(event),
        "first_id": F.min(F.when(F.col("mediation_status") != "DUPLICATE_DETECTED", F.col("usage_id"))).over(event),
    })
    rated = F.col("rated_amount").isNotNull()
    twice = rated & (F.col("usage_id") != F.col("charged_id"))
    status = F.col("mediation_status")
    issue = F.when(twice, "RATED_TWICE")
    for name, text in ISSUES.items():
        issue = issue.when(~rated & (status == name), text)
    # An event without any charge is missing once, however many of its records failed.
    missing = F.col("charged_id").isNull() & (F.col("usage_id") == F.col("first_id"))
    return j.withColumn("issue", issue).where("issue is not null").select(
        "usage_id", "source_record_id", "circuit_id", "customer_id", "usage_type", "quantity", "mediation_status", "issue",
        F.trunc(F.col("start_ts").cast("date"), "month").alias("usage_month"),
        F.when(missing, F.round(F.col("quantity") * F.col("unit_rate"), 2)).otherwise(F.lit(0.0)).alias("unbilled_amount"),
        F.when(twice, F.col("rated_amount")).otherwise(F.lit(0.0)).alias("overbilled_amount"),
        F.when(twice, F.col("charged_id")).alias("charged_usage_id"),
    )


def mediation_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage that failed mediation, was suppressed, never rated or rated twice, with unbilled and overbilled amounts."""
    return mediation_rows(read_table(spark, source_dir, "usage_records"))
