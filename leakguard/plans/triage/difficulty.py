"""How hard an exception will be to recover, judged by how earlier cases ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.functions.columns import case_key
from leakguard.operators.materialize import cut_lineage
from leakguard.plans.cases.fold import closed_cases
from leakguard.plans.register.identity import exception_identity
from leakguard.sources.tables import read_table

NEUTRAL_RECOVERY_RATE, NEUTRAL_HOURS = 0.5, 8.0


def case_outcomes(events: DataFrame) -> DataFrame:
    """Closed cases with their outcome and the hours they took."""
    false_alarm = F.lower(F.trim("write_off_reason")) == "false positive"
    hours = (F.unix_micros(F.col("updated_ts").cast("timestamp")) - F.unix_micros(F.col("opened_ts").cast("timestamp"))) / 3.6e9
    outcome = F.when(F.col("status") == "Recovered", "RECOVERED").when(false_alarm, "FALSE_POSITIVE").otherwise("WRITTEN_OFF")
    return closed_cases(events).select("case_key", "check_type", outcome.alias("outcome"), hours.alias("hours"))


def share_of(outcome: str) -> F.Column:
    return F.avg((F.col("outcome") == outcome).cast("double"))


def feedback_per_customer(exceptions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of a customer's closed cases that were written off, each case once however many exceptions share it."""
    cases = exceptions.where(F.col("customer_id").isNotNull()).select("customer_id", case_key("check_type", "reference_id").alias("case_key")).distinct()
    return cases.join(outcomes, "case_key").groupBy("customer_id").agg(share_of("WRITTEN_OFF").alias("cust_writeoff_rate"))


def recovery_difficulty(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every exception with the outcomes of closed cases of its check type and customer, and a difficulty score."""
    exceptions = cut_lineage(exception_identity(spark, source_dir, as_of).select("exception_id", "check_type", "customer_id", "reference_id"))
    outcomes = cut_lineage(case_outcomes(read_table(spark, source_dir, "case_events")))
    per_type = outcomes.groupBy("check_type").agg(
        F.count(F.lit(1)).alias("ct_feedback_count"),
        share_of("RECOVERED").alias("ct_recovery_rate"),
        share_of("WRITTEN_OFF").alias("ct_writeoff_rate"),
        share_of("FALSE_POSITIVE").alias("ct_false_positive_rate"),
        F.avg("hours").alias("ct_avg_hours"),
    )
    none = {"ct_feedback_count": 0, "ct_recovery_rate": NEUTRAL_RECOVERY_RATE, "ct_writeoff_rate": 0.0,
            "ct_false_positive_rate": 0.0, "ct_avg_hours": NEUTRAL_HOURS, "cust_writeoff_rate": 0.0}
    rated = exceptions.join(per_type, "check_type", "left").join(feedback_per_customer(exceptions, outcomes), "customer_id", "left").fillna(none)
    score = (
        0.4 * (1 - F.col("ct_recovery_rate")) + 0.9 * F.col("ct_writeoff_rate") + 0.6 * F.col("cust_writeoff_rate")
        + 0.1 * F.least(F.col("ct_avg_hours") / 15, F.lit(1.0))
    )
    return rated.select("exception_id", "check_type", "customer_id", *none, score.alias("recovery_difficulty_score"))
