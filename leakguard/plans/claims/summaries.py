"""Headline, breakdown and ranking over lists of exceptions, so that all three agree with the list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.operators.ranking import global_row_number
from leakguard.operators.severity import usual_severity, worst_severity

TOTAL = "ALL"


def breakdown(exceptions: DataFrame, check: str, party: str) -> DataFrame:
    """Per value of ``check``, and in a row ``ALL`` over everything: exceptions, amount, parties and severities."""
    grouped = exceptions.rollup(check).agg(
        F.grouping(check).alias("is_total"),
        F.count(F.lit(1)).alias("exceptions"),
        F.coalesce(F.sum("amount_at_risk"), F.lit(0.0)).alias("amount_at_risk"),
        F.count_distinct(party).alias("parties"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_exceptions"),
        usual_severity("severity").alias("usual_severity"),
        worst_severity("severity").alias("worst_severity"),
    )
    return grouped.withColumn(check, F.when(F.col("is_total") == 1, TOTAL).otherwise(F.col(check))).drop("is_total")


def top_parties(exceptions: DataFrame, check: str, party: str, top_n: int | None) -> DataFrame:
    """Parties by amount at risk, most first, each with its checks and worst severity; exceptions of no party are left out."""
    per_party = exceptions.where(F.col(party).isNotNull()).groupBy(party).agg(
        F.count(F.lit(1)).alias("exceptions"),
        F.sum("amount_at_risk").alias("amount_at_risk"),
        F.array_sort(F.collect_set(check)).alias("checks"),
        usual_severity("severity").alias("usual_severity"),
        worst_severity("severity").alias("worst_severity"),
    )
    ranked = global_row_number(per_party, [F.col("amount_at_risk").desc(), F.col(party).asc()], name="party_rank")
    if top_n is not None:
        ranked = ranked.where(F.col("party_rank") <= int(top_n))
    return ranked.select("party_rank", *per_party.columns).orderBy("party_rank")
