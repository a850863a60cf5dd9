"""Ratable revenue schedules: spread an amount over consecutive months.

``ratable_schedule`` turns one row per contract or invoice into ``months``
rows (a bounded explode), each with its recognition month, its share of the
amount and RECOGNIZED/DEFERRED status as of a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.functions.columns import as_of_date, month_period


def ratable_schedule(df: DataFrame, start_month: str, amount: str, as_of: str, months: int = 12) -> DataFrame:
    """Add ``period_index``, ``period_month``, ``period_name``, ``period_amount`` and ``rec_status``."""
    out = df.withColumn("period_index", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    month = F.add_months(F.trunc(start_month, "month"), F.col("period_index"))
    return (
        out.withColumn("period_month", month)
        .withColumn("period_name", month_period(month))
        .withColumn("period_amount", F.col(amount) / months)
        .withColumn(
            "rec_status",
            F.when(F.col("period_month") <= F.trunc(as_of_date(as_of), "month"), "RECOGNIZED").otherwise("DEFERRED"),
        )
    )
