"""Whether completed invoices reached the general ledger with their full amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.sources.tables import read_table

RECEIVABLES_ACCOUNT = "1200"


def invoice_posting_check(spark: SparkSession, source_dir: str, tolerance_pct: float = 5.0) -> DataFrame:
    """Every completed invoice with its amount in USD, what the receivables account shows, and a status.

    Ledger lines are summed per invoice before the join, so each invoice meets one row.
    """
    posted = (
        read_table(spark, source_dir, "journal_lines")
        .where((F.col("account") == RECEIVABLES_ACCOUNT) & F.col("trx_id").isNotNull())
        .groupBy("trx_id")
        .agg(
            F.sum(F.coalesce("entered_dr", F.lit(0.0)) - F.coalesce("entered_cr", F.lit(0.0))).alias("posted_usd"),
            F.coalesce(F.bool_or(F.col("je_status") == "U"), F.lit(False)).alias("has_unposted"),
        )
    )
    rate = F.when(F.col("currency") == "USD", 1.0).when(F.col("currency").isNotNull(), F.col("applied_exchange_rate"))
    expected = (F.col("invoice_amount") + F.col("tax_amount")) * rate
    invoices = read_table(spark, source_dir, "invoices").where(F.col("complete_flag") == "Y").withColumn("expected_usd", expected)
    apart = F.abs(F.col("posted_usd") - F.col("expected_usd"))
    status = (
        F.when(F.col("posted_usd").isNull(), "NOT_POSTED")
        .when(F.col("expected_usd").isNull(), "NO_RATE")
        .when(apart > F.lit(tolerance_pct / 100) * F.abs("expected_usd") + 0.01, "AMOUNT_DIFFERS")
        .when(F.col("has_unposted"), "UNPOSTED")
        .otherwise("POSTED")
    )
    return invoices.join(posted, "trx_id", "left").select(
        "trx_id", "trx_number", "customer_id", "expected_usd", "posted_usd",
        F.round(F.col("expected_usd") - F.coalesce("posted_usd", F.lit(0.0)), 2).alias("difference_usd"),
        status.alias("posting_status"),
    )
