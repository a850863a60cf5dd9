"""Quote checks: discounts beyond the approved ceiling and accepted quotes past expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.functions.columns import as_of_date
from leakguard.operators.expectations import Expectation, enforce
from leakguard.sources.tables import read_table

DISCOUNT_EXPECTATIONS = [
    Expectation(
        "applied_discount_in_range",
        "applied_discount_pct IS NULL OR applied_discount_pct BETWEEN 0 AND 100",
        "warn",
    ),
    Expectation("overrun_non_negative", "discount_overrun_amount >= 0", "warn"),
]


def discount_authorization_check(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Applied discount of every approved quote line against its deal-desk ceiling.

    Quote lines carry their quote's single approval, so no join to an
    approval table is needed; accounts join on account_id (one row each).
    """
    quotes = read_table(spark, source_dir, "quote_lines").where(F.col("approved_discount_pct").isNotNull())
    accounts = read_table(spark, source_dir, "accounts").select("account_id", "customer_id", "account_name")
    applied, approved = F.col("discount_pct"), F.col("approved_discount_pct")
    unauthorized = F.coalesce(applied > approved, F.lit(False))
    out = quotes.join(accounts, "account_id", "left").select(
        "quote_line_id",
        "quote_id",
        "account_id",
        "customer_id",
        "account_name",
        "product_code",
        applied.alias("applied_discount_pct"),
        approved.alias("approved_discount_pct"),
        "quote_expiration_date",
        "quote_status",
        unauthorized.alias("unauthorized_discount"),
        F.coalesce(
            (F.col("quote_status") == "Accepted") & (F.col("quote_expiration_date") < as_of_date(as_of)), F.lit(False)
        ).alias("expired_quote_still_active"),
        F.when(unauthorized, F.col("customer_price") * (applied - approved) / 100)
        .otherwise(F.lit(0.0))
        .alias("discount_overrun_amount"),
        F.lit("rule_based").alias("detection_method"),
    )
    return enforce(out, "discount_authorization_check", DISCOUNT_EXPECTATIONS)


def expired_quote_check(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Accepted quotes past expiry but still active, one row per quote and customer."""
    rows = discount_authorization_check(spark, source_dir, as_of).where(F.col("expired_quote_still_active"))
    return rows.groupBy("quote_id", "customer_id", "account_name").agg(
        F.min("quote_expiration_date").alias("quote_expiration_date"),
        F.count(F.lit(1)).cast("bigint").alias("quote_lines"),
        F.lit(0.0).alias("amount_at_risk"),
        F.lit("rule_based").alias("detection_method"),
    )
