"""Exchange-rate checks: applied rate versus the market rate of the transaction day.

The market feed is one row per currency and day (a few thousand rows per
currency pair over the whole history), so the join to invoices is
broadcast by adaptive execution from its measured size; the invoices side
is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators.expectations import Expectation, enforce
from leakguard.operators.lookup import customer_names
from leakguard.sources.tables import read_table

FX_EXPECTATIONS = [
    Expectation("market_rate_positive", "market_rate IS NULL OR market_rate > 0", "warn"),
    Expectation("currency_present", "currency IS NOT NULL", "warn"),
    Expectation("applied_rate_positive", "applied_exchange_rate IS NULL OR applied_exchange_rate > 0", "warn"),
]


def market_rates_to_usd(fx_rates: DataFrame) -> DataFrame:
    """One market rate per (currency, day); repeated copies collapse."""
    return (
        fx_rates.where(F.col("to_currency") == "USD")
        .groupBy("from_currency", "conversion_date")
        .agg(F.max("conversion_rate").alias("market_rate"))
    )


def _invoice_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    invoices = read_table(spark, source_dir, "invoices")
    rates = market_rates_to_usd(read_table(spark, source_dir, "fx_rates"))
    return invoices.join(
        rates,
        (invoices.currency == rates.from_currency) & (invoices.trx_date == rates.conversion_date),
        "left",
    ).drop("from_currency", "conversion_date")


def _deviation(applied: F.Column, market: F.Column) -> F.Column:
    return F.abs(applied - market) / market


def fx_rate_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag invoices whose applied rate deviates more than 1% from the market rate."""
    j = _invoice_rates(spark, source_dir)
    names = customer_names(read_table(spark, source_dir, "accounts"))
    applied, market = F.col("applied_exchange_rate"), F.col("market_rate")
    flagged = F.coalesce(
        F.col("currency").isNotNull()
        & (F.col("currency") != "USD")
        & applied.isNotNull()
        & market.isNotNull()
        & (market != 0)
        & (_deviation(applied, F.when(market != 0, market)) > 0.01),
        F.lit(False),
    )
    out = j.join(names, "customer_id", "left").select(
        "trx_id",
        "trx_number",
        "trx_date",
        "currency",
        "invoice_amount",
        "applied_exchange_rate",
        "market_rate",
        "customer_id",
        "account_name",
        flagged.alias("rate_deviation_flag"),
        F.when(flagged, F.col("invoice_amount") * _deviation(applied, market)).otherwise(F.lit(0.0)).alias("amount_at_risk"),
        F.lit("rule_based").alias("detection_method"),
    )
    return enforce(out, "fx_rate_validation", FX_EXPECTATIONS)


def fx_outcome_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count invoices and amounts by why their rate can or cannot be validated."""
    j = _invoice_rates(spark, source_dir)
    supported = (
        read_table(spark, source_dir, "fx_rates").select(F.col("from_currency").alias("supported")).distinct()
    )
    j = j.join(supported, j.currency == supported.supported, "left")
    applied, market = F.col("applied_exchange_rate"), F.col("market_rate")
    status = (
        F.when(F.col("currency") == "USD", "NOT_APPLICABLE")
        .when(F.col("currency").isNull() | F.col("supported").isNull(), "fx_unsupported_currency")
        .when(applied.isNull(), "fx_missing_applied_rate")
        .when(market.isNull(), "fx_missing_market_rate")
        .when(F.coalesce(_deviation(applied, F.when(market != 0, market)) > 0.01, F.lit(False)), "fx_rate_deviation")
        .otherwise("WITHIN_TOLERANCE")
    )
    return (
        j.withColumn("fx_status", status)
        .groupBy("fx_status")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("invoice_count"),
            F.sum("invoice_amount").alias("total_invoice_amount"),
            F.countDistinct("customer_id").cast("bigint").alias("customers"),
        )
    )


def fx_rate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market-feed coverage per currency pair: span, missing days, repeats and conflicts."""
    fx = read_table(spark, source_dir, "fx_rates")
    per_day = fx.groupBy("from_currency", "to_currency", "conversion_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("conversion_rate", "conversion_type", "rate_source").alias("variants"),
        F.count_distinct("conversion_rate").alias("rates"),
    )
    return per_day.groupBy("from_currency", "to_currency").agg(
        F.min("conversion_date").alias("first_date"),
        F.max("conversion_date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("days_present"),
        (F.sum("n") - F.sum("variants")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("rates") > 1).cast("bigint").alias("conflicting_days"),
    ).select(
        "from_currency",
        "to_currency",
        "first_date",
        "last_date",
        "days_present",
        (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint").alias("days_missing"),
        "repeated_rows",
        "conflicting_days",
    )
