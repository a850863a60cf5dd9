"""Customer reconciliation health scorecard.

Each component is a per-customer aggregate of one check; all of them and
the register totals are hash-partitioned on customer_id, so the fan-in of
left joins onto the customer profile reuses one partitioning instead of
reshuffling per join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.operators.expectations import Expectation, enforce
from leakguard.operators.lookup import customer_profiles
from leakguard.plans.register.register import register_checks, register_from_checks
from leakguard.sources.tables import read_table

# Composite weights of the four component scores.
WEIGHTS = {"price": 0.35, "discount": 0.25, "collection": 0.20, "doc": 0.20}

SCORECARD_EXPECTATIONS = [
    Expectation("composite_in_range", "composite_health_score BETWEEN 0 AND 100", "fail"),
    Expectation("risk_tier_known", "risk_tier IN ('GREEN', 'AMBER', 'RED')", "fail"),
    Expectation("customer_id_present", "customer_id IS NOT NULL", "fail"),
]


def _share_score(df: DataFrame, bad: F.Column, name: str) -> DataFrame:
    return (
        df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg((100.0 * (1 - F.count_if(bad) / F.count(F.lit(1)))).alias(name))
    )


def scorecard_from(checks: dict[str, DataFrame], register: DataFrame, accounts: DataFrame, guard: bool = True) -> DataFrame:
    price = _share_score(checks["contract_price_check"], F.col("reconciliation_status") == "MISMATCH", "price")
    discount = _share_score(checks["discount_authorization_check"], F.col("unauthorized_discount"), "discount")
    doc = _share_score(checks["doc_contract_check"], F.col("total_mismatches") > 0, "doc")
    dso = (
        checks["ar_aging_analysis"].where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("estimated_dso_days").alias("max_dso"))
    )
    totals = (
        register.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount_at_risk").alias("reg_amount"), F.count(F.lit(1)).alias("reg_rows"))
    )
    j = (
        customer_profiles(accounts)
        .join(price, "customer_id", "left")
        .join(discount, "customer_id", "left")
        .join(dso, "customer_id", "left")
        .join(doc, "customer_id", "left")
        .join(totals, "customer_id", "left")
    )
    collection = (
        F.when(F.col("max_dso").isNull() | (F.col("max_dso") <= 30), 100.0)
        .when(F.col("max_dso") <= 60, 75.0)
        .when(F.col("max_dso") <= 90, 50.0)
        .otherwise(25.0)
    )
    j = j.withColumn("collection", collection)
    composite = (
        WEIGHTS["price"] * F.coalesce("price", F.lit(100.0))
        + WEIGHTS["discount"] * F.coalesce("discount", F.lit(100.0))
        + WEIGHTS["collection"] * F.col("collection")
        + WEIGHTS["doc"] * F.coalesce("doc", F.lit(100.0))
    )
    j = j.withColumn("composite", composite)
    tier = F.when(F.col("composite") >= 90, "GREEN").when(F.col("composite") >= 70, "AMBER").otherwise("RED")
    out = j.select(
        "customer_id",
        "account_name",
        "account_status",
        "arpu_tier",
        "billing_currency",
        F.round("price", 1).alias("price_accuracy_score"),
        F.round("discount", 1).alias("discount_compliance_score"),
        F.round("collection", 1).alias("collection_efficiency_score"),
        F.round("doc", 1).alias("doc_consistency_score"),
        F.round("composite", 1).alias("composite_health_score"),
        tier.alias("risk_tier"),
        F.coalesce("reg_amount", F.lit(0.0)).alias("total_amount_at_risk"),
        F.coalesce("reg_rows", F.lit(0)).cast("bigint").alias("total_exceptions"),
    )
    return enforce(out, "customer_scorecard", SCORECARD_EXPECTATIONS) if guard else out


def customer_scorecard(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer price, discount, collection and document scores, a weighted composite and tier."""
    accounts = read_table(spark, source_dir, "accounts")
    checks = register_checks(spark, source_dir, as_of)
    register = register_from_checks(checks, accounts)
    return scorecard_from(checks, register, accounts)
