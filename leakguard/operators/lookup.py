"""Dimension lookups shared by many checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_profiles(accounts: DataFrame) -> DataFrame:
    """One row per golden customer_id, taken from its lowest account_id.

    A customer may have several CRM accounts; the profile (trimmed name,
    status, tier, currency) comes from the lowest account_id.  One hash
    aggregate with map-side partial aggregation, so a customer with many
    accounts is no hot spot.
    """
    profile = F.struct(
        F.col("account_id"),
        F.trim("account_name").alias("account_name"),
        F.col("account_status"),
        F.col("arpu_tier"),
        F.col("currency").alias("billing_currency"),
    )
    return (
        accounts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(profile).alias("p"))
        .select("customer_id", "p.account_name", "p.account_status", "p.arpu_tier", "p.billing_currency")
    )


def customer_names(accounts: DataFrame) -> DataFrame:
    """customer_id -> trimmed account_name of its lowest account_id."""
    return (
        accounts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min_by(F.trim("account_name"), "account_id").alias("account_name"))
    )
