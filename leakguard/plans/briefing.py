"""The morning briefing: what waits in triage, collections, order-to-bill, compliance and recovery."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.operators.expectations import union_all
from leakguard.operators.materialize import cut_lineage
from leakguard.plans.checks.contracts import billing_start_lag, contract_price_check, order_to_bill_gaps
from leakguard.plans.claims.collections import collections_view
from leakguard.plans.claims.disputes import cases_in_usd
from leakguard.plans.documents.checks import doc_contract_check
from leakguard.plans.documents.extract import doc_contract_latest
from leakguard.plans.register.identity import exception_identity
from leakguard.plans.triage.decisions import recommendations
from leakguard.plans.triage.priority import triage_rows
from leakguard.sources import storage
from leakguard.sources.tables import read_table

TOTAL = "ALL"
RECOVERY_FLOOR = 1000.0  # customers with less to recover are not worth a call


def _section(name: str, rows: DataFrame, category: str | None, amount: F.Column, recoverable: F.Column) -> DataFrame:
    """Items and amounts per category, if there is one, and over all rows; the total is there also without any item."""
    sums = [F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_at_risk"), F.sum("recoverable").alias("recoverable")]
    label = F.col(category) if category else F.lit(TOTAL)
    listed = rows.select(label.alias("category"), amount.cast("double").alias("amount"), recoverable.cast("double").alias("recoverable"))
    parts = listed.agg(*sums).select(F.lit(TOTAL).alias("category"), "*")
    if category:
        parts = parts.unionByName(listed.groupBy("category").agg(*sums))
    return parts.withColumn("section", F.lit(name))


def briefing(spark: SparkSession, source_dir: str, as_of: str) -> DataFrame:
    """The rows of one day's briefing."""
    none = F.lit(None)
    exceptions = cut_lineage(exception_identity(spark, source_dir, as_of))  # three sections read them
    recovery = recommendations(exceptions, spark, as_of)
    triage = triage_rows(spark, source_dir, as_of, exceptions).join(recovery.select("exception_id", "expected_recovery_usd"), "exception_id")
    to_chase = collections_view(cases_in_usd(spark, source_dir), exceptions, read_table(spark, source_dir, "accounts"))
    per_customer = recovery.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("amount_at_risk").alias("amount"), F.sum("expected_recovery_usd").alias("recoverable"))
    unbilled = order_to_bill_gaps(spark, source_dir, as_of).select(F.lit("ACTIVE_UNBILLED").alias("kind"), F.col("amount_at_risk").alias("amount"))
    late = billing_start_lag(spark, source_dir).select(F.lit("LATE_START").alias("kind"), F.col("unbilled_estimate").alias("amount"))
    checked = doc_contract_check(spark, source_dir).select("file_name", "db_contract_number", "total_mismatches")
    status = F.when(F.col("db_contract_number").isNull(), "NO_RECORD").when(F.col("total_mismatches") > 0, "NON_COMPLIANT").otherwise("COMPLIANT")
    price = contract_price_check(spark, source_dir).groupBy("contract_number").agg(F.sum("amount_at_risk").alias("price_amount"))
    documents = doc_contract_latest(spark, source_dir).select("file_name").join(checked, "file_name").withColumn("status", status)
    documents = documents.join(price, documents["db_contract_number"] == price["contract_number"], "left")
    at_risk = F.when(F.col("status") == "NON_COMPLIANT", F.coalesce("price_amount", F.lit(0.0))).otherwise(0.0)
    worth_a_call = per_customer.where(F.col("recoverable") >= RECOVERY_FLOOR)
    sections = [
        _section("triage", triage, "triage_priority", F.col("amount_at_risk"), F.col("expected_recovery_usd")),
        _section("collections", to_chase, "recommended_action", F.col("ra_total_at_risk"), F.col("estimated_recoverable_amount")),
        _section("order_to_bill", unbilled.unionByName(late), "kind", F.col("amount"), none),
        _section("compliance", documents, "status", at_risk, none),
        _section("recovery", worth_a_call, None, F.col("amount"), F.col("recoverable")),
    ]
    rows = union_all([cut_lineage(section) for section in sections])  # a few rows each; one plan over all would be very large
    whole = rows.where(F.col("category") == TOTAL).select("section", F.col("items").alias("all_items"))
    estimated = F.col("section").isin("triage", "collections", "recovery")
    return rows.join(whole, "section").select(
        "section", "category", F.col("items").cast("bigint").alias("items"), "amount_at_risk",
        F.when(estimated, F.coalesce("recoverable", F.lit(0.0))).alias("recoverable"),
        F.when(F.col("all_items") > 0, F.col("items") / F.col("all_items")).alias("share_of_items"),
    )


def daily_briefing(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """The morning briefing: items, dollars and likely gains of triage, collections, order-to-bill, compliance and recovery.

    Each day's briefing is kept under its date; a rerun for a date replaces it.
    """
    root = location or storage.work_location(spark, "briefings", hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12])
    storage.replace_table(briefing(spark, source_dir, as_of), f"{root}/as_of={as_of}")
    return storage.read_current(spark, f"{root}/as_of={as_of}")
