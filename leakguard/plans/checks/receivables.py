"""Receivable checks: aging with DSO and collection risk, and overpayments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.functions.columns import aging_bucket, as_of_date
from leakguard.operators.expectations import Expectation, enforce
from leakguard.operators.lookup import customer_names
from leakguard.operators.ranking import global_row_number
from leakguard.sources.tables import read_table

AGING_EXPECTATIONS = [
    Expectation("total_outstanding_non_negative", "total_outstanding >= 0", "drop"),
    Expectation("collection_risk_known", "collection_risk IN ('LOW', 'MEDIUM', 'HIGH')", "drop"),
]


def ar_aging_rows(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Aging rows before the drop expectations (used for expectation counts)."""
    invoices = read_table(spark, source_dir, "invoices").where(
        (F.col("ar_status") == "OP") & F.col("customer_id").isNotNull()
    )
    bucket = aging_bucket(F.datediff(as_of_date(as_of), F.col("due_date")))
    grouped = invoices.groupBy("customer_id", bucket.alias("aging_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("invoice_count"),
        F.sum("amount_due_remaining").alias("total_outstanding"),
        F.sum("amount_due_original").alias("total_billed"),
    )
    names = customer_names(read_table(spark, source_dir, "accounts")).withColumnRenamed("account_name", "customer_name")
    dso = F.when(
        F.col("total_billed") > 0, F.round(F.col("total_outstanding") / (F.col("total_billed") / 365), 1)
    ).otherwise(F.lit(0.0))
    risk = (
        F.when(F.col("aging_bucket").isin("61-90", "90+"), "HIGH")
        .when(F.col("aging_bucket") == "31-60", "MEDIUM")
        .otherwise("LOW")
    )
    return grouped.join(names, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "aging_bucket",
        "invoice_count",
        "total_outstanding",
        "total_billed",
        dso.alias("estimated_dso_days"),
        risk.alias("collection_risk"),
        F.lit("rule_based").alias("detection_method"),
    )


def ar_aging_analysis(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open receivables per customer and aging bucket with DSO and a collection-risk grade.

    Aggregation is partial per task before the shuffle, so a customer that
    holds a large share of invoices costs one pre-aggregated row per task.
    """
    return enforce(ar_aging_rows(spark, source_dir, as_of), "ar_aging_analysis", AGING_EXPECTATIONS)


def overpayment_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices paid beyond their amount due, with the overpaid sum."""
    invoices = read_table(spark, source_dir, "invoices").where(F.col("amount_due_remaining") < 0)
    names = customer_names(read_table(spark, source_dir, "accounts"))
    return invoices.join(names, "customer_id", "left").select(
        "trx_id",
        "trx_number",
        "customer_id",
        "account_name",
        "due_date",
        "amount_due_original",
        (-F.col("amount_due_remaining")).alias("overpaid_amount"),
    )


# Recommended collection action by the oldest overdue bucket with an open balance.
ACTIONS = [
    ("escalate_legal", "90+"),
    ("payment_plan", "61-90"),
    ("call_customer", "31-60"),
    ("send_reminder", "1-30"),
    ("monitor", "Current"),
]


def collections_view(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """18-column collections view: one row per customer with open receivables."""
    invoices = read_table(spark, source_dir, "invoices").where(
        (F.col("ar_status") == "OP") & F.col("customer_id").isNotNull()
    )
    days = F.datediff(as_of_date(as_of), F.col("due_date"))
    bucket = aging_bucket(days)

    def in_bucket(name: str) -> F.Column:
        return F.sum(F.when(bucket == name, F.col("amount_due_remaining")).otherwise(F.lit(0.0)))

    per = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_invoices"),
        F.sum("amount_due_remaining").alias("total_outstanding"),
        F.sum("amount_due_original").alias("total_billed"),
        in_bucket("Current").alias("current_amount"),
        in_bucket("1-30").alias("amount_1_30"),
        in_bucket("31-60").alias("amount_31_60"),
        in_bucket("61-90").alias("amount_61_90"),
        in_bucket("90+").alias("amount_90_plus"),
        F.max(days).cast("int").alias("oldest_days_past_due"),
        F.max("due_date").alias("last_due_date"),
        F.sum(F.when(F.col("amount_due_remaining") < 0, -F.col("amount_due_remaining")).otherwise(F.lit(0.0))).alias("overpaid_amount"),
    )
    accounts = read_table(spark, source_dir, "accounts")
    profile = (
        accounts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("account_id", F.trim("account_name").alias("n"), "credit_class")).alias("p"))
        .select("customer_id", F.col("p.n").alias("account_name"), F.col("p.credit_class").alias("credit_class"))
    )
    action = F.lit("monitor")
    for name, bucket_name in reversed(ACTIONS[:-1]):
        col = {"90+": "amount_90_plus", "61-90": "amount_61_90", "31-60": "amount_31_60", "1-30": "amount_1_30"}[bucket_name]
        action = F.when(F.col(col) > 0, name).otherwise(action)
    dso = F.when(F.col("total_billed") > 0, F.round(F.col("total_outstanding") / (F.col("total_billed") / 365), 1)).otherwise(F.lit(0.0))
    risk = (
        F.when((F.col("amount_61_90") + F.col("amount_90_plus")) > 0, "HIGH")
        .when(F.col("amount_31_60") > 0, "MEDIUM")
        .otherwise("LOW")
    )
    return per.join(profile, "customer_id", "left").select(
        "customer_id", "account_name", "credit_class", "open_invoices", "total_outstanding", "total_billed",
        "current_amount", "amount_1_30", "amount_31_60", "amount_61_90", "amount_90_plus", "oldest_days_past_due",
        "last_due_date", "overpaid_amount", dso.alias("estimated_dso_days"), risk.alias("collection_risk"),
        action.alias("recommended_action"),
        (F.col("amount_61_90") + F.col("amount_90_plus")).alias("amount_at_risk"),
    )


def receivables_queue(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                      row_limit: int | None = None) -> DataFrame:
    """Customers with open receivables, most overdue dollars first."""
    view = collections_view(spark, source_dir, as_of)
    order = [F.col("amount_at_risk").desc(), F.col("total_outstanding").desc(), F.col("customer_id").asc()]
    ranked = global_row_number(view, order, name="queue_rank").withColumn("queue_rank", F.col("queue_rank").cast("int"))
    if row_limit is not None:
        ranked = ranked.where(F.col("queue_rank") <= int(row_limit))
    return ranked.select("queue_rank", *view.columns)
