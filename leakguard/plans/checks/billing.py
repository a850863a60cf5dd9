"""Bill-level checks: revenue waterfall integrity and unusual adjustments and credits.

Invoice lines are repartitioned once by trx_id; de-duplication of repeated
extract rows and the per-invoice aggregate share that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators.lookup import customer_names
from leakguard.sources.tables import read_table

TOLERANCE = 0.01


def invoice_line_totals(invoice_lines: DataFrame) -> DataFrame:
    """Per invoice: gross charges of LINE lines and credits of ADJUSTMENT lines (repeated rows once)."""
    lines = (
        invoice_lines.select("trx_id", "line_id", "line_type", "extended_amount")
        .repartition("trx_id")
        .dropDuplicates(["trx_id", "line_id"])
    )
    return lines.groupBy("trx_id").agg(
        F.coalesce(F.sum(F.when(F.col("line_type") == "LINE", F.col("extended_amount"))), F.lit(0.0)).alias("gross_charges"),
        F.coalesce(F.sum(F.when(F.col("line_type") == "ADJUSTMENT", F.col("extended_amount"))), F.lit(0.0)).alias("credits"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def waterfall_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bill's waterfall: gross charges + credits = invoice amount; amount + tax = amount due."""
    invoices = read_table(spark, source_dir, "invoices")
    totals = invoice_line_totals(read_table(spark, source_dir, "invoice_lines"))
    j = invoices.join(totals, "trx_id", "left")
    gross = F.coalesce("gross_charges", F.lit(0.0))
    credits = F.coalesce("credits", F.lit(0.0))
    net = gross + credits
    line_var = F.col("invoice_amount") - net
    due_var = F.col("amount_due_original") - (F.col("invoice_amount") + F.col("tax_amount"))
    lines_ok = F.abs(line_var) <= TOLERANCE
    due_ok = F.abs(due_var) <= TOLERANCE
    remaining_ok = F.col("amount_due_remaining") <= F.col("amount_due_original") + TOLERANCE
    return j.select(
        "trx_id", "trx_number", "customer_id", "trx_type",
        gross.alias("gross_charges"), credits.alias("credits"), net.alias("net_from_lines"),
        "invoice_amount", "tax_amount", "amount_due_original", "amount_due_remaining",
        F.round(line_var, 2).alias("line_variance"), F.round(due_var, 2).alias("due_variance"),
        lines_ok.alias("lines_match_header"), due_ok.alias("due_matches_components"),
        F.when(lines_ok & due_ok & remaining_ok, "CONSISTENT").otherwise("BROKEN").alias("waterfall_status"),
        F.round(F.greatest(F.abs(line_var), F.abs(due_var)), 2).alias("amount_at_risk"),
    )


def bill_adjustment_check(spark: SparkSession, source_dir: str, max_ratio: float = 0.05, z_limit: float = 2.0) -> DataFrame:
    """Customers whose adjustments and credit memos are unusually large relative to what they are billed.

    ratio = (|adjustment lines| + |credit memos|) / billed LINE amount; a
    customer is flagged when the ratio exceeds ``max_ratio`` or lies more
    than ``z_limit`` population standard deviations above the mean ratio.
    The excess over ``max_ratio`` x billed is the amount at risk.
    """
    invoices = read_table(spark, source_dir, "invoices").select("trx_id", "customer_id", "trx_type", "invoice_amount")
    totals = invoice_line_totals(read_table(spark, source_dir, "invoice_lines"))
    per_invoice = invoices.join(totals, "trx_id", "left").where(F.col("customer_id").isNotNull())
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.sum(F.coalesce("gross_charges", F.lit(0.0))).alias("billed_amount"),
        F.sum(F.abs(F.coalesce("credits", F.lit(0.0)))).alias("adjustment_amount"),
        F.sum(F.when(F.col("trx_type") == "CM", F.abs("invoice_amount")).otherwise(F.lit(0.0))).alias("credit_memo_amount"),
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
    )
    ratio = F.when(F.col("billed_amount") > 0,
                   (F.col("adjustment_amount") + F.col("credit_memo_amount")) / F.col("billed_amount"))
    rated = per_customer.withColumn("adjustment_ratio", ratio)
    stats = rated.agg(F.avg("adjustment_ratio").alias("mu"), F.stddev_pop("adjustment_ratio").alias("sd")).withColumn("_one", F.lit(1))
    j = rated.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one").drop("_one")
    z = F.when(F.col("sd") > 0, (F.col("adjustment_ratio") - F.col("mu")) / F.col("sd"))
    flagged = j.withColumn("zscore", z).where(
        F.coalesce(F.col("adjustment_ratio") > max_ratio, F.lit(False)) | F.coalesce(F.col("zscore") > z_limit, F.lit(False))
    )
    names = customer_names(read_table(spark, source_dir, "accounts"))
    excess = F.col("adjustment_amount") + F.col("credit_memo_amount") - F.lit(max_ratio) * F.col("billed_amount")
    return flagged.join(names, "customer_id", "left").select(
        F.lit("bill_adjustment_anomaly").alias("check_type"),
        F.when(F.col("adjustment_ratio") > 3 * max_ratio, "HIGH").otherwise("MEDIUM").alias("severity"),
        "customer_id", "account_name", "invoices", "billed_amount", "adjustment_amount", "credit_memo_amount",
        F.round("adjustment_ratio", 4).alias("adjustment_ratio"), F.round("zscore", 3).alias("zscore"),
        F.round(F.greatest(excess, F.lit(0.0)), 2).alias("amount_at_risk"),
        F.lit("rule_based").alias("detection_method"),
    )
