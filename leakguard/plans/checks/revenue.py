"""Revenue recognition timing: schedule versus revenue-account ledger credits per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.functions.columns import safe_ratio
from leakguard.operators.expectations import Expectation, enforce
from leakguard.operators.lookup import customer_names
from leakguard.sources.tables import read_table

REVENUE_ACCOUNT = "4000"

REVREC_EXPECTATIONS = [Expectation("period_name_present", "period_name IS NOT NULL", "warn")]


def revenue_recognition_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled recognized revenue against ledger revenue credits per period.

    Both sides aggregate to one row per period before the full outer join,
    so the join is tiny whatever the data volume.  The dominant customer of
    a period is found with an aggregate (no window over the schedule).
    """
    schedule = read_table(spark, source_dir, "revenue_schedule")
    recognized = F.when(F.col("rec_status") == "RECOGNIZED", F.col("recognized_amount")).otherwise(F.lit(0.0))
    sched = schedule.groupBy("period_name").agg(
        F.sum(recognized).alias("scheduled_recognized"),
        F.sum(
            F.when(F.col("rec_status") == "DEFERRED", F.col("recognized_amount")).otherwise(F.lit(0.0))
        ).alias("scheduled_deferred"),
        F.count(F.lit(1)).cast("bigint").alias("schedule_entries"),
    )
    ledger = (
        read_table(spark, source_dir, "journal_lines")
        .where(F.col("account") == REVENUE_ACCOUNT)
        .groupBy(F.col("period_name").alias("gl_period"))
        .agg(F.sum("entered_cr").alias("gl_revenue_posted"))
    )
    invoices = read_table(spark, source_dir, "invoices").select("trx_id", "customer_id")
    per_customer = (
        schedule.select("trx_id", "period_name", recognized.alias("rec"))
        .join(invoices.where(F.col("customer_id").isNotNull()), "trx_id")
        .groupBy(F.col("period_name").alias("dom_period"), "customer_id")
        .agg(F.sum("rec").alias("rec"))
    )
    dominant = per_customer.groupBy("dom_period").agg(
        F.max(F.struct(F.col("rec"), (-F.col("customer_id")).alias("neg_customer"))).alias("top")
    ).select("dom_period", (-F.col("top.neg_customer")).alias("customer_id"))
    names = customer_names(read_table(spark, source_dir, "accounts"))

    j = sched.join(ledger, sched.period_name.eqNullSafe(ledger.gl_period), "full_outer")
    j = j.withColumn("period", F.coalesce("period_name", "gl_period"))
    j = j.join(dominant, j.period == dominant.dom_period, "left").join(names, "customer_id", "left")
    variance = F.coalesce("scheduled_recognized", F.lit(0.0)) - F.coalesce("gl_revenue_posted", F.lit(0.0))
    biggest = F.greatest("scheduled_recognized", "gl_revenue_posted")
    material = F.coalesce(safe_ratio(F.abs(variance), biggest) > 0.05, F.lit(False))
    out = j.select(
        F.col("period").alias("period_name"),
        "customer_id",
        "account_name",
        "scheduled_recognized",
        "scheduled_deferred",
        "schedule_entries",
        "gl_revenue_posted",
        variance.alias("recognition_variance"),
        material.alias("material_timing_mismatch"),
        F.lit("rule_based").alias("detection_method"),
    )
    return enforce(out, "revenue_recognition_check", REVREC_EXPECTATIONS)


def schedule_coverage_check(spark: SparkSession, source_dir: str, as_of: str = "2026-01-15") -> DataFrame:
    """Revenue-schedule rows each invoice should have versus those it has.

    A complete INV invoice is expected to carry one schedule row in its own
    month, plus a 12-month ratable schedule when it bills annual (prepaid)
    contract lines.  Per invoice with an expected or an actual schedule:
    expected and actual rows, missing and unexpected rows (compared per
    period), deferred rows whose recognition date has passed, and a status.
    """
    from leakguard.functions.columns import as_of_date, month_period
    from leakguard.operators.schedule import ratable_schedule

    invoices = read_table(spark, source_dir, "invoices")
    lines = read_table(spark, source_dir, "invoice_lines").where(
        (F.col("line_type") == "LINE") & F.col("contract_line_id").isNotNull()).select("trx_id", "contract_line_id")
    annual = (
        lines.join(read_table(spark, source_dir, "contract_lines")
                   .where(F.col("billing_frequency") == "Annual").select(F.col("line_id").alias("contract_line_id")),
                   "contract_line_id", "left_semi")
        .select("trx_id").distinct()
        .withColumn("has_annual", F.lit(True))
    )
    eligible = invoices.where((F.col("trx_type") == "INV") & (F.col("complete_flag") == "Y")).select(
        "trx_id", "trx_date").join(annual, "trx_id", "left")
    own = eligible.select("trx_id", month_period("trx_date").alias("period_name"))
    ratable = ratable_schedule(eligible.where(F.col("has_annual")).withColumn("one", F.lit(1.0)), "trx_date", "one", as_of)
    expected = own.unionByName(ratable.select("trx_id", "period_name")).groupBy("trx_id", "period_name").agg(
        F.count(F.lit(1)).alias("exp"))
    actual = read_table(spark, source_dir, "revenue_schedule").groupBy("trx_id", "period_name").agg(
        F.count(F.lit(1)).alias("act"),
        F.count_if((F.col("rec_status") == "DEFERRED") & (F.col("recognition_date") <= as_of_date(as_of))).alias("stale"),
    )
    j = expected.join(actual, ["trx_id", "period_name"], "full_outer")
    per = j.groupBy("trx_id").agg(
        F.sum(F.coalesce("exp", F.lit(0))).cast("bigint").alias("expected_rows"),
        F.sum(F.coalesce("act", F.lit(0))).cast("bigint").alias("schedule_rows"),
        F.sum(F.greatest(F.coalesce("exp", F.lit(0)) - F.coalesce("act", F.lit(0)), F.lit(0))).cast("bigint").alias("missing_rows"),
        F.sum(F.greatest(F.coalesce("act", F.lit(0)) - F.coalesce("exp", F.lit(0)), F.lit(0))).cast("bigint").alias("unexpected_rows"),
        F.sum(F.coalesce("stale", F.lit(0))).cast("bigint").alias("overdue_deferrals"),
    )
    status = (
        F.when(F.col("expected_rows") == 0, "UNEXPECTED_SCHEDULE")
        .when((F.col("missing_rows") > 0) | (F.col("unexpected_rows") > 0), "INCOMPLETE")
        .when(F.col("overdue_deferrals") > 0, "STALE_DEFERRAL")
        .otherwise("COMPLETE")
    )
    return per.join(invoices.select("trx_id", "trx_number", "customer_id", "trx_type", "complete_flag"), "trx_id", "left").select(
        "trx_id", "trx_number", "customer_id", "trx_type", "complete_flag", "expected_rows", "schedule_rows",
        "missing_rows", "unexpected_rows", "overdue_deferrals", status.alias("schedule_status"),
    )


def journal_balance_check(spark: SparkSession, source_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Ledger journals whose debits and credits do not balance (repeated extract rows counted once).

    One row per unbalanced journal header: period, lines, debit and credit
    totals, the imbalance, the accounts touched and whether any line is
    unposted.
    """
    lines = read_table(spark, source_dir, "journal_lines").dropDuplicates(["je_header_id", "je_line_num"])
    per = lines.groupBy("je_header_id").agg(
        F.min("period_name").alias("period_name"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("entered_dr"), F.lit(0.0)).alias("total_dr"),
        F.coalesce(F.sum("entered_cr"), F.lit(0.0)).alias("total_cr"),
        F.sort_array(F.collect_set("account")).alias("accounts"),
        F.bool_or(F.col("je_status") != "P").alias("has_unposted"),
    )
    imbalance = F.round(F.col("total_dr") - F.col("total_cr"), 2)
    return per.withColumn("imbalance", imbalance).where(F.abs(F.col("imbalance")) > F.lit(float(tolerance))).select(
        "je_header_id", "period_name", "lines", "total_dr", "total_cr", "imbalance", "accounts", "has_unposted")
