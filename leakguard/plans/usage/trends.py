"""Usage against charges over time: circuits that outgrow their bill, and monthly figures of leakage and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard.functions.columns import safe_ratio
from leakguard.plans.cases.fold import case_lifecycle_fold
from leakguard.plans.checks.contracts import billed_contract_lines, billing_start_lag, contracted_prices, price_gap
from leakguard.plans.usage.mediation import mediation_duplicates
from leakguard.sources.tables import read_table
from leakguard.streaming.usage import monthly_sums

BASELINE_MONTHS = 12
JUMP_DEVIATIONS, STEADY_GROWTH = 1.5, 1.12
NO_LIMIT = -(10**6)  # days


def usage_billing_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circuits and months in which usage left the range of the year before, and whether charges followed.

    Months without usage count as zero, so each circuit's months are filled up
    between its first and last one; the window then holds twelve rows.
    """
    months = (
        monthly_sums(read_table(spark, source_dir, "usage_records"))
        .where(F.col("circuit_id").isNotNull())
        .groupBy("circuit_id", "usage_month")
        .agg(F.sum("expected_amount").alias("usage_value"), F.sum("rated_amount").alias("charged_amount"))
    )
    span = F.sequence(F.min("usage_month"), F.max("usage_month"), F.expr("INTERVAL 1 MONTH"))
    every = months.groupBy("circuit_id").agg(span.alias("m")).select("circuit_id", F.explode("m").alias("usage_month"))
    filled = every.join(months, ["circuit_id", "usage_month"], "left").withColumn("has_usage", F.col("usage_value").isNotNull())
    filled = filled.fillna(0.0, ["usage_value", "charged_amount"])
    in_order = Window.partitionBy("circuit_id").orderBy("usage_month")
    year_before = in_order.rowsBetween(-BASELINE_MONTHS, -1)
    spread = F.stddev_samp("usage_value").over(year_before)
    measured = filled.withColumns({
        "month_number": F.row_number().over(in_order),
        "usage_baseline": F.avg("usage_value").over(year_before),
        "charged_baseline": F.avg("charged_amount").over(year_before),
        "spread": spread,
    }).where(F.col("has_usage") & (F.col("month_number") > BASELINE_MONTHS))
    zscore = safe_ratio(F.col("usage_value") - F.col("usage_baseline"), F.col("spread"))
    outgrown = F.coalesce(
        (F.col("usage_zscore") > JUMP_DEVIATIONS)
        & (F.col("usage_value") > STEADY_GROWTH * F.col("usage_baseline"))
        & (F.col("charged_amount") <= STEADY_GROWTH * F.col("charged_baseline")),
        F.lit(False),
    )
    at_risk = F.when(F.col("outgrown"), F.greatest(F.col("usage_value") - F.col("charged_amount"), F.lit(0.0))).otherwise(0.0)
    return measured.withColumn("usage_zscore", zscore).withColumn("outgrown", outgrown).select(
        "circuit_id", "usage_month", "usage_value", "usage_baseline", "usage_zscore", "charged_amount", "charged_baseline",
        "outgrown", at_risk.alias("amount_at_risk"),
    )


def assurance_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leakage rate, unbilled usage, days to bill and recovery, one row per month with billed lines.

    Every source is summed up per month first; the joins see a few rows each.
    """
    def month(date: str) -> F.Column:
        return F.trunc(F.col(date).cast("date"), "month").alias("kpi_month")

    invoices = read_table(spark, source_dir, "invoices").select("trx_id", "period_start")
    lines = read_table(spark, source_dir, "invoice_lines").where(F.col("line_type") == "LINE")
    billed = (
        lines.select("line_id", "trx_id", "extended_amount").dropDuplicates(["line_id"]).join(invoices, "trx_id")
        .groupBy(month("period_start")).agg(F.sum("extended_amount").alias("billed_amount"))
    )
    mismatch, gap = price_gap()
    under_billed = (
        billed_contract_lines(lines).join(contracted_prices(read_table(spark, source_dir, "contract_lines")), "contract_line_id")
        .where(mismatch & (gap > 0)).withColumn("gap", gap).join(invoices, "trx_id")
        .groupBy(month("period_start")).agg(F.sum("gap").alias("under_billed_amount"))
    )
    usage = mediation_duplicates(spark, source_dir).groupBy(month("usage_month")).agg(F.sum("unbilled_amount").alias("unbilled_usage_amount"))
    lag = billing_start_lag(spark, source_dir, max_lag_days=NO_LIMIT).groupBy(month("start_date")).agg(F.avg("lag_days").alias("days_to_bill"))
    recovered = case_lifecycle_fold(spark, source_dir).where(F.col("status") == "Recovered").groupBy(month("updated_ts")).agg(
        F.count(F.lit(1)).alias("recovered_cases"), F.coalesce(F.sum("recovered_amount"), F.lit(0.0)).alias("recovered_amount"))
    j = billed
    for part in (under_billed, usage, lag, recovered):
        j = j.join(part, "kpi_month", "left")
    j = j.fillna(0, ["under_billed_amount", "unbilled_usage_amount", "recovered_cases", "recovered_amount"])
    leakage = F.col("under_billed_amount") + F.col("unbilled_usage_amount")
    return j.select(
        "kpi_month", "billed_amount", "under_billed_amount", "unbilled_usage_amount",
        safe_ratio(leakage, F.col("billed_amount") + leakage).alias("leakage_rate"), "days_to_bill", "recovered_cases", "recovered_amount",
    )
