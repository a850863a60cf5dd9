"""Row-expectation results of the check, document and register jobs, and the data health gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.operators.expectations import expectation_counts, union_all
from leakguard.plans.checks.contracts import PRICE_CHECK_EXPECTATIONS, contract_price_check
from leakguard.plans.checks.fx import FX_EXPECTATIONS, fx_rate_validation
from leakguard.plans.checks.quotes import DISCOUNT_EXPECTATIONS, discount_authorization_check
from leakguard.plans.checks.receivables import AGING_EXPECTATIONS, ar_aging_rows
from leakguard.plans.checks.revenue import REVREC_EXPECTATIONS, revenue_recognition_check
from leakguard.plans.documents.checks import (
    CONTRACT_CHECK_EXPECTATIONS, INVOICE_CHECK_EXPECTATIONS, doc_contract_check, doc_invoice_check,
)
from leakguard.plans.documents.extract import (
    CONTRACT_EXTRACT_EXPECTATIONS, INVOICE_EXTRACT_EXPECTATIONS, doc_contract_extract, doc_invoice_extract,
)
from leakguard.plans.register.register import REGISTER_EXPECTATIONS, register_checks, register_from_checks
from leakguard.plans.register.scorecard import SCORECARD_EXPECTATIONS, scorecard_from
from leakguard.sources.tables import read_table

STALE_AFTER_HOURS = 72
AUDIT_FAMILIES = ("volume_uniqueness", "row_expectations", "forecast_output")


def expectation_datasets(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    """(dataset name, rows before drop actions, expectations) for every job with expectations."""
    accounts = read_table(spark, source_dir, "accounts")
    checks = register_checks(spark, source_dir, as_of)
    register = register_from_checks(checks, accounts)
    return [
        ("contract_price_check", contract_price_check(spark, source_dir), PRICE_CHECK_EXPECTATIONS),
        ("discount_authorization_check", discount_authorization_check(spark, source_dir, as_of), DISCOUNT_EXPECTATIONS),
        ("fx_rate_validation", fx_rate_validation(spark, source_dir), FX_EXPECTATIONS),
        ("ar_aging_analysis", ar_aging_rows(spark, source_dir, as_of), AGING_EXPECTATIONS),
        ("revenue_recognition_check", revenue_recognition_check(spark, source_dir), REVREC_EXPECTATIONS),
        ("doc_contract_extract", doc_contract_extract(spark, source_dir), CONTRACT_EXTRACT_EXPECTATIONS),
        ("doc_invoice_extract", doc_invoice_extract(spark, source_dir), INVOICE_EXTRACT_EXPECTATIONS),
        ("doc_contract_check", doc_contract_check(spark, source_dir), CONTRACT_CHECK_EXPECTATIONS),
        ("doc_invoice_check", doc_invoice_check(spark, source_dir), INVOICE_CHECK_EXPECTATIONS),
        # Fail-level guards are counted here on unguarded rows instead of aborting.
        ("leakage_register", register, REGISTER_EXPECTATIONS),
        ("customer_scorecard", scorecard_from(checks, register, accounts, guard=False), SCORECARD_EXPECTATIONS),
    ]


def _status(action: F.Column, failed: F.Column) -> F.Column:
    return F.when(failed == 0, "GREEN").when(action == "fail", "RED").when(action == "drop", "DROPPED").otherwise("WARN")


def expectations_report(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Passed and failed rows of every row expectation, one aggregate pass per dataset."""
    parts = [expectation_counts(df, name, exps) for name, df, exps in expectation_datasets(spark, source_dir, as_of)]
    return with_status(union_all(parts))


def with_status(counts: DataFrame) -> DataFrame:
    return counts.withColumn("status", _status(F.col("action"), F.col("failed_records")))


def audit_rows(volume: DataFrame, counts: DataFrame, forecast: DataFrame, observed_at: str) -> DataFrame:
    """All audit results as uniform rows (check family, dataset, expectation, counts, status, time)."""
    vol = volume.select(
        F.lit("volume_uniqueness").alias("check_type"), "dataset", "expectation_name",
        "observed_records", "passed_records", "failed_records", "status")
    exp = with_status(counts).select(
        F.lit("row_expectations").alias("check_type"), "dataset", "expectation_name",
        "observed_records", "passed_records", "failed_records", "status")
    fc = forecast.select(
        F.lit("forecast_output").alias("check_type"), F.lit("forecast_anomaly_flags").alias("dataset"),
        F.col("check_name").alias("expectation_name"), "observed_records", "passed_records", "failed_records", "status")
    return union_all([vol, exp, fc]).withColumn("observed_at", F.to_timestamp(F.lit(observed_at)).cast("timestamp_ntz"))


def gate(audit: DataFrame, now: str, families: Sequence[str] = ()) -> DataFrame:
    """Per check family and overall: 'unavailable' > 'red' > 'stale' > 'ok' (fail-closed).

    Each of ``families`` must have audit rows; one without any is unavailable, and so is the whole.
    """
    o, p, f = F.col("observed_records"), F.col("passed_records"), F.col("failed_records")
    healthy = (
        (F.col("status") == "GREEN") & o.isNotNull() & p.isNotNull() & f.isNotNull()
        & (o >= 0) & (p >= 0) & (f == 0) & (p + f == o)
    )
    now_ts = F.to_timestamp(F.lit(now)).cast("timestamp_ntz")
    stale = F.col("observed_at").isNull() | (
        F.col("observed_at") < now_ts - F.expr(f"INTERVAL {STALE_AFTER_HOURS} HOURS"))
    rows = audit.withColumn("red", ~F.coalesce(healthy, F.lit(False))).withColumn("stale", stale)

    def summarise(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("bigint").alias("audit_rows"),
            F.count_if("red").cast("bigint").alias("red_rows"),
            F.max("observed_at").alias("latest_observed_at"),
            F.bool_or("stale").alias("any_stale"),
            (F.size(F.array_except(F.lit(list(families)).cast("array<string>"), F.collect_set("check_type"))) > 0).alias("any_absent"),
        )

    per = rows.groupBy("check_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("audit_rows"),
        F.count_if("red").cast("bigint").alias("red_rows"),
        F.max("observed_at").alias("latest_observed_at"),
        F.bool_or("stale").alias("any_stale"),
    )
    overall = summarise(rows).select(F.lit("overall").alias("check_type"), "*")
    expected = audit.sparkSession.createDataFrame([(f,) for f in families], "check_type string")
    none = F.lit(0).cast("bigint")
    absent = expected.join(per, "check_type", "left_anti").withColumns({"audit_rows": none, "red_rows": none})
    both = overall.unionByName(per, allowMissingColumns=True).unionByName(absent, allowMissingColumns=True)
    state = (
        F.when((F.col("audit_rows") == 0) | F.coalesce("any_absent", F.lit(False)), "unavailable")
        .when(F.col("red_rows") > 0, "red")
        .when(F.col("any_stale"), "stale")
        .otherwise("ok")
    )
    return both.select("check_type", "audit_rows", "red_rows", "latest_observed_at", state.alias("state"),
                       (state == "ok").alias("fit_to_act"))
