"""Union every detected exception of the eight checks into one register.

The register is a UNION ALL of eight narrow projections, each reading one
check's result; no de-duplication and no shuffle beyond the checks' own.
``leakage_register``, the job that writes the table, evaluates its fail-level
expectations inside the plan (``raise_error``), so a violating run aborts
before anything is written.  Jobs that only read exceptions take
``register_rows``: one bad row does not keep the others from their readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.operators.expectations import Expectation, enforce, union_all
from leakguard.operators.lookup import customer_names
from leakguard.plans.checks.contracts import contract_price_check
from leakguard.plans.checks.fx import fx_rate_validation
from leakguard.plans.checks.quotes import discount_authorization_check, expired_quote_check
from leakguard.plans.checks.receivables import ar_aging_analysis
from leakguard.plans.checks.revenue import revenue_recognition_check
from leakguard.plans.documents.checks import doc_contract_check, doc_invoice_check
from leakguard.sources.tables import read_table

# The eight check types of the register, with their severity.
CHECK_TYPES = {
    "contract_price_mismatch": "HIGH",
    "unauthorized_discount": "HIGH",
    "expired_quote_active": "MEDIUM",
    "doc_contract_mismatch": "HIGH",
    "doc_invoice_mismatch": "HIGH",
    "rev_rec_timing_mismatch": "MEDIUM",
    "ar_collection_risk": "HIGH",
    "fx_rate_deviation": "MEDIUM",
}

REGISTER_COLUMNS = [
    "check_type",
    "severity",
    "customer_id",
    "account_name",
    "amount_at_risk",
    "source_table",
    "detection_method",
    "known_leakage_flag",
    "reference_id",
]

_types = ", ".join(f"'{t}'" for t in CHECK_TYPES)
REGISTER_EXPECTATIONS = [
    Expectation("check_type_known", f"check_type IN ({_types})", "fail"),
    Expectation("severity_known", "severity IN ('HIGH', 'MEDIUM')", "fail"),
    Expectation("amount_at_risk_non_negative", "amount_at_risk IS NULL OR amount_at_risk >= 0", "fail"),
]


def _arm(df: DataFrame, check_type: str, amount, source_table: str, method: str, reference, known: bool = False,
         customer="customer_id", name="account_name") -> DataFrame:
    return df.select(
        F.lit(check_type).alias("check_type"),
        F.lit(CHECK_TYPES[check_type]).alias("severity"),
        F.col(customer).cast("bigint").alias("customer_id"),
        F.col(name).cast("string").alias("account_name"),
        (amount if not isinstance(amount, str) else F.col(amount)).cast("double").alias("amount_at_risk"),
        F.lit(source_table).alias("source_table"),
        F.lit(method).alias("detection_method"),
        F.lit(known).alias("known_leakage_flag"),
        (reference if not isinstance(reference, str) else F.col(reference)).cast("string").alias("reference_id"),
        *[c for c in ("evidence",) if c in df.columns],
    )


def register_from_checks(checks: dict[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """Build the register from the eight check results (keyed by check query name).

    An ``evidence`` column that all checks have goes along.
    """
    price = checks["contract_price_check"].where(F.col("reconciliation_status") == "MISMATCH").drop("account_name")
    price = price.join(customer_names(accounts), "customer_id", "left")
    arms = [
        _arm(price, "contract_price_mismatch", "amount_at_risk", "contract_lines", "rule_based", "line_id", known=True),
        _arm(checks["discount_authorization_check"].where(F.col("unauthorized_discount")),
             "unauthorized_discount", "discount_overrun_amount", "quote_lines", "rule_based", "quote_line_id"),
        _arm(checks["expired_quote_check"], "expired_quote_active", "amount_at_risk", "quote_lines", "rule_based", "quote_id"),
        _arm(checks["doc_contract_check"].where(F.col("total_mismatches") > 0),
             "doc_contract_mismatch", F.lit(0.0), "doc_files", "ai_extracted", "doc_contract_number"),
        _arm(checks["doc_invoice_check"].where(F.col("amount_mismatch")),
             "doc_invoice_mismatch", "amount_variance", "doc_files", "ai_extracted", "doc_invoice_number"),
        _arm(checks["revenue_recognition_check"].where(F.col("material_timing_mismatch")),
             "rev_rec_timing_mismatch", F.abs("recognition_variance"), "revenue_schedule", "rule_based", "period_name"),
        _arm(checks["ar_aging_analysis"].where(F.col("collection_risk") == "HIGH"),
             "ar_collection_risk", "total_outstanding", "invoices", "rule_based", F.col("customer_id").cast("string"),
             name="customer_name"),
        _arm(checks["fx_rate_validation"].where(F.col("rate_deviation_flag")),
             "fx_rate_deviation", "amount_at_risk", "fx_rates", "rule_based", "trx_number"),
    ]
    return union_all(arms)


def register_checks(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The eight check results the register is built from."""
    return {
        "contract_price_check": contract_price_check(spark, source_dir),
        "discount_authorization_check": discount_authorization_check(spark, source_dir, as_of),
        "expired_quote_check": expired_quote_check(spark, source_dir, as_of),
        "doc_contract_check": doc_contract_check(spark, source_dir),
        "doc_invoice_check": doc_invoice_check(spark, source_dir),
        "revenue_recognition_check": revenue_recognition_check(spark, source_dir),
        "ar_aging_analysis": ar_aging_analysis(spark, source_dir, as_of),
        "fx_rate_validation": fx_rate_validation(spark, source_dir),
    }


def register_rows(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every detected exception of the eight checks, one row each, also rows that would stop ``leakage_register``."""
    return register_from_checks(register_checks(spark, source_dir, as_of), read_table(spark, source_dir, "accounts"))


def leakage_register(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every detected exception of the eight checks, one register row each; aborts if a row breaks an expectation."""
    return enforce(register_rows(spark, source_dir, as_of), "leakage_register", REGISTER_EXPECTATIONS)
