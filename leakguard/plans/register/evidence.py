"""Evidence behind each exception: the two values that disagree, as its check saw them.

The check itself attaches the evidence to its rows, and it travels with them
through the register to the exception ids.  So no check runs twice, and
exceptions that share a reference, such as a customer's overdue amounts of
different age, each keep their own evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.plans.checks.contracts import contract_completeness
from leakguard.plans.register.identity import identities_from_register
from leakguard.plans.register.register import register_checks, register_from_checks
from leakguard.sources.tables import read_table

COMPARED_TERMS = {"SLA tier": "sla_tier", "term months": "term_months", "auto-renewal": "auto_renew", "status": "status"}


def _item(label: str | F.Column, left: str | F.Column, right: str | F.Column, mismatch: str | F.Column) -> F.Column:
    text, *values = (F.col(c) if isinstance(c, str) else c for c in (F.lit(label) if isinstance(label, str) else label, left, right, mismatch))
    return F.struct(
        text.alias("evidence_label"), values[0].cast("string").alias("left_value"), values[1].cast("string").alias("right_value"),
        values[2].cast("double").alias("mismatch"),
    )


def with_evidence(checks: dict[str, DataFrame], completeness: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """The register's check results with ``evidence``: one item, or one per disagreeing term of a contract document."""
    latest = completeness.select(F.col("contract_line_id").alias("line_id"), "billed_unit_price")
    checks = checks | {"contract_price_check": checks["contract_price_check"].join(latest, "line_id", "left")}
    expired_on = F.col("quote_expiration_date")
    terms = [
        F.when(F.col(f"{term.removesuffix('_tier').removesuffix('_months')}_mismatch"), _item(f"document vs CRM {name}", f"doc_{term}", f"db_{term}", F.lit(None)))
        for name, term in COMPARED_TERMS.items()
    ]
    bucket = F.concat(F.lit("outstanding vs billed, bucket "), F.col("aging_bucket"))
    items = {
        "contract_price_check": _item("contracted vs latest billed monthly price", "contracted_price", "billed_unit_price", "under_billed"),
        "discount_authorization_check": _item("approved vs applied discount %", "approved_discount_pct", "applied_discount_pct", "discount_overrun_amount"),
        "expired_quote_check": _item("quote expiration vs as-of date", expired_on, F.lit(as_of), F.datediff(F.lit(as_of).cast("date"), expired_on)),
        "doc_invoice_check": _item("document vs ERP invoice total", "doc_total_amount", "db_invoice_amount", "amount_variance"),
        "revenue_recognition_check": _item("scheduled recognized vs ledger revenue", "scheduled_recognized", "gl_revenue_posted", "recognition_variance"),
        "ar_aging_analysis": _item(bucket, "total_outstanding", "total_billed", "estimated_dso_days"),
        "fx_rate_validation": _item("applied vs market rate", "applied_exchange_rate", "market_rate", "amount_at_risk"),
    }
    arrays = {name: F.array(item) for name, item in items.items()} | {"doc_contract_check": F.array_compact(F.array(*terms))}
    return {name: df.withColumn("evidence", arrays[name]) for name, df in checks.items()}


def exception_evidence(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Left value, right value and mismatch behind every exception."""
    checks = with_evidence(register_checks(spark, source_dir, as_of), contract_completeness(spark, source_dir), as_of)
    register = register_from_checks(checks, read_table(spark, source_dir, "accounts"))
    return identities_from_register(register).select("exception_id", "check_type", "reference_id", F.inline("evidence"))
