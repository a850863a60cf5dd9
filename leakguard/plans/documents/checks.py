"""Cross-checks of extracted document fields against the CRM contract and the ERP invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators.expectations import Expectation, enforce
from leakguard.operators.lookup import customer_names
from leakguard.plans.documents.extract import doc_contract_extract, doc_invoice_extract
from leakguard.sources.tables import read_table

CONTRACT_CHECK_EXPECTATIONS = [
    Expectation("matched_to_contract", "db_contract_number IS NOT NULL", "warn"),
    Expectation("total_mismatches_non_negative", "total_mismatches >= 0", "warn"),
]
INVOICE_CHECK_EXPECTATIONS = [
    Expectation("matched_to_invoice", "db_invoice_number IS NOT NULL", "warn"),
    Expectation("amount_variance_non_negative", "amount_variance >= 0", "warn"),
]


def _differs(a: str, b: str) -> F.Column:
    return F.coalesce(F.col(a) != F.col(b), F.lit(False))


def doc_contract_check(spark: SparkSession, source_dir: str, extracted: DataFrame | None = None) -> DataFrame:
    """Document contract terms versus the CRM contract record, with field mismatch flags.

    ``extracted`` is a stored result of ``doc_contract_extract``, if there is one.
    """
    docs = doc_contract_extract(spark, source_dir) if extracted is None else extracted
    contracts = read_table(spark, source_dir, "contracts")
    accounts = read_table(spark, source_dir, "accounts").select("account_id", "account_name")
    # One CRM record per contract number (the lowest contract_id if a number repeats).
    crm = (
        contracts.groupBy("contract_number")
        .agg(F.min(F.struct("contract_id", "sla_tier", "term_months", "auto_renew", "status", "customer_id", "account_id")).alias("c"))
        .select(
            F.col("contract_number").alias("db_contract_number"),
            F.col("c.sla_tier").alias("db_sla_tier"),
            F.col("c.term_months").alias("db_term_months"),
            F.col("c.auto_renew").alias("db_auto_renew"),
            F.col("c.status").alias("db_status"),
            F.col("c.customer_id").alias("customer_id"),
            F.col("c.account_id").alias("account_id"),
        )
        .join(accounts, "account_id", "left")
        .drop("account_id")
    )
    j = docs.drop("doc_effective_date").join(crm, docs.doc_contract_number == crm.db_contract_number, "left")
    flags = {
        "sla_mismatch": _differs("doc_sla_tier", "db_sla_tier"),
        "term_mismatch": _differs("doc_term_months", "db_term_months"),
        "auto_renew_mismatch": _differs("doc_auto_renew", "db_auto_renew"),
        "status_mismatch": _differs("doc_status", "db_status"),
    }
    total = sum((f.cast("int") for f in flags.values()), F.lit(0))
    out = j.select(
        "file_name", "parse_succeeded", "doc_contract_number", "doc_sla_tier", "doc_term_months",
        "doc_auto_renew", "doc_status", "db_contract_number", "db_sla_tier", "db_term_months",
        "db_auto_renew", "db_status", "customer_id", "account_name",
        *[f.alias(n) for n, f in flags.items()],
        total.cast("int").alias("total_mismatches"),
    )
    return enforce(out, "doc_contract_check", CONTRACT_CHECK_EXPECTATIONS)


def doc_invoice_check(spark: SparkSession, source_dir: str, extracted: DataFrame | None = None) -> DataFrame:
    """Document invoice totals versus the ERP invoice; unmatched documents count in full.

    ``extracted`` is a stored result of ``doc_invoice_extract``, if there is one.
    """
    docs = doc_invoice_extract(spark, source_dir) if extracted is None else extracted
    invoices = read_table(spark, source_dir, "invoices")
    erp = invoices.groupBy("trx_number").agg(
        F.min(F.struct("trx_id", "invoice_amount", "tax_amount", "bill_id", "customer_id")).alias("i")
    ).select(
        F.col("trx_number").alias("db_invoice_number"),
        F.col("i.invoice_amount").alias("db_invoice_amount"),
        F.col("i.tax_amount").alias("db_tax_amount"),
        F.col("i.bill_id").alias("bill_id"),
        F.col("i.customer_id").alias("customer_id"),
    )
    names = customer_names(read_table(spark, source_dir, "accounts"))
    j = docs.join(erp, docs.doc_invoice_number == erp.db_invoice_number, "left").join(names, "customer_id", "left")
    variance = F.abs(F.coalesce("doc_total_amount", F.lit(0.0)) - F.coalesce("db_invoice_amount", F.lit(0.0)))
    out = j.select(
        "file_name", "parse_succeeded", "doc_invoice_number", "doc_total_amount", "doc_tax_amount",
        "doc_customer_name", "db_invoice_number", "db_invoice_amount", "db_tax_amount", "bill_id",
        "customer_id", "account_name",
        (variance > 0.01).alias("amount_mismatch"),
        variance.alias("amount_variance"),
    )
    return enforce(out, "doc_invoice_check", INVOICE_CHECK_EXPECTATIONS)


def sla_mismatch_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract documents whose SLA tier disagrees with the CRM contract."""
    return doc_contract_check(spark, source_dir).where(F.col("sla_mismatch")).select(
        "file_name", "db_contract_number", "customer_id", "account_name", "doc_sla_tier", "db_sla_tier", "total_mismatches"
    )
