"""Extract typed fields from the text layer of contract and invoice documents.

Unreadable documents (invalid UTF-8, empty, or without the required label)
are kept with ``parse_succeeded = FALSE`` and NULL fields, so every landed
file is accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.functions.columns import parse_money
from leakguard.functions.text import has_label, iso_date, label_value, leading_int, utf8_text, yes_no
from leakguard.operators.expectations import Expectation, enforce
from leakguard.sources.tables import read_table

CONTRACT_PREFIX = "landing/contracts/"
INVOICE_PREFIX = "landing/invoices/"

CONTRACT_EXTRACT_EXPECTATIONS = [
    Expectation("contract_number_extracted", "NOT parse_succeeded OR doc_contract_number IS NOT NULL", "warn")
]
INVOICE_EXTRACT_EXPECTATIONS = [
    Expectation("invoice_number_extracted", "NOT parse_succeeded OR doc_invoice_number IS NOT NULL", "warn")
]


def _parsed(files: DataFrame, prefix: str, required_label: str) -> DataFrame:
    docs = files.where(F.col("path").startswith(prefix)).select(
        F.col("path").alias("file_name"), "modification_time", utf8_text("content").alias("text")
    )
    ok = F.col("text").isNotNull() & has_label(F.col("text"), required_label)
    return docs.withColumn("parse_succeeded", ok)


def _field(expr: F.Column) -> F.Column:
    return F.when(F.col("parse_succeeded"), expr)


def contract_documents(files: DataFrame) -> DataFrame:
    """Contract fields per document file (plus its modification time)."""
    docs = _parsed(files, CONTRACT_PREFIX, "Contract Number")
    t = F.col("text")
    return docs.select(
        "file_name",
        "parse_succeeded",
        _field(label_value(t, "Contract Number")).alias("doc_contract_number"),
        _field(label_value(t, "SLA Tier")).alias("doc_sla_tier"),
        _field(leading_int(label_value(t, "Term"))).alias("doc_term_months"),
        _field(yes_no(label_value(t, "Auto-Renewal"))).alias("doc_auto_renew"),
        _field(label_value(t, "Status")).alias("doc_status"),
        _field(iso_date(label_value(t, "Effective Date"))).alias("doc_effective_date"),
        "modification_time",
    )


def invoice_documents(files: DataFrame) -> DataFrame:
    """Invoice fields per document file (plus its modification time)."""
    docs = _parsed(files, INVOICE_PREFIX, "Invoice Number")
    t = F.col("text")
    return docs.select(
        "file_name",
        "parse_succeeded",
        _field(label_value(t, "Invoice Number")).alias("doc_invoice_number"),
        _field(label_value(t, "Bill To")).alias("doc_customer_name"),
        _field(label_value(t, "Billing Period")).alias("doc_billing_period"),
        _field(parse_money(label_value(t, "Tax"))).alias("doc_tax_amount"),
        _field(parse_money(label_value(t, "Total Amount Due"))).alias("doc_total_amount"),
        _field(iso_date(label_value(t, "Due Date"))).alias("doc_due_date"),
        "modification_time",
    )


def doc_contract_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key terms of every contract document, unreadable ones marked as failed parses."""
    out = contract_documents(read_table(spark, source_dir, "doc_files")).drop("modification_time")
    return enforce(out, "doc_contract_extract", CONTRACT_EXTRACT_EXPECTATIONS)


def doc_invoice_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financial summary of every invoice document, unreadable ones marked as failed parses."""
    out = invoice_documents(read_table(spark, source_dir, "doc_files")).drop("modification_time")
    return enforce(out, "doc_invoice_extract", INVOICE_EXTRACT_EXPECTATIONS)


def doc_contract_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amended-file policy: the newest parsed document per extracted contract number."""
    docs = contract_documents(read_table(spark, source_dir, "doc_files")).where(
        F.col("parse_succeeded") & F.col("doc_contract_number").isNotNull()
    )
    latest = F.max(
        F.struct(
            "modification_time", "file_name", "doc_sla_tier", "doc_term_months", "doc_auto_renew", "doc_status"
        )
    )
    return docs.groupBy("doc_contract_number").agg(latest.alias("l"), F.count(F.lit(1)).cast("bigint").alias("versions")).select(
        "doc_contract_number",
        F.col("l.file_name").alias("file_name"),
        F.col("l.modification_time").alias("modification_time"),
        "versions",
        F.col("l.doc_sla_tier").alias("doc_sla_tier"),
        F.col("l.doc_term_months").alias("doc_term_months"),
        F.col("l.doc_auto_renew").alias("doc_auto_renew"),
        F.col("l.doc_status").alias("doc_status"),
    )
