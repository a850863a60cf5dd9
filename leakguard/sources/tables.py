"""Declared schemas of the source extracts and the table reader.

Reading with a declared schema skips inference, keeps column types stable
across extracts and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DT, _TS, _B, _BIN = T.DateType(), T.TimestampNTZType(), T.BooleanType(), T.BinaryType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", _S), ("customer_id", _L), ("account_name", _S), ("account_number", _S),
        ("industry", _S), ("segment", _S), ("arpu_tier", _S), ("credit_class", _S),
        ("account_status", _S), ("currency", _S), ("billing_country", _S), ("annual_revenue", _D),
        ("created_ts", _TS), ("modified_ts", _TS),
    ),
    "contracts": _schema(
        ("contract_id", _S), ("account_id", _S), ("customer_id", _L), ("contract_number", _S),
        ("status", _S), ("start_date", _DT), ("end_date", _DT), ("term_months", _I),
        ("sla_tier", _S), ("auto_renew", _B), ("currency", _S),
    ),
    "contract_lines": _schema(
        ("line_id", _S), ("contract_id", _S), ("account_id", _S), ("product_code", _S),
        ("circuit_id", _S), ("quantity", _I), ("unit_price", _D), ("total_price", _D),
        ("discount", _D), ("billing_frequency", _S), ("bandwidth_mbps", _I),
    ),
    "quote_lines": _schema(
        ("quote_line_id", _S), ("quote_id", _S), ("account_id", _S), ("quote_status", _S),
        ("quote_expiration_date", _DT), ("quote_currency", _S), ("product_code", _S),
        ("quantity", _I), ("list_price", _D), ("discount_pct", _D), ("customer_price", _D),
        ("approval_status", _S), ("approved_discount_pct", _D), ("approver", _S),
        ("approval_date", _DT),
    ),
    "invoices": _schema(
        ("trx_id", _L), ("trx_number", _S), ("trx_date", _DT), ("customer_id", _L),
        ("currency", _S), ("trx_type", _S), ("complete_flag", _S), ("invoice_amount", _D),
        ("tax_amount", _D), ("applied_exchange_rate", _D), ("bill_id", _L),
        ("period_start", _DT), ("period_end", _DT), ("due_date", _DT),
        ("amount_due_original", _D), ("amount_due_remaining", _D), ("ar_status", _S),
    ),
    "invoice_lines": _schema(
        ("line_id", _L), ("trx_id", _L), ("line_number", _I), ("line_type", _S),
        ("customer_id", _L), ("contract_line_id", _S), ("circuit_id", _S), ("product_code", _S),
        ("quantity", _I), ("unit_selling_price", _D), ("extended_amount", _D), ("description", _S),
    ),
    "journal_lines": _schema(
        ("je_header_id", _L), ("je_line_num", _I), ("period_name", _S), ("trx_date", _DT),
        ("je_date", _DT), ("account", _S), ("cost_center", _S), ("entered_dr", _D),
        ("entered_cr", _D), ("currency", _S), ("je_status", _S), ("je_source", _S),
        ("je_category", _S), ("trx_id", _L),
    ),
    "revenue_schedule": _schema(
        ("rev_rec_id", _L), ("trx_id", _L), ("performance_obligation", _S), ("period_name", _S),
        ("recognition_date", _DT), ("recognized_amount", _D), ("rec_status", _S),
    ),
    "fx_rates": _schema(
        ("from_currency", _S), ("to_currency", _S), ("conversion_date", _DT),
        ("conversion_rate", _D), ("conversion_type", _S), ("rate_source", _S),
    ),
    "budgets": _schema(
        ("budget_id", _L), ("period_name", _S), ("account", _S), ("budget_amount", _D),
    ),
    "doc_files": _schema(
        ("path", _S), ("modification_time", _TS), ("length", _L), ("content", _BIN),
    ),
    "case_events": _schema(
        ("event_id", _L), ("case_key", _S), ("check_type", _S), ("reference_id", _S),
        ("event_type", _S), ("to_status", _S), ("assignee", _S), ("reason", _S),
        ("recovered_amount", _D), ("note_key", _S), ("note_body", _S), ("actor", _S),
        ("event_ts", _TS), ("ingest_ts", _TS),
    ),
    "usage_records": _schema(
        ("usage_id", _L), ("source_record_id", _S), ("circuit_id", _S), ("customer_id", _L),
        ("usage_type", _S), ("quantity", _D), ("unit_rate", _D), ("mediation_status", _S),
        ("rated_amount", _D), ("start_ts", _TS), ("received_ts", _TS),
    ),
    "partner_settlements": _schema(
        ("settlement_line_id", _L), ("partner_id", _L), ("period_start", _DT), ("settlement_type", _S),
        ("reported_by", _S), ("amount", _D), ("gross_revenue", _D), ("split_pct", _D),
        ("discrepancy_reason", _S), ("discrepancy_status", _S), ("escalated", _B), ("resolve_by", _DT),
    ),
    "commissions": _schema(
        ("commission_id", _L), ("order_id", _L), ("contract_id", _S), ("customer_id", _L),
        ("sales_agent_id", _L), ("commission_type", _S), ("commission_status", _S), ("order_status", _S),
        ("deal_amount", _D), ("commission_amount", _D), ("rule_maximum", _D), ("spec_maximum", _D),
        ("override_flag", _B), ("override_approver", _S), ("clawback_flag", _B), ("clawed_back_amount", _D),
        ("earned_date", _DT), ("paid_date", _DT),
    ),
    "receivable_cases": _schema(
        ("case_id", _L), ("case_type", _S), ("trx_id", _L), ("customer_id", _L), ("case_status", _S),
        ("case_amount", _D), ("opened_date", _DT), ("respond_by", _DT), ("reason", _S),
        ("credited_amount", _D), ("credit_approver", _S), ("times_reopened", _I), ("regulator_case", _S),
        ("closed_date", _DT), ("stage", _S), ("written_off_amount", _D),
    ),
}

# Business keys of the tables that the volume and uniqueness audit covers.
KEYS: dict[str, tuple[str, ...]] = {
    "accounts": ("account_id",),
    "contracts": ("contract_id",),
    "contract_lines": ("line_id",),
    "quote_lines": ("quote_line_id",),
    "invoices": ("trx_id",),
    "invoice_lines": ("line_id",),
    "journal_lines": ("je_header_id", "je_line_num"),
    "revenue_schedule": ("rev_rec_id",),
    "fx_rates": ("from_currency", "to_currency", "conversion_date"),
    "budgets": ("budget_id",),
    "doc_files": ("path",),
    "case_events": ("event_id",),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


_CACHE_ATTR = "_leakguard_table_readers"


def _readers(spark: SparkSession) -> dict:
    # Kept on the session object, so no module global holds DataFrames (functions of this
    # package are shipped to Python workers by value).
    cache = getattr(spark, _CACHE_ATTR, None)
    if cache is None:
        cache = {}
        setattr(spark, _CACHE_ATTR, cache)
    return cache


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    The reader (and its file listing) is built once per session, folder and
    table; every job that reads the table shares it.
    """
    cache = _readers(spark)
    key = (source_dir.rstrip("/"), name)
    df = cache.get(key)
    if df is None:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
        cache[key] = df
    return df


def forget_tables(spark: SparkSession, source_dir: str | None = None) -> None:
    """Drop cached readers (all, or those of one folder) after its files change."""
    cache = _readers(spark)
    for key in list(cache):
        if source_dir is None or key[0] == source_dir.rstrip("/"):
            del cache[key]
