"""Nightly reconciliation refresh and the persistent exception table.

``reconciliation_refresh`` runs every check once and writes its table, counting
its expectations on the rows as they are written.  The register and then the
scorecard are built from the *written* tables.  Readers keep the old version
of all tables until every new one is complete and sound, so a run that fails
leaves them as they were.

``register_merge`` keeps a table keyed by exception_id in step with each
run: insert, update, and delete vanished keys only within the check types
present in the run.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakguard import DEFAULT_AS_OF
from leakguard.operators.expectations import COUNTS_SCHEMA, Expectation, broken, enforce, observed, observed_counts
from leakguard.operators.merge import check_source, scoped_upsert
from leakguard.plans.checks.contracts import PRICE_CHECK_EXPECTATIONS, contract_completeness, contract_price_check
from leakguard.plans.checks.fx import FX_EXPECTATIONS, fx_rate_validation
from leakguard.plans.checks.quotes import DISCOUNT_EXPECTATIONS, discount_authorization_check, expired_quote_check
from leakguard.plans.checks.receivables import AGING_EXPECTATIONS, ar_aging_rows
from leakguard.plans.checks.revenue import REVREC_EXPECTATIONS, revenue_recognition_check
from leakguard.plans.documents.checks import (
    CONTRACT_CHECK_EXPECTATIONS, INVOICE_CHECK_EXPECTATIONS, doc_contract_check, doc_invoice_check,
)
from leakguard.plans.documents.extract import (
    CONTRACT_EXTRACT_EXPECTATIONS, INVOICE_EXTRACT_EXPECTATIONS, doc_contract_extract, doc_invoice_extract,
)
from leakguard.plans.forecast.series import store_forecast_flags
from leakguard.plans.quality.audits import volume_uniqueness_audit
from leakguard.plans.quality.expectations import AUDIT_FAMILIES, audit_rows, gate
from leakguard.plans.register.identity import exception_identity
from leakguard.plans.register.register import REGISTER_EXPECTATIONS, register_from_checks
from leakguard.plans.register.scorecard import SCORECARD_EXPECTATIONS, scorecard_from
from leakguard.sources import storage
from leakguard.sources.tables import read_table

FORECAST_TABLES = "revenue_anomalies"
CHECK_TABLES = [
    "contract_price_check", "contract_completeness", "discount_authorization_check", "expired_quote_check",
    "fx_rate_validation", "ar_aging_analysis", "revenue_recognition_check", "doc_contract_check", "doc_invoice_check",
]

REGISTER_COMMENTS = {
    "check_type": "Reconciliation check that detected the exception",
    "severity": "HIGH or MEDIUM",
    "customer_id": "Golden customer id (NULL when the check could not attribute one)",
    "account_name": "Customer account name as reported by the check",
    "amount_at_risk": "Estimated leakage in USD",
    "source_table": "Source table the exception was found in",
    "detection_method": "rule_based or ai_extracted",
    "known_leakage_flag": "TRUE for confirmed contract price mismatches",
    "reference_id": "Key of the offending source row (line, quote, contract, invoice, period or customer)",
}

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("origin", T.StructType([T.StructField("update_id", T.StringType())])),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("details", T.StringType()),
])


def refresh_location(spark: SparkSession, source_dir: str, target: str | None, catalog: str | None = None, schema: str | None = None) -> str:
    if target:
        return target.rstrip("/")
    if catalog and schema:
        return storage.work_location(spark, "warehouse", catalog, schema)
    return storage.work_location(spark, "refresh", hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12])


def _check_tables(spark: SparkSession, source_dir: str, as_of: str) -> dict[str, tuple[Callable[[dict[str, DataFrame]], DataFrame], list]]:
    """Per table: how to build its rows, before any drop, from the tables written so far, and its expectations."""
    return {
        "doc_contract_extract": (lambda _: doc_contract_extract(spark, source_dir), CONTRACT_EXTRACT_EXPECTATIONS),
        "doc_invoice_extract": (lambda _: doc_invoice_extract(spark, source_dir), INVOICE_EXTRACT_EXPECTATIONS),
        "contract_price_check": (lambda _: contract_price_check(spark, source_dir), PRICE_CHECK_EXPECTATIONS),
        "contract_completeness": (lambda _: contract_completeness(spark, source_dir), []),
        "discount_authorization_check": (lambda _: discount_authorization_check(spark, source_dir, as_of), DISCOUNT_EXPECTATIONS),
        "expired_quote_check": (lambda _: expired_quote_check(spark, source_dir, as_of), []),
        "fx_rate_validation": (lambda _: fx_rate_validation(spark, source_dir), FX_EXPECTATIONS),
        "ar_aging_analysis": (lambda _: ar_aging_rows(spark, source_dir, as_of), AGING_EXPECTATIONS),
        "revenue_recognition_check": (lambda _: revenue_recognition_check(spark, source_dir), REVREC_EXPECTATIONS),
        "doc_contract_check": (
            lambda t: doc_contract_check(spark, source_dir, t["doc_contract_extract"]), CONTRACT_CHECK_EXPECTATIONS),
        "doc_invoice_check": (lambda t: doc_invoice_check(spark, source_dir, t["doc_invoice_extract"]), INVOICE_CHECK_EXPECTATIONS),
    }


def _write_event_log(spark: SparkSession, root: str, counts: DataFrame, run_id: str, when: str) -> None:
    """One flow-progress event per dataset, its expectation results as a JSON array (like a pipeline event log)."""
    per_dataset = counts.groupBy("dataset").agg(
        F.to_json(F.collect_list(F.struct(
            F.col("expectation_name").alias("name"), F.col("dataset").alias("dataset"),
            F.col("passed_records"), F.col("failed_records")))).alias("expectations")
    )
    log = per_dataset.select(
        F.struct(F.lit(run_id).alias("update_id")).alias("origin"),
        F.to_timestamp(F.lit(when)).cast("timestamp_ntz").alias("timestamp"),
        F.lit("flow_progress").alias("event_type"),
        F.concat(F.lit('{"flow_progress":{"data_quality":{"expectations":'), F.col("expectations"), F.lit("}}}")).alias("details"),
    )
    log.write.mode("append").parquet(f"{root}/event_log")


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def reconciliation_refresh(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, target: str | None = None,
                           catalog: str | None = None, schema: str | None = None, run_at: str | None = None) -> DataFrame:
    """Run every check, write its table, then the register, scorecard, forecast flags and quality audit; returns the register."""
    root = refresh_location(spark, source_dir, target, catalog, schema)
    run_id, run_at = uuid.uuid4().hex, run_at or _now()
    accounts = read_table(spark, source_dir, "accounts")
    versions: dict[str, str] = {}
    written: dict[str, DataFrame] = {}
    counts: list[tuple] = []

    def write(name: str, rows: DataFrame, rules: list[Expectation]) -> None:
        """Stage a table, counting its rules on the way; fail-level rules are judged on the counts."""
        counted, seen = observed(rows, rules)
        kept = enforce(counted, name, [e for e in rules if e.action == "drop"])
        versions[name] = storage.stage_table(kept, f"{root}/{name}")
        written[name] = spark.read.parquet(f"{root}/{name}/{versions[name]}")
        counts.extend(observed_counts(name, rules, seen))

    for name, (build, rules) in _check_tables(spark, source_dir, as_of).items():
        write(name, build(written), rules)
    register = register_from_checks(written, accounts)
    write("leakage_register", storage.document_columns(register, REGISTER_COMMENTS), REGISTER_EXPECTATIONS)
    write("customer_scorecard", scorecard_from(written, written["leakage_register"], accounts, guard=False), SCORECARD_EXPECTATIONS)

    # The audit is recorded also when a guard then stops the run.
    results = spark.createDataFrame(counts, COUNTS_SCHEMA)
    storage.replace_table(results, f"{root}/expectation_results")
    _write_event_log(spark, root, results, run_id, run_at)
    write("volume_uniqueness_audit", volume_uniqueness_audit(spark, source_dir), [])
    _, forecast_audit = store_forecast_flags(spark, source_dir, f"{root}/{FORECAST_TABLES}")
    storage.replace_table(audit_rows(written["volume_uniqueness_audit"], results, forecast_audit, run_at), f"{root}/audit")

    if violated := broken(counts):
        raise RuntimeError(f"no table replaced: fail-level expectations violated: {violated}")
    for name, version in versions.items():
        storage.publish(spark, f"{root}/{name}", version)
    return storage.read_current(spark, f"{root}/leakage_register")


def health_gate(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, target: str | None = None,
                now: str | None = None) -> DataFrame:
    """Whether the data is fit to act on, per audit family and overall, by the audit of the latest refresh.

    The audit's age is measured against ``now`` (default: the current time).  Without any refresh, one is run.
    """
    root = refresh_location(spark, source_dir, target)
    if storage.read_current(spark, f"{root}/audit") is None:
        reconciliation_refresh(spark, source_dir, as_of, target=root)
    return gate(storage.read_current(spark, f"{root}/audit"), now or _now(), AUDIT_FAMILIES)


def event_log_audit(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Latest run's expectation results from the refresh event log, per dataset and expectation."""
    root = refresh_location(spark, source_dir, target)
    if not storage.exists(spark, f"{root}/event_log"):
        reconciliation_refresh(spark, source_dir, as_of, target=root)
    log = spark.read.schema(EVENT_LOG_SCHEMA).parquet(f"{root}/event_log")
    latest = log.agg(F.max_by(F.col("origin.update_id"), "timestamp").alias("update_id"))
    runs = log.join(latest, log.origin.update_id == latest.update_id, "left_semi")
    item = "array<struct<name:string,dataset:string,passed_records:bigint,failed_records:bigint>>"
    exploded = runs.select(
        F.col("origin.update_id").alias("update_id"),
        F.explode(F.from_json(F.get_json_object("details", "$.flow_progress.data_quality.expectations"), item)).alias("e"),
    )
    return exploded.groupBy("update_id", F.col("e.dataset").alias("dataset"), F.col("e.name").alias("expectation_name")).agg(
        F.sum("e.passed_records").cast("bigint").alias("passed_records"),
        F.sum("e.failed_records").cast("bigint").alias("failed_records"),
    ).withColumn("status", F.when(F.col("failed_records") == 0, "GREEN").otherwise("RED"))


def register_merge(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Persistent exception table kept in step with this run (scoped by check type)."""
    root = target or storage.work_location(
        spark, "exceptions", hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12])
    source = exception_identity(spark, source_dir, as_of)
    check_source(source, "exception_id")
    current = storage.read_current(spark, root, source.schema)
    storage.replace_table(scoped_upsert(current, source, "exception_id", "check_type"), root)
    return storage.read_current(spark, root, source.schema)

