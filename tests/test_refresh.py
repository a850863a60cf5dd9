import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from leakguard.plans import refresh
from leakguard.plans.quality import expectations
from leakguard.plans.register.identity import exception_identity
from leakguard.plans.register.register import leakage_register
from tests.conftest import data_dir


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="leakguard-refresh-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def _rows(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


def test_register_merge_is_idempotent_and_scoped(spark, scratch):
    src = data_dir("sf0.001")
    first = refresh.register_merge(spark, src, target=scratch)
    assert _rows(first) == _rows(exception_identity(spark, src))
    second = refresh.register_merge(spark, src, target=scratch)
    assert _rows(second) == _rows(first)


def test_health_gate_states(spark):
    audit = spark.createDataFrame(
        [
            ("v", "t1", "unique_key", 10, 10, 0, "GREEN", "2026-01-14 12:00:00"),
            ("e", "t2", "x", 10, 9, 1, "WARN", "2026-01-14 12:00:00"),
            ("s", "t3", "y", 5, 5, 0, "GREEN", "2026-01-01 00:00:00"),
            ("m", "t4", "z", 5, 4, 0, "GREEN", "2026-01-14 12:00:00"),
        ],
        "check_type string, dataset string, expectation_name string, observed_records long, passed_records long, "
        "failed_records long, status string, observed_at string",
    ).withColumn("observed_at", F.to_timestamp("observed_at").cast("timestamp_ntz"))
    got = {r["check_type"]: r["state"] for r in expectations.gate(audit, "2026-01-15 00:00:00").collect()}
    assert got == {"v": "ok", "e": "red", "s": "stale", "m": "red", "overall": "red"}
    fine = audit.where("check_type = 'v'")
    got = {r["check_type"]: r["state"] for r in expectations.gate(fine, "2026-01-15 00:00:00", ["v", "other"]).collect()}
    assert got == {"v": "ok", "other": "unavailable", "overall": "unavailable"}
    empty = expectations.gate(audit.limit(0), "2026-01-15 00:00:00", ["v"]).collect()
    assert {r["check_type"]: r["state"] for r in empty} == {"v": "unavailable", "overall": "unavailable"}


def test_health_gate_ages_with_the_stored_audit(spark, tmp_path):
    src, target = data_dir("sf0.001"), str(tmp_path)
    refresh.reconciliation_refresh(spark, src, target=target, run_at="2026-01-15 06:00:00")
    soon = {r["check_type"]: r for r in refresh.health_gate(spark, src, target=target, now="2026-01-16 06:00:00").collect()}
    late = {r["check_type"]: r for r in refresh.health_gate(spark, src, target=target, now="2026-01-20 06:00:00").collect()}
    assert set(soon) == {*expectations.AUDIT_FAMILIES, "overall"}
    assert "stale" not in {r["state"] for r in soon.values()}
    assert {i: "stale" if r["state"] == "ok" else r["state"] for i, r in soon.items()} == {i: r["state"] for i, r in late.items()}


def test_expectation_counts_report_fail_level_violations_without_aborting(spark):
    from leakguard.operators.expectations import enforce, expectation_counts
    from leakguard.plans.register.register import REGISTER_EXPECTATIONS

    # Made-up register rows: one with an unknown check type and a negative amount.
    rows = spark.createDataFrame(
        [("fx_rate_deviation", "MEDIUM", 1.0), ("bogus_check", "LOW", -5.0)],
        "check_type string, severity string, amount_at_risk double",
    )
    counts = {r["expectation_name"]: r["failed_records"] for r in expectation_counts(rows, "leakage_register", REGISTER_EXPECTATIONS).collect()}
    assert counts == {"check_type_known": 1, "severity_known": 1, "amount_at_risk_non_negative": 1}
    with pytest.raises(Exception):
        enforce(rows, "leakage_register", REGISTER_EXPECTATIONS).collect()
