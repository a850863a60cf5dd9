import math

import pytest

from leakguard.operators.expectations import Expectation, enforce
from leakguard.plans import refresh
from leakguard.plans.register.register import leakage_register
from leakguard.sources import storage
from tests.conftest import data_dir


def report(df):
    return {r["stage"]: (r["status"], r["output_rows"]) for r in df.collect()}


def test_a_violated_guard_leaves_all_tables_as_they_were(spark, tmp_path, monkeypatch):
    src, root = data_dir("sf0.001"), str(tmp_path)
    refresh.reconciliation_refresh(spark, src, target=root)
    before = {name: storage.read_text(spark, f"{root}/{name}/_CURRENT") for name in [*refresh.CHECK_TABLES, "leakage_register", "customer_scorecard"]}
    monkeypatch.setattr(refresh, "REGISTER_EXPECTATIONS", [Expectation("impossible", "amount_at_risk < 0", "fail")])
    with pytest.raises(RuntimeError, match="impossible"):
        refresh.reconciliation_refresh(spark, src, target=root)
    assert {name: storage.read_text(spark, f"{root}/{name}/_CURRENT") for name in before} == before
    results = storage.read_current(spark, f"{root}/expectation_results").where("expectation_name = 'impossible'").first()
    assert results["failed_records"] == results["observed_records"] == leakage_register(spark, src).count()


def test_a_guard_holds_for_readers_of_any_column(spark):
    rows = spark.createDataFrame([(1, "x", 5), (2, "y", -5)], "a int, b string, c int")
    guarded = enforce(rows, "rows", [Expectation("positive", "c > 0", "fail")])
    for read in (guarded.select("b"), guarded.groupBy().count()):
        with pytest.raises(Exception, match="rows.positive"):
            read.collect()
