"""Invariants of the jobs whose output is defined by purpose rather than an exact statement."""

from pyspark.sql import functions as F

from leakguard.plans import proactive
from leakguard.plans.forecast import models
from tests.conftest import data_dir


def test_per_account_forecast_grain(spark):
    out = models.revenue_forecast_per_account(spark, data_dir("sf0.001"))
    assert out.count() == out.select("customer_id", "revenue_month").distinct().count()
    assert out.where(F.col("forecast_lower_bound") < 0).count() == 0


def test_alerts_and_scan_domains(spark):
    src = data_dir("sf0.001")
    alerts = proactive.leakage_alerts(spark, src, floor=100.0).collect()
    assert all(a["amount_at_risk"] >= 100.0 for a in alerts)
    assert {a["alert_type"] for a in alerts} <= {"ANOMALY_SPIKE", "FORECAST_BREACH", "CONCENTRATION_RISK"}
    scan = proactive.risk_scan(spark, src).collect()
    assert {r["category"] for r in scan} == {"register", "scorecard", "forecast", "collections", "cases"}


def test_scan_trends_are_against_the_scan_before(spark):
    src = data_dir("sf0.001")
    first = {(r["category"], r["metric"]): r for r in proactive.risk_scan(spark, src).collect()}
    change = {"register": -1.0, "scorecard": 1.0, "collections": 0.0}
    before = [(*key, r["value"] + change[key[0]]) for key, r in first.items() if key[0] in change]
    earlier = spark.createDataFrame(before, "category string, metric string, value double")
    trends = {(r["category"], r["metric"]): r["trend"] for r in proactive.risk_scan(spark, src, previous=earlier).collect()}
    expected = {"register": "up", "scorecard": "down", "collections": "flat"}
    assert trends == {key: expected.get(key[0], r["trend"]) for key, r in first.items()}
