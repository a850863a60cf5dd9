import pytest
from pyspark.sql import functions as F

from leakguard.operators.metrics import Measure, metric_view
from leakguard.plans import metrics
from tests.conftest import data_dir


def test_ratio_is_ratio_of_sums_at_every_grain(spark):
    df = spark.createDataFrame([("a", "x", 1.0, 1.0), ("a", "y", 3.0, 1.0), ("b", "x", 10.0, 5.0)], "d1 string, d2 string, n double, m double")
    ms = [Measure("rows", "count"), Measure("r", "ratio", "n", "m")]
    fine = {(r["d1"], r["d2"]): r["r"] for r in metric_view(df, ("d1", "d2"), ("d1", "d2"), ms).collect()}
    coarse = {r["d1"]: r["r"] for r in metric_view(df, ("d1", "d2"), ("d1",), ms).collect()}
    assert fine[("a", "y")] == 3.0 and coarse["a"] == 2.0 and coarse["b"] == 2.0
    total = metric_view(df, ("d1", "d2"), (), ms).collect()[0]
    assert total["r"] == 14.0 / 7.0 and total["rows"] == 3
    with pytest.raises(ValueError):
        metric_view(df, ("d1",), ("d2",), ms)


def test_case_metrics_add_up(spark):
    src = data_dir("sf0.001")
    by_status = metrics.case_metrics(spark, src, dims=("status",))
    overall = metrics.case_metrics(spark, src, dims=())
    assert by_status.agg(F.sum("cases")).first()[0] == overall.first()["cases"]
