import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from leakguard.plans.forecast import models
from leakguard.plans.forecast.models import FORECAST_SCHEMA, fit_all_series, fit_series
from tests.conftest import data_dir


def test_interval_covers_held_out_months(spark):
    # Made-up monthly series: linear trend plus Gaussian noise; the last 6 months are held out.
    rng = np.random.default_rng(7)
    rows, held = [], []
    months = pd.date_range("2023-01-01", periods=36, freq="MS")
    for s in range(150):
        a, b, sd = rng.uniform(50, 500), rng.uniform(-3, 8), rng.uniform(5, 30)
        y = a + b * np.arange(36) + rng.normal(0, sd, 36)
        for i, m in enumerate(months):
            (rows if i < 30 else held).append((f"s{s}", m.date(), float(y[i])))
    train = spark.createDataFrame(rows, "series string, revenue_month date, actual_revenue double")
    horizon = str(months[-1].date())
    fitted = train.groupBy("series").applyInPandas(lambda pdf: fit_series(pdf, horizon), FORECAST_SCHEMA)
    truth = spark.createDataFrame(held, "series string, revenue_month date, truth double")
    j = fitted.join(truth, ["series", "revenue_month"]).select(
        ((F.col("truth") >= F.col("forecast_lower_bound")) & (F.col("truth") <= F.col("forecast_upper_bound"))).cast("int").alias("hit"),
        "in_sample")
    stats = j.agg(F.avg("hit").alias("coverage"), F.count(F.lit(1)).alias("n"), F.max(F.col("in_sample").cast("int")).alias("any_in")).first()
    assert stats["n"] == len(held)
    assert stats["any_in"] == 0
    assert 0.70 <= stats["coverage"] <= 0.92


def test_revenue_forecast_reaches_horizon_and_floors_at_zero(spark):
    out = models.revenue_forecast(spark, data_dir("sf0.001")).collect()
    months = sorted(r["revenue_month"] for r in out)
    assert str(months[-1]) == "2026-12-01"
    assert all(r["forecast_lower_bound"] is None or r["forecast_lower_bound"] >= 0 for r in out)
    assert any(r["in_sample"] for r in out) and any(not r["in_sample"] for r in out)


def test_many_series_are_fitted_without_python_and_like_one(spark):
    # Made-up series: a trend with noise and a gap, two months, one month, and a month without an amount.
    noisy = [("a", f"{2023 + m // 12}-{m % 12 + 1:02d}-01", 100.0 + 7 * m + (-1) ** m * (5 + m % 4)) for m in range(30) if m != 11]
    rows = [*noisy, ("b", "2025-01-01", 40.0), ("b", "2025-04-01", 10.0), ("c", "2025-02-01", 8.5), ("d", "2025-02-01", None)]
    series = spark.createDataFrame(rows, "series string, month string, actual_revenue double").select(
        "series", F.col("month").cast("date").alias("revenue_month"), "actual_revenue")
    found = fit_all_series(series, "2026-03-31")
    assert "Pandas" not in found._jdf.queryExecution().toString()
    expected = series.groupBy("series").applyInPandas(lambda pdf: fit_series(pdf, "2026-03-31"), FORECAST_SCHEMA)
    assert found.columns == expected.columns
    got, want = ([tuple(r) for r in df.orderBy("series", "revenue_month").collect()] for df in (found, expected))
    assert len(got) == len(want)
    for g, w in zip(got, want, strict=True):
        assert g[:2] == w[:2] and g[6:] == w[6:]
        assert [x if x is None else round(x, 6) for x in g[2:6]] == [x if x is None else round(x, 6) for x in w[2:6]]
