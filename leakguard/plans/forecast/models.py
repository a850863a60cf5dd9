"""Fitted revenue forecasts with an 80% prediction interval, one model per series.

Each series (total revenue, or one customer's revenue) is a handful of
monthly rows.  The total is fitted inside one grouped pandas function; the
many series of the customers are fitted by built-in functions, as a Python
call for each would take far longer than the fit.  Model: least-squares
linear trend on the month index; interval = forecast +/- z * s * sqrt(1 +
1/n + (t - mean t)^2 / Sxx), lower bound floored at zero.  Months from the
first observed month to the horizon are produced, in-sample months
included.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.plans.checks.revenue import REVENUE_ACCOUNT
from leakguard.plans.forecast.series import Z80, monthly_revenue
from leakguard.sources.tables import read_table

HORIZON_END = "2026-12-31"
FORECAST_SCHEMA = (
    "series string, revenue_month date, actual_revenue double, forecast_revenue double, "
    "forecast_lower_bound double, forecast_upper_bound double, in_sample boolean, outside_band boolean"
)


def _months(start: pd.Timestamp, end: pd.Timestamp) -> pd.DatetimeIndex:
    return pd.date_range(start.to_period("M").to_timestamp(), end.to_period("M").to_timestamp(), freq="MS")


def fit_series(pdf: pd.DataFrame, horizon_end: str = HORIZON_END) -> pd.DataFrame:
    """Linear-trend forecast with an 80% prediction interval for one monthly series."""
    pdf = pdf.dropna(subset=["revenue_month"]).sort_values("revenue_month")
    series = str(pdf["series"].iloc[0])
    months = pd.to_datetime(pdf["revenue_month"])
    idx = _months(months.min(), pd.Timestamp(horizon_end))
    t_all = (idx.year - idx[0].year) * 12 + (idx.month - idx[0].month)
    observed = pdf.assign(t=(months.dt.year - idx[0].year) * 12 + (months.dt.month - idx[0].month)).dropna(subset=["actual_revenue"])
    t, y = observed["t"].to_numpy(float), observed["actual_revenue"].to_numpy(float)
    n = len(y)
    if n >= 3 and np.ptp(t) > 0:
        slope, intercept = np.polyfit(t, y, 1)
        resid = y - (intercept + slope * t)
        s = float(np.sqrt(np.sum(resid ** 2) / (n - 2)))
        sxx = float(np.sum((t - t.mean()) ** 2))
        fc = intercept + slope * t_all
        half = Z80 * s * np.sqrt(1 + 1 / n + (t_all - t.mean()) ** 2 / sxx)
    elif n >= 1:
        fc = np.full(len(t_all), y.mean())
        half = np.full(len(t_all), Z80 * (y.std(ddof=1) if n > 1 else 0.0))
    else:
        fc = np.full(len(t_all), np.nan)
        half = np.full(len(t_all), np.nan)
    actual = dict(zip(observed["t"].astype(int), y))
    acts = np.array([actual.get(int(k), np.nan) for k in t_all])
    lower, upper = np.maximum(fc - half, 0.0), fc + half
    outside = (~np.isnan(acts)) & ((acts < lower) | (acts > upper))
    return pd.DataFrame({
        "series": series, "revenue_month": idx.date, "actual_revenue": acts, "forecast_revenue": fc,
        "forecast_lower_bound": lower, "forecast_upper_bound": upper, "in_sample": ~np.isnan(acts), "outside_band": outside,
    })


def revenue_forecast(spark: SparkSession, source_dir: str, horizon_end: str = HORIZON_END) -> DataFrame:
    """Total monthly revenue forecast to the horizon with an 80% interval floored at zero."""
    series = monthly_revenue(spark, source_dir).select(F.lit("total").alias("series"), "revenue_month", "actual_revenue")
    return series.groupBy("series").applyInPandas(lambda pdf: fit_series(pdf, horizon_end), FORECAST_SCHEMA)


def customer_revenue_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue-account credits per customer (ledger lines joined to their invoice's customer)."""
    ledger = read_table(spark, source_dir, "journal_lines").where(
        (F.col("account") == REVENUE_ACCOUNT) & F.col("trx_id").isNotNull()
    ).select("trx_id", "trx_date", "entered_cr")
    invoices = read_table(spark, source_dir, "invoices").where(F.col("customer_id").isNotNull()).select("trx_id", "customer_id")
    return (
        ledger.join(invoices, "trx_id")
        .groupBy("customer_id", F.trunc("trx_date", "month").alias("revenue_month"))
        .agg(F.sum("entered_cr").alias("actual_revenue"))
    )


def fit_all_series(series: DataFrame, horizon_end: str = HORIZON_END) -> DataFrame:
    """``fit_series`` for every series of ``series``, which has one row per series and month."""
    def number(month: F.Column) -> F.Column:
        return (F.year(month) * 12 + F.month(month) - 12 * 2000).cast("double")

    t, horizon = number(F.col("revenue_month")), F.trunc(F.lit(horizon_end).cast("date"), "month")
    y = F.when(~F.isnan("actual_revenue"), F.col("actual_revenue"))
    seen_t, n, sxx = F.when(y.isNotNull(), t), F.col("n"), F.col("sxx")
    fits = series.where(F.col("revenue_month").isNotNull()).groupBy("series").agg(
        F.min("revenue_month").alias("first_month"),
        # As many entries as the series has months.
        F.map_from_entries(F.collect_list(F.when(y.isNotNull(), F.struct(t.alias("t"), y.alias("y"))))).alias("actual"),
        F.count(y).alias("n"), F.avg(seen_t).alias("mean_t"), F.avg(y).alias("mean_y"),
        F.regr_sxx(y, t).alias("sxx"), F.regr_sxy(y, t).alias("sxy"), F.regr_syy(y, t).alias("syy"),
    ).where(F.col("first_month") <= horizon)
    fits = fits.withColumn("trend", F.coalesce((n >= 3) & (sxx > 0), F.lit(False)))
    fits = fits.withColumn("slope", F.when(F.col("trend"), F.col("sxy") / sxx).otherwise(0.0))
    squares = F.greatest(F.col("syy") - F.when(F.col("trend"), F.col("slope") * F.col("sxy")).otherwise(0.0), F.lit(0.0))
    spread = F.when(n > 1, F.sqrt(squares / F.when(F.col("trend"), n - 2).otherwise(n - 1))).otherwise(0.0)
    months = fits.select(
        "series", "mean_t", "mean_y", "sxx", "trend", "slope", spread.alias("spread"), "n", "actual",
        F.explode(F.sequence(F.trunc("first_month", "month"), horizon, F.expr("INTERVAL 1 MONTH"))).alias("revenue_month"))
    away = number(F.col("revenue_month")) - F.col("mean_t")
    widening = F.when(F.col("trend"), F.sqrt(1 + 1 / F.col("n") + away * away / sxx)).otherwise(1.0)
    out = months.select(
        "series", "revenue_month", F.try_element_at("actual", number(F.col("revenue_month"))).alias("actual_revenue"),
        (F.col("mean_y") + F.col("slope") * away).alias("forecast_revenue"), (Z80 * F.col("spread") * widening).alias("half"))
    forecast, seen = F.col("forecast_revenue"), F.col("actual_revenue")
    lower = F.when(forecast.isNotNull(), F.greatest(forecast - F.col("half"), F.lit(0.0)))
    upper = forecast + F.col("half")
    return out.select(
        "series", "revenue_month", "actual_revenue", "forecast_revenue", lower.alias("forecast_lower_bound"),
        upper.alias("forecast_upper_bound"), seen.isNotNull().alias("in_sample"),
        F.coalesce((seen < lower) | (seen > upper), F.lit(False)).alias("outside_band"))


def revenue_forecast_per_account(spark: SparkSession, source_dir: str, horizon_end: str = HORIZON_END) -> DataFrame:
    """One forecast per customer series; flags each customer's months outside its band.

    Monthly aggregation happens before grouping, so each series has one
    row per month however many ledger lines the customer has.
    """
    fitted = fit_all_series(customer_revenue_series(spark, source_dir).withColumnRenamed("customer_id", "series"), horizon_end)
    return fitted.withColumnRenamed("series", "customer_id")
