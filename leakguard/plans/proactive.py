"""Proactive intelligence: emerging leakage, alerts, a long-form risk scan and the daily run.

These read the register, scorecard, anomaly scores and forecast flags and
aggregate them per customer or per signal; every step is a group-by or a
join on one-row-per-key tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.operators.expectations import union_all
from leakguard.plans.anomaly.scoring import anomaly_scoring
from leakguard.plans.cases.fold import fold_case_events
from leakguard.plans.checks.receivables import collections_view
from leakguard.plans.forecast.series import forecast_anomaly_flags
from leakguard.plans.register.register import register_checks, register_from_checks
from leakguard.plans.register.scorecard import scorecard_from
from leakguard.sources.tables import read_table

Computed = tuple[DataFrame, DataFrame]  # register and scorecard

CONCENTRATION_SHARE = 0.10
SPIKE_EXCEPTIONS = 3  # anomalies of the highest band that make a customer's alert severe


def _register_and_card(spark: SparkSession, source_dir: str, as_of: str) -> Computed:
    accounts = read_table(spark, source_dir, "accounts")
    checks = register_checks(spark, source_dir, as_of)
    register = register_from_checks(checks, accounts)
    return register, scorecard_from(checks, register, accounts)


def emerging_leakage(spark: SparkSession, source_dir: str, customer_id: int | None = None, min_score: float = 0.0,
                     as_of: str = DEFAULT_AS_OF, computed: Computed | None = None) -> DataFrame:
    """Customers with emerging leakage: anomaly signal plus scorecard health, graded CRITICAL/ELEVATED/WATCH.

    ``computed`` is the register and the scorecard of ``as_of``, where a caller has them stored.
    """
    scores = anomaly_scoring(spark, source_dir, as_of=as_of).where(F.col("customer_id").isNotNull())
    _, card = computed or _register_and_card(spark, source_dir, as_of)
    per = scores.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored_exceptions"),
        F.count_if(F.col("band") == "HIGH").cast("bigint").alias("high_band_exceptions"),
        F.count_if(F.col("band") == "MEDIUM").cast("bigint").alias("medium_band_exceptions"),
        F.max("composite_score").alias("max_composite_score"),
        F.avg("composite_score").alias("avg_composite_score"),
        F.sum("amount_at_risk").alias("amount_at_risk"),
    )
    if customer_id is not None:
        per = per.where(F.col("customer_id") == F.lit(customer_id))
    j = per.join(card.select("customer_id", "account_name", "composite_health_score", "risk_tier"), "customer_id", "left")
    signal = (
        F.when((F.col("high_band_exceptions") > 0) & (F.col("risk_tier") == "RED"), "CRITICAL")
        .when((F.col("high_band_exceptions") > 0) | ((F.col("medium_band_exceptions") > 0) & F.col("risk_tier").isin("RED", "AMBER")), "ELEVATED")
        .otherwise("WATCH")
    )
    return j.where(F.col("max_composite_score") >= F.lit(float(min_score))).select(
        "customer_id", "account_name", signal.alias("signal"), "max_composite_score",
        F.round("avg_composite_score", 6).alias("avg_composite_score"), "scored_exceptions",
        "high_band_exceptions", "medium_band_exceptions", "amount_at_risk", "composite_health_score", "risk_tier",
        F.lit(as_of).cast("date").alias("detected_on"), F.lit("isolation_forest+scorecard").alias("detection_method"),
    )


def leakage_alerts(spark: SparkSession, source_dir: str, alert_type: str | None = None, floor: float = 0.0,
                   as_of: str = DEFAULT_AS_OF, computed: Computed | None = None) -> DataFrame:
    """Alerts of three types above a dollar floor: anomaly spike, forecast breach, concentration risk.

    ``computed`` is the register and the scorecard of ``as_of``, where a caller has them stored.
    """
    register, _ = computed or _register_and_card(spark, source_dir, as_of)
    total = register.agg(F.sum("amount_at_risk").alias("total")).withColumn("_one", F.lit(1))
    per_customer = register.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("account_name").alias("account_name"), F.sum("amount_at_risk").alias("amount"))
    share = per_customer.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").withColumn(
        "share", F.when(F.col("total") > 0, F.col("amount") / F.col("total")))
    concentration = share.where(F.col("share") > CONCENTRATION_SHARE).select(
        F.lit("CONCENTRATION_RISK").alias("alert_type"),
        F.when(F.col("share") > 2 * CONCENTRATION_SHARE, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.col("customer_id").cast("string").alias("subject"), "customer_id",
        F.round("share", 4).alias("metric_value"), F.lit(CONCENTRATION_SHARE).alias("threshold"),
        F.col("amount").alias("amount_at_risk"),
        F.concat(F.coalesce("account_name", F.lit("?")), F.lit(" holds "), F.format_number(F.col("share") * 100, 1),
                 F.lit("% of dollars at risk")).alias("detail"),
    )
    flags = forecast_anomaly_flags(spark, source_dir).where(F.col("anomaly_status") != "NORMAL")
    gap = F.when(F.col("anomaly_status") == "ABOVE_EXPECTED", F.col("actual_revenue") - F.col("forecast_upper_bound")).otherwise(
        F.col("forecast_lower_bound") - F.col("actual_revenue"))
    breach = flags.select(
        F.lit("FORECAST_BREACH").alias("alert_type"), F.lit("MEDIUM").alias("severity"),
        F.date_format("revenue_month", "yyyy-MM").alias("subject"), F.lit(None).cast("bigint").alias("customer_id"),
        F.col("forecast_deviation_pct").alias("metric_value"), F.lit(None).cast("double").alias("threshold"),
        gap.alias("amount_at_risk"),
        F.concat(F.lit("revenue "), F.col("anomaly_status"), F.lit(" for "), F.date_format("revenue_month", "MMM-yy")).alias("detail"),
    )
    scores = anomaly_scoring(spark, source_dir, as_of=as_of).where(F.col("band") == "HIGH")
    spikes = scores.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_at_risk").alias("amount"), F.max("composite_score").alias("mx"))
    spike = spikes.select(
        F.lit("ANOMALY_SPIKE").alias("alert_type"), F.when(F.col("n") >= SPIKE_EXCEPTIONS, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.col("customer_id").cast("string").alias("subject"), "customer_id", F.col("mx").alias("metric_value"),
        F.lit(None).cast("double").alias("threshold"), F.col("amount").alias("amount_at_risk"),
        F.concat(F.col("n").cast("string"), F.lit(" anomalies of the highest band")).alias("detail"),
    )
    alerts = union_all([spike, breach, concentration]).where(F.col("amount_at_risk") >= F.lit(float(floor)))
    if alert_type is not None:
        alerts = alerts.where(F.col("alert_type") == F.lit(alert_type))
    return alerts.select(
        F.sha2(F.concat_ws("|", "alert_type", "subject"), 256).substr(1, 16).alias("alert_id"), "*",
        F.lit(as_of).cast("date").alias("detected_on"),
    )


def direction(now: F.Column, before: F.Column) -> F.Column:
    return F.when(now > before, "up").when(now < before, "down").otherwise("flat")


def risk_scan(spark: SparkSession, source_dir: str, check_type: str | None = None, tier: str | None = None,
              as_of: str = DEFAULT_AS_OF, computed: Computed | None = None, previous: DataFrame | None = None) -> DataFrame:
    """Long-form proactive scan rows: category, metric, value, trend, detail.

    The trend (up, down or flat) compares a value with that of ``previous``, an
    earlier scan.  A metric that it does not have is ``new``, and without an
    earlier scan n/a, save for the forecast and the open cases, whose own
    history tells the trend.  ``computed`` is the register and the scorecard
    of ``as_of``, where a caller has them stored.
    """
    register, card = computed or _register_and_card(spark, source_dir, as_of)
    if check_type is not None:
        register = register.where(F.col("check_type") == F.lit(check_type))
    if tier is not None:
        card = card.where(F.col("risk_tier") == F.lit(tier))

    def row(df: DataFrame, category: str, metric: F.Column, value: F.Column, trend: F.Column, detail: F.Column) -> DataFrame:
        return df.select(F.lit(category).alias("category"), metric.alias("metric"), value.cast("double").alias("value"),
                         trend.alias("trend"), detail.alias("detail"))

    by_type = register.groupBy("check_type").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_at_risk").alias("amt"))
    reg_rows = row(by_type, "register", F.concat(F.col("check_type"), F.lit(".amount_at_risk")), F.col("amt"), F.lit("n/a"),
                   F.concat(F.col("n").cast("string"), F.lit(" exceptions")))
    by_tier = card.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("n"), F.avg("composite_health_score").alias("avg"))
    card_rows = row(by_tier, "scorecard", F.concat(F.lit("customers."), F.col("risk_tier")), F.col("n"), F.lit("n/a"),
                    F.concat(F.lit("average health "), F.format_number("avg", 1)))
    flags = forecast_anomaly_flags(spark, source_dir)
    latest = flags.agg(F.max_by(F.struct("revenue_month", "forecast_deviation_pct", "sensitivity_flag"), "revenue_month").alias("l"))
    fc_rows = row(latest, "forecast", F.lit("latest_month.deviation_pct"), F.col("l.forecast_deviation_pct"),
                  direction(F.col("l.forecast_deviation_pct"), F.lit(0)),
                  F.concat(F.date_format("l.revenue_month", "MMM-yy"), F.lit(" "), F.col("l.sensitivity_flag")))
    coll = collections_view(spark, source_dir, as_of).agg(F.sum("amount_90_plus").alias("v"), F.count_if(F.col("amount_90_plus") > 0).alias("n"))
    coll_rows = row(coll, "collections", F.lit("outstanding_90_plus"), F.col("v"), F.lit("n/a"),
                    F.concat(F.col("n").cast("string"), F.lit(" customers 90+ days")))
    events = read_table(spark, source_dir, "case_events")
    month_ago = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 30 DAYS")
    states = fold_case_events(events).select("closed", F.lit(False).alias("earlier")).unionAll(
        fold_case_events(events.where(F.col("event_ts") <= month_ago)).select("closed", F.lit(True)))
    cases = states.agg(
        F.count_if(~F.col("closed") & ~F.col("earlier")).alias("open"), F.count_if(~F.col("closed") & F.col("earlier")).alias("before"),
        F.count_if(~F.col("earlier")).alias("n"))
    case_rows = row(cases, "cases", F.lit("open_cases"), F.col("open"), direction(F.col("open"), F.col("before")),
                    F.concat(F.col("n").cast("string"), F.lit(" cases in total")))
    rows = union_all([reg_rows, card_rows, fc_rows, coll_rows, case_rows])
    if previous is None:
        return rows
    before = previous.select("category", "metric", F.col("value").alias("before"), F.lit(True).alias("known"))
    own = F.when(F.col("trend") == "n/a", "new").otherwise(F.col("trend"))
    trend = F.when(F.col("known"), direction(F.col("value"), F.col("before"))).otherwise(own)
    return rows.join(before, ["category", "metric"], "left").select("category", "metric", "value", trend.alias("trend"), "detail")


def proactive_scan_run(spark: SparkSession, source_dir: str, location: str | None = None,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily proactive run: the proactive functions in six phases, each output stored as a table.

    The register and the scorecard are computed once and read back by the
    detections and the scan; the scan's trends are against the run before.
    Returns one row per function with its phase, step, stored row count and
    table location.
    """
    import hashlib

    from leakguard.plans.cases.queries import case_outcome_rates, open_exception_kpis
    from leakguard.plans.checks.contracts import rate_drift
    from leakguard.plans.claims.collections import collections_queue
    from leakguard.plans.documents.compliance import contract_compliance_scan
    from leakguard.plans.partners.settlement import partner_dispute_priority, partner_settlement_reconciliation
    from leakguard.plans.register.lineage import unattributed_exceptions
    from leakguard.plans.register.register import leakage_register
    from leakguard.plans.register.scorecard import customer_scorecard
    from leakguard.plans.register.serving import register_kpis, rootcause_breakdown
    from leakguard.plans.triage import decisions
    from leakguard.plans.triage.priority import priority_distribution, triage_priority
    from leakguard.sources import storage

    root = location or storage.work_location(
        spark, "proactive", hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12])

    def stored(name: str) -> DataFrame | None:
        return storage.read_current(spark, f"{root}/{name}")

    def computed() -> Computed:
        return stored("leakage_register"), stored("customer_scorecard")

    phases = [
        ("1-reconcile", [("leakage_register", lambda: leakage_register(spark, source_dir, as_of)),
                         ("customer_scorecard", lambda: customer_scorecard(spark, source_dir, as_of)),
                         ("unattributed_exceptions", lambda: unattributed_exceptions(spark, source_dir, as_of))]),
        ("2-prioritise", [("triage_priority", lambda: triage_priority(spark, source_dir, as_of)),
                          ("priority_distribution", lambda: priority_distribution(spark, source_dir, as_of)),
                          ("hypothesis_confidence", lambda: decisions.hypothesis_confidence(spark, source_dir, as_of)),
                          ("adaptive_triage", lambda: decisions.adaptive_triage(spark, source_dir, as_of))]),
        ("3-detect", [("emerging_leakage", lambda: emerging_leakage(spark, source_dir, as_of=as_of, computed=computed())),
                      ("leakage_alerts", lambda: leakage_alerts(spark, source_dir, as_of=as_of, computed=computed())),
                      ("rate_drift", lambda: rate_drift(spark, source_dir))]),
        ("4-scan", [("risk_scan", lambda: risk_scan(spark, source_dir, as_of=as_of, computed=computed(), previous=stored("risk_scan"))),
                    ("contract_compliance_scan", lambda: contract_compliance_scan(spark, source_dir)),
                    ("rootcause_breakdown", lambda: rootcause_breakdown(spark, source_dir, as_of=as_of)),
                    ("register_kpis", lambda: register_kpis(spark, source_dir, as_of))]),
        ("5-plan", [("investigation_path", lambda: decisions.investigation_path(spark, source_dir, as_of)),
                    ("recovery_recommendation", lambda: decisions.recovery_recommendation(spark, source_dir, as_of)),
                    ("recovery_action_plan",
                     lambda: decisions.recovery_action_plan(spark, source_dir, max_customers=None, as_of=as_of)),
                    ("collections_queue", lambda: collections_queue(spark, source_dir, as_of)),
                    ("partner_settlement_reconciliation", lambda: partner_settlement_reconciliation(spark, source_dir)),
                    ("partner_dispute_priority", lambda: partner_dispute_priority(spark, source_dir, top_n=None))]),
        ("6-route", [("analyst_routing", lambda: decisions.analyst_routing(spark, source_dir, as_of)),
                     ("case_outcome_rates", lambda: case_outcome_rates(spark, source_dir)),
                     ("open_exception_kpis", lambda: open_exception_kpis(spark, source_dir, as_of))]),
    ]
    summary = []
    for phase, steps in phases:
        for step, (name, build) in enumerate(steps, start=1):
            table = f"{root}/{name}"
            storage.replace_table(build(), table)
            rows = storage.read_current(spark, table).count()
            summary.append((phase, step, name, rows, table))
    return spark.createDataFrame(summary, "phase string, step int, function string, stored_rows long, location string")
