"""Sales commissions paid too high, twice, without approval or for deals that fell through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard.operators.severity import graded
from leakguard.plans.claims.summaries import breakdown, top_parties
from leakguard.sources.tables import read_table

SEVERITY_LIMITS = (250.0, 1_000.0, 4_000.0)


def commission_exceptions(commissions: DataFrame) -> DataFrame:
    """One row per commission and rule it breaks; reversed entries break none."""
    live = commissions.where(F.col("commission_status") != "REVERSED")
    # Entries of one deal agree in order (or contract), kind and amount; the first one entered is the right one.
    deal = F.coalesce(F.col("order_id").cast("string"), "contract_id", F.concat(F.lit("#"), F.col("commission_id").cast("string")))
    same_deal = Window.partitionBy(deal, "commission_type", "deal_amount")
    live = live.withColumn("first_id", F.min("commission_id").over(same_deal))
    amount, paid = F.col("commission_amount"), F.col("commission_status") == "PAID"
    kept = amount - F.coalesce("clawed_back_amount", F.lit(0.0))
    to_return = F.coalesce("clawback_flag", F.lit(False))
    unapproved = F.col("override_flag") & (F.trim(F.coalesce("override_approver", F.lit(""))) == "")
    rules = {
        "clawback_failure": F.when(paid & to_return, kept),
        "cancelled_order_commission": F.when(paid & ~to_return & (F.col("order_status") == "Cancelled"), kept),
        "commission_cap_violation": amount - F.col("rule_maximum"),
        "spec_max_exceeded": amount - F.col("spec_maximum"),
        "unauthorized_override": F.when(unapproved, amount),
        "duplicate_commission": F.when(F.col("commission_id") != F.col("first_id"), amount),
    }
    broken = F.filter(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.round(at_risk, 2).alias("amount")) for name, at_risk in rules.items()]),
        lambda r: r["amount"] > 0,
    )
    return live.withColumn("broken", F.explode(broken)).select(
        "commission_id", "customer_id", "sales_agent_id", "order_id", "contract_id",
        F.col("broken.rule").alias("sub_check_type"), F.col("broken.amount").alias("amount_at_risk"),
        graded(F.col("broken.amount"), *SEVERITY_LIMITS).alias("severity"),
        "commission_amount", "rule_maximum", "spec_maximum", "commission_status", "commission_type",
        "clawback_flag", "override_flag", "earned_date", "paid_date",
    )


def commission_leakage(spark: SparkSession, source_dir: str, sub_check_type: str | None = None, severity: str | None = None) -> DataFrame:
    """Every commission that breaks a rule, once per rule, with the amount at risk."""
    rows = commission_exceptions(read_table(spark, source_dir, "commissions"))
    if sub_check_type is not None:
        rows = rows.where(F.col("sub_check_type") == F.lit(sub_check_type))
    return rows if severity is None else rows.where(F.col("severity") == F.lit(severity.upper()))


def commission_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commission leakage per rule, with a total, the agents involved and the usual and worst severity."""
    return breakdown(commission_leakage(spark, source_dir), "sub_check_type", "sales_agent_id")


def commission_agents(spark: SparkSession, source_dir: str, sub_check_type: str | None = None, top_n: int | None = 50) -> DataFrame:
    """Sales agents with the most commission at risk; all of them if ``top_n`` is None."""
    return top_parties(commission_leakage(spark, source_dir, sub_check_type), "sub_check_type", "sales_agent_id", top_n)
