"""Metric views over the register, scorecard, cases and collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakguard import DEFAULT_AS_OF
from leakguard.operators.metrics import Measure, metric_view
from leakguard.plans.cases.fold import case_lifecycle_fold
from leakguard.plans.checks.receivables import collections_view
from leakguard.plans.register.scorecard import customer_scorecard


def scorecard_metrics(spark: SparkSession, source_dir: str, dims: tuple[str, ...] = ("risk_tier",),
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers, dollars at risk, exceptions and average health per tier / ARPU tier / status."""
    return metric_view(
        customer_scorecard(spark, source_dir, as_of), ("risk_tier", "arpu_tier", "account_status"), dims,
        [Measure("customers", "count"), Measure("amount_at_risk", "sum", "total_amount_at_risk"),
         Measure("exceptions", "sum", "total_exceptions"),
         Measure("avg_health_score", "ratio", "composite_health_score", "1")],
    )


def case_metrics(spark: SparkSession, source_dir: str, dims: tuple[str, ...] = ("check_type", "status"),
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cases, recovered dollars, rejected events and closed share per check type / status / assignee."""
    return metric_view(
        case_lifecycle_fold(spark, source_dir), ("check_type", "status", "assignee"), dims,
        [Measure("cases", "count"), Measure("recovered_amount", "sum", "coalesce(recovered_amount, 0)"),
         Measure("rejected_events", "sum", "rejected_events"),
         Measure("closed_share", "ratio", "cast(closed as int)", "1")],
    )


def collections_metrics(spark: SparkSession, source_dir: str, dims: tuple[str, ...] = ("recommended_action",),
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers, outstanding and overdue dollars and overdue share per action / risk / credit class."""
    return metric_view(
        collections_view(spark, source_dir, as_of), ("recommended_action", "collection_risk", "credit_class"), dims,
        [Measure("customers", "count"), Measure("outstanding", "sum", "total_outstanding"),
         Measure("overdue_61_plus", "sum", "amount_at_risk"),
         Measure("overdue_share", "ratio", "amount_at_risk", "total_outstanding")],
    )
