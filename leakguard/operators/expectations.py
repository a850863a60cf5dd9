"""Row expectations: warn, drop or fail, with pass/fail counts.

An expectation is a named boolean condition on a row plus an action:

* ``warn``  -- keep the row, count it as failed;
* ``drop``  -- remove the row, count it as dropped;
* ``fail``  -- abort the job when any row fails.

``enforce`` applies the actions lazily: both drops and fails become filters,
so no extra pass over the data is needed, no reader can lose them, and a failing
job writes nothing.  ``observed`` counts all expectations of a dataset while it is
written; ``expectation_counts`` counts them in an aggregate pass of its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    name: str
    condition: str  # Spark SQL boolean expression; TRUE means the row passes
    action: str = "warn"

    def passes(self) -> Column:
        # A NULL outcome counts as a failure.
        return F.coalesce(F.expr(self.condition), F.lit(False))


def enforce(df: DataFrame, dataset: str, expectations: list[Expectation]) -> DataFrame:
    """Apply drop and fail actions; warn expectations leave rows untouched."""
    out = df
    for e in expectations:
        if e.action == "drop":
            out = out.where(e.passes())
    for e in expectations:
        if e.action == "fail":
            stop = F.raise_error(F.lit(f"expectation {dataset}.{e.name} failed: {e.condition}")).cast("boolean")
            # A condition on the row's number stays where it is: Spark would move others to the inputs, whose rows may fail it.
            out = out.where(F.when(e.passes(), F.monotonically_increasing_id() >= 0).otherwise(stop))
    return out


COUNTS_SCHEMA = (
    "dataset string, expectation_name string, expected_condition string, action string, "
    "observed_records bigint, passed_records bigint, failed_records bigint"
)


def observed(df: DataFrame, expectations: list[Expectation]) -> tuple[DataFrame, Observation]:
    """``df``, of which the next action also counts the expectations; ``df`` has the rows before any drop."""
    seen = Observation()
    failed = [F.count_if(~e.passes()).alias(f"f{i}") for i, e in enumerate(expectations)]
    return df.observe(seen, F.count(F.lit(1)).alias("observed"), *failed), seen


def observed_counts(dataset: str, expectations: list[Expectation], seen: Observation) -> list[tuple]:
    """Rows of COUNTS_SCHEMA from what was counted while ``dataset`` was written."""
    n = seen.get.get("observed", 0)
    failed = [seen.get.get(f"f{i}", 0) for i in range(len(expectations))]
    return [(dataset, e.name, e.condition, e.action, n, n - f, f) for e, f in zip(expectations, failed, strict=True)]


def broken(counts: list[tuple]) -> list[str]:
    """Names of fail-level expectations with failed rows."""
    return [name for _, name, _, action, _, _, failed in counts if action == "fail" and failed]


def expectation_counts(df: DataFrame, dataset: str, expectations: list[Expectation]) -> DataFrame:
    """One row per expectation: observed, passed and failed rows, in one aggregate pass.

    ``df`` is the dataset *before* drop actions are applied, so dropped rows
    are reported as failed.
    """
    aggs = [F.count(F.lit(1)).alias("observed")]
    for i, e in enumerate(expectations):
        aggs.append(F.count_if(~e.passes()).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(e.name).alias("expectation_name"),
            F.lit(e.condition).alias("expected_condition"),
            F.lit(e.action).alias("action"),
            F.col(f"f{i}").alias("failed"),
        )
        for i, e in enumerate(expectations)
    ]
    return counts.select(F.col("observed"), F.explode(F.array(*rows)).alias("e")).select(
        F.lit(dataset).alias("dataset"),
        F.col("e.expectation_name").alias("expectation_name"),
        F.col("e.expected_condition").alias("expected_condition"),
        F.col("e.action").alias("action"),
        F.col("observed").cast("bigint").alias("observed_records"),
        (F.col("observed") - F.col("e.failed")).cast("bigint").alias("passed_records"),
        F.col("e.failed").cast("bigint").alias("failed_records"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
