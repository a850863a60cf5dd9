"""Global ranks and cumulative counts without a single-partition window.

An unpartitioned window sends every row to one task.  Instead, values are
first collapsed to distinct values with counts (partial aggregation), cut
into ranges at approximate quantiles (a handful of cut points reach the
Spark driver), ranked inside each range with a partitioned window, and
shifted by the running total of the ranges before it (one small row per
range).  Equal values always fall in the same range, so ties are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakguard.operators.materialize import cut_lineage
from leakguard.session import shuffle_partitions

DEFAULT_RANGES = 64


def _range_index(value: Column, cuts: list[float]) -> Column:
    idx = F.lit(0)
    for c in cuts:
        idx = idx + F.when(value > F.lit(c), 1).otherwise(0)
    return idx


def count_at_or_below(values: DataFrame, value_col: str, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Distinct ``value_col`` values with the number of input rows whose value is <= each.

    Returns columns (``value_col``, ``at_or_below``, ``total``).
    """
    counts = values.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.approxQuantile(value_col, probs, 0.001))) if ranges > 1 else []
    ranged = counts.withColumn("_r", _range_index(F.col(value_col), cuts))
    local = Window.partitionBy("_r").orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_local", F.sum("_n").over(local))
    per_range = ranged.groupBy("_r").agg(F.sum("_n").alias("_range_n"))
    # At most `ranges` rows: a bounded window and a bounded broadcast.
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_r",
        F.coalesce(F.sum("_range_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_range_n").over(Window.partitionBy(F.lit(1))).alias("total"),
    )
    return ranged.join(F.broadcast(offsets), "_r").select(
        value_col, (F.col("_offset") + F.col("_local")).alias("at_or_below"), "total"
    )


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number", parts: int | None = None) -> DataFrame:
    """Add a 1-based position over ``order`` (a total order) without a single-task sort.

    Rows are range-partitioned on the full sort key (Spark samples the key,
    so heavy ties on a leading column still split across tasks), sorted
    within each partition, numbered locally, and shifted by the row counts
    of the partitions before them (one row per partition).  The locally
    numbered rows are stored first: range boundaries are sampled, so counting
    partitions of one run and shifting rows of another could disagree.
    """
    n = parts or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    tagged = cut_lineage(tagged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + F.col("_local") + 1
    ).drop("_pid", "_mono", "_local", "_offset")
