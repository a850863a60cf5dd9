"""Duplicate ordinals without sending a group of copies to one task.

Rows that agree on an identity key get ordinals 1..n.  Instead of a
``row_number`` window over the raw rows (one task per key, fatal when one
key holds a large share of all rows), identical rows are first counted with
a partially-aggregated group-by, the running offset is taken over the
*distinct* rows of each key, and the copies are re-expanded in bounded
chunks that are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakguard.session import shuffle_partitions

CHUNK_ROWS = 65536


def with_duplicate_ordinal(df: DataFrame, key: list[str], order: list[Column], name: str = "duplicate_ordinal") -> DataFrame:
    """Add a 1-based ordinal among rows equal in ``key``, ordered by ``order``.

    Rows that tie on ``key`` and every ``order`` expression and all other
    columns are identical; they receive consecutive ordinals in any order.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rest = [F.col(c).asc_nulls_first() for c in cols if c not in key]
    w = Window.partitionBy(*key).orderBy(*order, *rest).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.withColumn("_offset", F.coalesce(F.sum("_copies").over(w), F.lit(0)))
    chunks = offsets.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((F.col("_copies") - 1) / CHUNK_ROWS).cast("long")))
    )
    # Round-robin the (few) chunk rows so a huge group expands in many tasks.
    spread = chunks.repartition(shuffle_partitions(df.sparkSession))
    first = F.col("_offset") + F.col("_chunk") * CHUNK_ROWS + 1
    last = F.least(F.col("_offset") + F.col("_copies"), F.col("_offset") + (F.col("_chunk") + 1) * CHUNK_ROWS)
    expanded = spread.select(*cols, F.explode(F.sequence(first, last)).alias(name))
    return expanded.withColumn(name, F.col(name).cast("int"))
