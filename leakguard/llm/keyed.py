"""Joins and running totals per key that stay even when one key holds a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakguard.session import shuffle_partitions

HOT_SHARE = 1000
MOST_BROADCAST_ROWS = 200_000  # keys of some tens of bytes: a few MB


def without_keys(rows: DataFrame, keys: DataFrame, matching: Column) -> DataFrame:
    """``rows`` that match none of the stored ``keys``.

    Up to ``MOST_BROADCAST_ROWS`` keys travel to the rows; beyond that both
    sides are shuffled on the key.
    """
    few = keys.count() <= MOST_BROADCAST_ROWS
    return rows.join(F.broadcast(keys) if few else keys, matching, "left_anti")


def only_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is among the stored ``keys``, moved as in ``without_keys``."""
    few = keys.count() <= MOST_BROADCAST_ROWS
    return rows.join(F.broadcast(keys) if few else keys, key, "left_semi")


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with a table of one row per key that counts the key's rows.

    A key with more than one in ``HOT_SHARE`` of all counted rows is hot.  There
    can be at most ``HOT_SHARE`` such keys whatever the table's size, so they
    are broadcast and their rows stay where they are; all other keys meet in
    an ordinary shuffled join.  Both inputs are read twice: pass stored ones.
    ``rows`` with a null key are dropped, as in any inner join.
    """
    total = per_key.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT_SHARE > F.lit(total)
    hot = F.broadcast(per_key.where(is_hot))
    rest = rows.join(hot.select(key), key, "left_anti").join(per_key.where(~is_hot), key)
    return rows.join(hot, key).unionByName(rest)


def running_total(rows: DataFrame, group: str, amount: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the group's earlier rows, 0 for the first.

    The order within a group is that of a hash of ``order`` and then of
    ``order`` itself; rows equal in all of these are interchangeable.  A group
    is cut by that hash into as many cells as the session has shuffle
    partitions, so a hot group spreads over all tasks: cells are summed up
    first and their rows then start at the sum of the cells before.  ``rows``
    is read twice (pass a stored table), and ``group`` must not be null.
    """
    cells = shuffle_partitions(rows.sparkSession)
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        celled.groupBy(group, "_cell")
        .agg(F.sum(amount).alias("_in_cell"))
        .select(group, "_cell", F.coalesce(F.sum("_in_cell").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        celled.join(starts, [group, "_cell"])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_cell", "_start")
    )
