import pytest
from pyspark.sql import functions as F

from leakguard.operators.ranking import count_at_or_below, global_row_number


def test_count_at_or_below_matches_brute_force(spark):
    values = [float(v % 37) for v in range(2000)] + [5.0] * 700 + [None] * 3
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["v"]: (r["at_or_below"], r["total"]) for r in count_at_or_below(df, "v", ranges=8).collect()}
    present = [v for v in values if v is not None]
    for v, (n, total) in got.items():
        assert n == sum(1 for p in present if p <= v)
        assert total == len(present)


def test_global_row_number_is_a_permutation_in_order(spark):
    # Heavy ties on the leading key; the second key makes the order total.
    rows = [(float(i % 3), f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "a double, id string")
    out = global_row_number(df, [F.col("a").desc(), F.col("id").asc()], parts=6).collect()
    got = sorted((r["row_number"], r["a"], r["id"]) for r in out)
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [g[0] for g in got] == list(range(1, 3001))
    assert [(g[1], g[2]) for g in got] == expected


def test_global_row_number_with_many_partitions_and_other_columns(spark):
    df = spark.range(200_000, numPartitions=7).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("other"))
    out = global_row_number(df, [F.col("key")], parts=9)
    row = out.agg(F.count_distinct("row_number"), F.min("row_number"), F.max("row_number")).first()
    assert tuple(row) == (200_000, 1, 200_000)
