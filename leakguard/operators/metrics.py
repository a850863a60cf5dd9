"""Metric views: named measures re-aggregable at any grain of their dimensions.

A measure is a count, a sum, a distinct count or a ratio; a ratio is always
the ratio of its two sums at the requested grain, never an average of
finer ratios.  A view is evaluated with one group-by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    name: str
    kind: str  # count | sum | count_distinct | ratio
    expr: str = "1"
    denominator: str | None = None


def metric_view(df: DataFrame, allowed_dims: tuple[str, ...], dims: tuple[str, ...], measures: list[Measure]) -> DataFrame:
    unknown = set(dims) - set(allowed_dims)
    if unknown:
        raise ValueError(f"unknown dimensions {sorted(unknown)}; allowed {list(allowed_dims)}")
    chosen = [d for d in allowed_dims if d in dims]
    aggs: list[Column] = []
    post: list[tuple[str, str, str]] = []
    for m in measures:
        if m.kind == "count":
            aggs.append(F.count(F.lit(1)).cast("bigint").alias(m.name))
        elif m.kind == "sum":
            aggs.append(F.sum(F.expr(m.expr)).alias(m.name))
        elif m.kind == "count_distinct":
            aggs.append(F.countDistinct(F.expr(m.expr)).cast("bigint").alias(m.name))
        elif m.kind == "ratio":
            aggs.append(F.sum(F.expr(m.expr)).alias(f"_{m.name}_num"))
            aggs.append(F.sum(F.expr(m.denominator or "1")).alias(f"_{m.name}_den"))
            post.append((m.name, f"_{m.name}_num", f"_{m.name}_den"))
        else:
            raise ValueError(f"unknown measure kind {m.kind!r}")
    out = df.groupBy(*chosen).agg(*aggs)
    for name, num, den in post:
        out = out.withColumn(name, F.when(F.col(den) != 0, F.col(num) / F.col(den))).drop(num, den)
    return out
