"""Salted joins for keys that may carry a large share of all rows.

A per-key table (one row per key) is replicated over ``salts`` sub-keys and
the large side is spread over them by a hash of its row id, so a single hot
key is processed by ``salts`` tasks instead of one.  Aggregates that follow
pre-aggregate per (key, salt) before the final shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 8


def salted_join(big: DataFrame, per_key: DataFrame, key: str, spread_by: Column, how: str = "inner",
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``big`` to ``per_key`` on ``key`` with the hot-key load split ``salts`` ways."""
    b = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)))
    s = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return b.join(s, [key, "_salt"], how).drop("_salt")
