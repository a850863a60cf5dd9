"""Customer master checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from leakguard.sources.tables import read_table


@pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Trim white space, apply Unicode NFC and lower-case (Arrow-batched)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())


def duplicate_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Golden customers carried by several CRM accounts, with how their names vary."""
    accounts = read_table(spark, source_dir, "accounts").where(F.col("customer_id").isNotNull())
    return (
        accounts.select("customer_id", "account_id", canonical_name("account_name").alias("name_key"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("account_count"),
            F.sort_array(F.collect_list("account_id")).alias("account_ids"),
            F.countDistinct("name_key").cast("bigint").alias("name_variants"),
        )
        .where(F.col("account_count") >= 2)
        .withColumn("same_name", F.col("name_variants") == 1)
    )
