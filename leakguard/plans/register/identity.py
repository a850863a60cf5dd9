"""Stable exception identities.

``exception_id`` is the SHA-256 of the register row's identity fields plus a
duplicate ordinal that separates identical rows; ``display_id`` is the
shorter MD5 shown to analysts and used to key worked cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.functions.columns import money_text, null_text
from leakguard.operators.ordinal import with_duplicate_ordinal
from leakguard.plans.register.register import register_rows

IDENTITY_COLUMNS = [
    "exception_id", "display_id", "duplicate_ordinal", "check_type", "severity", "customer_id", "account_name",
    "amount_at_risk", "source_table", "detection_method", "known_leakage_flag", "reference_id",
]

IDENTITY_KEY = ["check_type", "customer_id", "reference_id", "source_table", "amount_text"]


def identities_from_register(register: DataFrame) -> DataFrame:
    """Register rows with their ids; columns that the register has besides its own stay."""
    r = register.withColumn("amount_text", money_text("amount_at_risk"))
    ordered = with_duplicate_ordinal(
        r,
        IDENTITY_KEY,
        [F.coalesce("account_name", F.lit("")), F.coalesce("detection_method", F.lit(""))],
    )
    exception_id = F.sha2(
        F.concat_ws(
            "||",
            F.col("check_type"),
            null_text("customer_id", "__NULL__"),
            null_text("reference_id", "__NULL__"),
            null_text("source_table", "__NULL__"),
            F.col("amount_text"),
            F.col("duplicate_ordinal").cast("string"),
        ),
        256,
    )
    display_id = F.md5(
        F.concat_ws(
            "|",
            F.col("check_type"),
            null_text("reference_id", ""),
            null_text("customer_id", ""),
            F.col("amount_text"),
        )
    )
    more = [c for c in register.columns if c not in IDENTITY_COLUMNS]
    return ordered.select(exception_id.alias("exception_id"), display_id.alias("display_id"), *IDENTITY_COLUMNS[2:], *more)


def exception_identity(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every register row with a unique exception id, its duplicate ordinal and a display id."""
    return identities_from_register(register_rows(spark, source_dir, as_of))
