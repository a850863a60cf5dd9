"""Small source tables that a test makes up itself."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from leakguard.sources.tables import SCHEMAS


def write_tables(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write the given rows; columns left out are null, text in date and time columns is parsed."""
    for name in SCHEMAS:
        fields = SCHEMAS[name].fields
        rows = [tuple(_value(row.get(f.name), f.dataType.typeName()) for f in fields) for row in tables.get(name, [])]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def _value(value, kind: str):
    if not isinstance(value, str) or kind not in ("date", "timestamp_ntz"):
        return float(value) if kind == "double" and value is not None else value
    return datetime.date.fromisoformat(value) if kind == "date" else datetime.datetime.fromisoformat(value)
