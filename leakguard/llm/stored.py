"""Tables that a job writes for itself, so that later steps read only the columns they need."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from leakguard.sources.storage import work_location


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it from there."""
    path = work_location(df.sparkSession, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
