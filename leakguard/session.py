"""Spark session settings the jobs are written for.

On a cluster the session comes from the platform; ``configure`` only sets the
SQL options the plans rely on (UTC time zone, adaptive execution with skew
handling).  ``local_session`` is for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Options every job relies on: one time zone for date arithmetic, AQE so
# shuffle partitions coalesce / split at runtime and skewed join partitions
# (one strategic customer carries ~10% of invoice lines) are split.
JOB_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Python-side settings read when the session starts: skip capturing a Python
# stack trace on every DataFrame call (it dominates plan-building time for
# jobs with many columns and joins).
PYTHON_SIDE_OPTIONS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in JOB_OPTIONS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "leakguard") -> SparkSession:
    """A local session for development and tests (UI off, small shuffles)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("LEAKGUARD_DRIVER_MEMORY", "8g"))
    )
    for key, value in {**JOB_OPTIONS, **PYTHON_SIDE_OPTIONS}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is left
    alone; local runs without it get a fresh scratch folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = tempfile.mkdtemp(prefix="leakguard-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count (some platforms set it to a non-numeric 'auto')."""
    value = spark.conf.get("spark.sql.shuffle.partitions", str(default))
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return default
