"""Table storage on any Hadoop file system: whole-table replacement and per-batch folders.

* ``replace_table`` writes a new version folder and then switches a small
  pointer file, so readers see the old table or the new one, never a
  half-written one, and a job never overwrites the table it is reading.
* Streaming jobs write each micro-batch into its own ``batch_id=N`` folder
  with overwrite; a replayed batch rewrites the same folder, which makes
  ``foreachBatch`` sinks exactly-once.
* Working folders live under the session's ``spark.checkpoint.dir`` (a
  shared location on a cluster).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = "_CURRENT"
CHANGED_IN = "_changed_in"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def work_location(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint directory.

    A cluster names a shared folder in ``spark.checkpoint.dir``; only a
    local-mode session without one gets a scratch folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs keep their state under it")
        from leakguard.session import ensure_checkpoint_dir

        base = ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "leakguard", *parts])


def stage_table(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table at ``table_root``, which readers do not see yet."""
    version = f"v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table_root.rstrip('/')}/{version}")
    return version


def publish(spark: SparkSession, table_root: str, version: str) -> None:
    """Switch readers of the table to ``version``."""
    write_text(spark, f"{table_root.rstrip('/')}/{POINTER}", version)


def replace_table(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and switch readers to it."""
    version = stage_table(df, table_root)
    publish(df.sparkSession, table_root, version)
    return version


@contextmanager
def replaced_together(spark: SparkSession, root: str) -> Iterator[str]:
    """A folder for tables that belong together: readers get all of them at once when the block ends without an error."""
    version = f"v-{uuid.uuid4().hex}"
    yield f"{root.rstrip('/')}/{version}"
    publish(spark, root, version)


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder that ``replaced_together`` published last."""
    version = read_text(spark, f"{root.rstrip('/')}/{POINTER}")
    return version and f"{root.rstrip('/')}/{version.strip()}"


def read_current(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a table written by ``replace_table`` (None when absent)."""
    version = read_text(spark, f"{table_root.rstrip('/')}/{POINTER}")
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_root.rstrip('/')}/{version.strip()}")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch into its own folder (a replay overwrites the same folder)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
                 partition_col: str | None = None) -> DataFrame:
    """All rows written by ``write_batch`` (optionally only batches before ``before``)."""
    extra = [T.StructField(partition_col, T.IntegerType(), True)] if partition_col else []
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)] + extra)
    if not any(c.startswith("batch_id=") for c in list_children(spark, root)):
        return spark.createDataFrame([], with_batch)
    df = spark.read.schema(with_batch).parquet(root)
    if before is not None:
        df = df.where(df.batch_id < before)
    return df


def write_changes(df: DataFrame, root: str, batch_id: int, keys: list[str], whole_every: int = 20) -> None:
    """Write the present rows of the keys that a micro-batch changed; ``df`` has one row per key.

    Every ``whole_every`` batches the rows of all keys are written together, so
    readers never have more folders than that to look through.  A replayed
    batch writes the same rows again.
    """
    if batch_id % whole_every == whole_every - 1:
        df = latest_per_key(_changes(df.sparkSession, root, df.schema, before=batch_id).unionByName(df.withColumn(CHANGED_IN, F.lit(batch_id).cast("long"))), keys)
        df.write.mode("overwrite").parquet(f"{root}/whole={batch_id}")
    else:
        df.write.mode("overwrite").parquet(f"{root}/changed={batch_id}")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, CHANGED_IN)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), CHANGED_IN).alias("latest"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"latest.{c}").alias(c) for c in rows.columns if c != CHANGED_IN])


def _changes(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows since the last time that all keys were written, each with the batch that wrote it."""
    done = [c.split("=") for c in list_children(spark, root) if "=" in c and exists(spark, f"{root}/{c}/_SUCCESS")]
    written = sorted((int(n), kind) for kind, n in done if before is None or int(n) < before)
    first = max((n for n, kind in written if kind == "whole"), default=-1)
    rows = spark.createDataFrame([], schema).withColumn(CHANGED_IN, F.lit(0).cast("long"))
    for n, kind in written:
        if n >= first:
            rows = rows.unionByName(spark.read.schema(schema).parquet(f"{root}/{kind}={n}").withColumn(CHANGED_IN, F.lit(n).cast("long")))
    return rows


def read_changes(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The present row of every key written by ``write_changes``."""
    return latest_per_key(_changes(spark, root, schema), keys)


def latest_version_before(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame | None:
    """The newest ``v=N`` state folder with N < batch_id (keyed state tables of streaming jobs)."""
    versions = [int(c[2:]) for c in list_children(spark, root) if c.startswith("v=")]
    older = [v for v in versions if v < batch_id]
    if not older:
        return None
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/v={max(older)}")


def latest_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    return latest_version_before(spark, root, schema, 1 << 62)


def document_columns(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments (stored in the Parquet schema metadata of written tables)."""
    cols = []
    for field in df.schema.fields:
        if field.name in comments:
            meta = dict(field.metadata or {})
            meta["comment"] = comments[field.name]
            cols.append(F.col(field.name).alias(field.name, metadata=meta))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
