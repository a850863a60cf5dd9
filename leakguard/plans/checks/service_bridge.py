"""Which service, contract and customer every billed line belongs to, also where its contract reference is missing."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.session import shuffle_partitions
from leakguard.sources import storage
from leakguard.sources.tables import read_table

METHODS = ["CONTRACT_LINE", "CIRCUIT", "PRODUCT"]


def one_row_per_line(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    Copies are rare, so the lines are shuffled first: a task then sorts its
    share of them instead of all lines of its files.
    """
    return lines.repartition(shuffle_partitions(lines.sparkSession), "line_id").dropDuplicates(["line_id"])


def only_service(services: DataFrame, *key: str) -> DataFrame:
    """The service of each value of ``key`` that has exactly one."""
    one = services.dropna(subset=list(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("service_id").alias("found"))
    return one.where("n = 1").drop("n")


def with_service(lines: DataFrame, services: DataFrame, key: str) -> DataFrame:
    """``lines`` with the service whose id they have in ``key``, if there is one."""
    found = services.select("service_id", "contract_id", F.col("circuit_id").alias("service_circuit"), F.col("customer_id").alias("service_customer"))
    return lines.join(found, F.col(key) == F.col("service_id"), "left")


def linked_lines(named: DataFrame, services: DataFrame) -> DataFrame:
    """Lines with their service and ``match_method``, by the first method that finds exactly one service.

    ``named`` are the lines with the service that they name.  Nearly all name
    one.  Only the others go on to the next look-ups, so the large table is
    shuffled for the first one only.
    """
    direct = named.where(F.col("service_id").isNotNull()).withColumn("match_method", F.lit(METHODS[0]))
    rest = named.where(F.col("service_id").isNull()).drop("service_id", "contract_id", "service_circuit", "service_customer")
    rest = rest.join(only_service(services, "circuit_id").withColumnRenamed("found", "by_circuit"), "circuit_id", "left")
    rest = rest.join(only_service(services, "customer_id", "product_code").withColumnRenamed("found", "by_product"), ["customer_id", "product_code"], "left")
    method = F.when(F.col("by_circuit").isNotNull(), METHODS[1]).when(F.col("by_product").isNotNull(), METHODS[2]).otherwise("UNRESOLVED")
    rest = rest.withColumn("link", F.coalesce("by_circuit", "by_product")).withColumn("match_method", method)
    return direct.unionByName(with_service(rest.drop("by_circuit", "by_product"), services, "link").drop("link"))


def write_bridge(spark: SparkSession, source_dir: str, path: str) -> None:
    """Write the bridge with the billed amount of each line.

    Billed lines are written first.  The services without one are then found
    from the ids in the written rows, so no line is linked again for them.
    """
    contracts = read_table(spark, source_dir, "contracts").select("contract_id", "customer_id")
    services = read_table(spark, source_dir, "contract_lines").join(contracts, "contract_id", "left").select(
        F.col("line_id").alias("service_id"), "contract_id", "circuit_id", "product_code", "customer_id")
    lines = (
        read_table(spark, source_dir, "invoice_lines").where(F.col("line_type") == "LINE")
        .select("line_id", "trx_id", "contract_line_id", "circuit_id", "product_code", "customer_id", "extended_amount")
    )
    named = with_service(one_row_per_line(lines), services, "contract_line_id").persist(StorageLevel.DISK_ONLY)
    ours, theirs = F.col("service_customer"), F.col("customer_id")
    linked_lines(named, services).select(
        F.col("line_id").alias("invoice_line_id"), "trx_id", F.col("service_id").alias("contract_line_id"), "contract_id",
        F.coalesce("service_circuit", "circuit_id").alias("circuit_id"), F.coalesce(ours, theirs).alias("customer_id"), "match_method",
        F.coalesce(ours != theirs, F.lit(False)).alias("customer_conflict"), "extended_amount",
    ).write.parquet(path)
    named.unpersist()
    billed = spark.read.parquet(path)
    idle = services.join(billed.select(F.col("contract_line_id").alias("service_id")).distinct(), "service_id", "left_anti").select(
        F.col("service_id").alias("contract_line_id"), "contract_id", "circuit_id", "customer_id",
        F.lit("NOT_BILLED").alias("match_method"), F.lit(False).alias("customer_conflict"))
    billed.limit(0).unionByName(idle, allowMissingColumns=True).write.mode("append").parquet(path)


def service_instance_bridge(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Every billed line with its service, and every service that was never billed.

    The bridge and a report of rows and billed amount per match method are
    written in full each run; readers get both at once.
    """
    root = location or storage.work_location(spark, "service_bridge", hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12])
    with storage.replaced_together(spark, root) as folder:
        write_bridge(spark, source_dir, f"{folder}/bridge")
        bridge = spark.read.parquet(f"{folder}/bridge")
        report = bridge.groupBy("match_method").agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("extended_amount"), F.lit(0.0)).alias("billed_amount"))
        report.write.parquet(f"{folder}/report")
    return bridge.drop("extended_amount")
