"""Cases that end without an analyst, and whether recovered ones have really stopped leaking."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.functions.columns import case_key
from leakguard.operators.materialize import cut_lineage
from leakguard.operators.ranking import global_row_number
from leakguard.plans.cases.fold import case_lifecycle_fold, fold_case_events
from leakguard.plans.register.register import register_rows
from leakguard.plans.triage.priority import triage_rows
from leakguard.sources import storage
from leakguard.sources.tables import SCHEMAS, read_table

LOWEST_PRIORITY = "P4"
ACTOR, REASON = "auto-resolution", "priority too low to work"


def unimportant_cases(exceptions: DataFrame, cases: DataFrame) -> DataFrame:
    """Cases that nobody has begun to work and whose exceptions all have the lowest priority.

    ``exceptions`` has triage priorities, ``cases`` is the state of the cases.
    """
    grouped = exceptions.groupBy("check_type", F.coalesce("reference_id", F.lit("")).alias("reference_id")).agg(
        F.count(F.lit(1)).alias("exceptions"),
        F.sum("amount_at_risk").alias("amount_at_risk"),
        F.bool_and(F.col("triage_priority") == LOWEST_PRIORITY).alias("is_low"),
    )
    known = cases.select("case_key", F.col("status").alias("status"), "updated_ts", F.lit(True).alias("was_open"))
    low = grouped.where("is_low").withColumn("case_key", case_key("check_type", "reference_id"))
    return low.join(known, "case_key", "left").where(F.col("was_open").isNull() | (F.col("status") == "New")).select(
        "case_key", "check_type", "reference_id", "exceptions", "amount_at_risk", F.coalesce("was_open", F.lit(False)).alias("was_open"), "updated_ts"
    )


def closing_events(cases: DataFrame, last_event_id: int, as_of: str) -> DataFrame:
    """An opening event for each case that has none yet, and a write-off after whatever happened before."""
    numbered = global_row_number(cases, [F.col("case_key").asc()], name="n")
    day = F.lit(as_of).cast("timestamp_ntz")
    closing = F.greatest(day, F.coalesce("updated_ts", day)) + F.expr("INTERVAL 1 SECOND")
    steps = F.filter(
        F.array(
            F.struct(F.lit(1).alias("step"), F.lit("OPENED").alias("event_type"), F.lit("New").alias("to_status"), F.lit(None).cast("string").alias("reason"), day.alias("event_ts")),
            F.struct(F.lit(0).alias("step"), F.lit("STATUS_CHANGED").alias("event_type"), F.lit("WrittenOff").alias("to_status"), F.lit(REASON).alias("reason"), closing.alias("event_ts")),
        ),
        lambda e: (e["step"] == 0) | ~F.col("was_open"),
    )
    events = numbered.withColumn("e", F.explode(steps)).select(
        (F.lit(last_event_id) + 2 * F.col("n") - F.col("e.step")).alias("event_id"), "case_key", "check_type", "reference_id",
        "e.event_type", "e.to_status", "e.reason", F.lit(ACTOR).alias("actor"), "e.event_ts", F.col("e.event_ts").alias("ingest_ts"),
    )
    missing = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["case_events"].fields if f.name not in events.columns}
    return events.withColumns(missing).select(*SCHEMAS["case_events"].fieldNames())


def low_priority_auto_resolution(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """Close the cases of exceptions too unimportant to work, and return them.

    The events that do so are appended to a case log under ``location``; the
    source events stay as they are.  A further run reads both, finds the cases
    closed and adds nothing.
    """
    root = location or storage.work_location(spark, "auto_resolution", hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12])
    schema = SCHEMAS["case_events"]
    runs = len(storage.list_children(spark, f"{root}/case_log"))
    events = read_table(spark, source_dir, "case_events").unionByName(storage.read_batches(spark, f"{root}/case_log", schema).drop("batch_id"))
    resolved = cut_lineage(unimportant_cases(triage_rows(spark, source_dir, as_of), fold_case_events(events)))
    if not resolved.isEmpty():
        last_event_id = events.agg(F.max("event_id")).first()[0] or 0
        storage.write_batch(closing_events(resolved, last_event_id, as_of), f"{root}/case_log", runs)
    return resolved.drop("updated_ts")


def recovery_verification(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cases closed as recovered, with the exceptions that the checks still find for them."""
    reference = F.coalesce("reference_id", F.lit(""))
    found = register_rows(spark, source_dir, as_of).groupBy("check_type", reference.alias("reference_id")).agg(
        F.count(F.lit(1)).alias("exceptions"), F.coalesce(F.sum("amount_at_risk"), F.lit(0.0)).alias("amount_still_at_risk"))
    recovered = case_lifecycle_fold(spark, source_dir).where(F.col("status") == "Recovered").withColumn("reference", reference)
    same = (recovered["check_type"] == found["check_type"]) & (recovered["reference"] == found["reference_id"])
    verdict = F.when(F.col("exceptions") > 0, "STILL_LEAKING").when(F.col("recovered_amount").isNull(), "NO_AMOUNT").otherwise("CONFIRMED")
    return recovered.join(found, same, "left").select(
        "case_key", recovered["check_type"], recovered["reference_id"], F.col("updated_ts").alias("recovered_ts"), "recovered_amount",
        F.coalesce("exceptions", F.lit(0)).cast("bigint").alias("exceptions"),
        F.coalesce("amount_still_at_risk", F.lit(0.0)).alias("amount_still_at_risk"), verdict.alias("verdict"),
    )
