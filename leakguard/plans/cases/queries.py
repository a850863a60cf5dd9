"""Queries over the folded case state and the case-event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.functions.columns import case_key
from leakguard.plans.cases.fold import CASE_STATUSES, CLOSED_STATUSES, case_lifecycle_fold, distinct_events
from leakguard.plans.register.register import register_rows
from leakguard.sources.tables import read_table


def note_outcomes(notes: DataFrame) -> DataFrame:
    """Per (case, note key): the first note and how many later copies are retries or conflicts.

    ``notes`` are NOTE_ADDED events, each once.

    Two partially-aggregated group-bys: first by (case, key, body) so that
    identical retries collapse early, then by (case, key).
    """
    by_body = notes.groupBy("case_key", "note_key", "note_body").agg(
        F.min(F.struct("event_ts", "event_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    per_key = by_body.groupBy("case_key", "note_key").agg(
        F.min(F.struct(F.col("first.event_ts").alias("event_ts"), F.col("first.event_id").alias("event_id"),
                       F.col("note_body").alias("note_body"), F.col("copies").alias("copies"))).alias("w"),
        F.sum("copies").alias("total"),
    )
    return per_key.select(
        "case_key",
        "note_key",
        F.col("w.note_body").alias("note_body"),
        F.col("w.event_id").alias("event_id"),
        F.col("w.event_ts").alias("event_ts"),
        (F.col("w.copies") - 1).cast("bigint").alias("retries"),
        (F.col("total") - F.col("w.copies")).cast("bigint").alias("conflicts"),
    )


def rejected_notes(notes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """NOTE_ADDED events, each given once, whose key was already used with a different body.

    ``outcomes`` are the ``note_outcomes`` of the same notes.
    """
    winners = outcomes.select("case_key", "note_key", F.col("note_body").alias("kept_body"))
    return (
        notes.join(winners, notes.case_key.eqNullSafe(winners.case_key) & notes.note_key.eqNullSafe(winners.note_key))
        .where(~notes.note_body.eqNullSafe(F.col("kept_body")))
        .select(notes["*"], F.lit("note key reused with a different body").alias("reject_reason"))
    )


def case_note_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Idempotent analyst notes: the first note per key, with retry and conflict counts."""
    notes = read_table(spark, source_dir, "case_events").where(F.col("event_type") == "NOTE_ADDED")
    return note_outcomes(distinct_events(notes))


def case_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases per status, every status listed (zero when none)."""
    fold = case_lifecycle_fold(spark, source_dir).where(F.col("case_key").rlike("^[0-9a-f]{32}$"))
    counts = fold.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("cases"))
    statuses = spark.createDataFrame([(s, i) for i, s in enumerate(CASE_STATUSES)], "status string, ord int")
    return (
        F.broadcast(statuses)
        .join(counts, "status", "left")
        .orderBy("ord")
        .select("status", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"))
    )


def open_exception_kpis(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Exceptions and dollars still open beside register totals and recovered cases (one row)."""
    register = register_rows(spark, source_dir, as_of)
    fold = case_lifecycle_fold(spark, source_dir)
    pair = ["check_type", "reference_id"]
    exceptions = register.groupBy(*pair).agg(F.count(F.lit(1)).alias("exceptions"), F.sum("amount_at_risk").alias("at_risk"))
    recovered = F.col("status") == "Recovered"
    closed = fold.where(F.col("status").isin(*CLOSED_STATUSES)).groupBy(*pair).agg(
        F.count_if(recovered).alias("recovered"), F.sum(F.when(recovered, F.col("recovered_amount"))).alias("amount"))
    # All figures come from one join, so the cases are folded once.  Closed cases without an exception count as recovered, too.
    is_open = F.col("recovered").isNull()
    return exceptions.join(closed, pair, "full").agg(
        F.coalesce(F.sum("exceptions"), F.lit(0)).cast("bigint").alias("total_exceptions"),
        F.coalesce(F.sum("at_risk"), F.lit(0.0)).alias("total_at_risk"),
        F.coalesce(F.sum(F.when(is_open, F.col("exceptions"))), F.lit(0)).cast("bigint").alias("open_exceptions"),
        F.coalesce(F.sum(F.when(is_open, F.col("at_risk"))), F.lit(0.0)).alias("open_at_risk"),
        F.coalesce(F.sum("recovered"), F.lit(0)).cast("bigint").alias("recovered_cases"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("recovered_amount"),
    )


def worked_case_list(spark: SparkSession, source_dir: str, assignee: str | None = None, row_limit: int = 200) -> DataFrame:
    """The most recently worked cases, all or one analyst's (a bounded top-k)."""
    fold = case_lifecycle_fold(spark, source_dir)
    if assignee is not None:
        fold = fold.where(F.col("assignee") == F.lit(assignee))
    order = [F.col("updated_ts").desc_nulls_last(), F.col("case_key").asc()]
    top = fold.orderBy(*order).limit(int(row_limit))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("list_position"),
        "case_key", "check_type", "reference_id", "status", "assignee", "opened_ts", "updated_ts",
    )


def outcome_rates(fold: DataFrame) -> DataFrame:
    hours = (F.unix_micros(F.col("updated_ts").cast("timestamp")) - F.unix_micros(F.col("opened_ts").cast("timestamp"))) / 3.6e9
    return fold.groupBy("check_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("cases"),
        F.count_if(F.col("status") == "Recovered").cast("bigint").alias("recovered"),
        F.count_if(F.col("status") == "WrittenOff").cast("bigint").alias("written_off"),
        F.coalesce(F.sum("recovered_amount"), F.lit(0.0)).alias("recovered_amount"),
        F.avg(F.when(F.col("closed"), hours)).alias("mean_hours_to_close"),
    ).select(
        "check_type",
        "cases",
        "recovered",
        "written_off",
        (F.col("recovered") / F.greatest("cases", F.lit(1))).alias("recovery_rate"),
        (F.col("written_off") / F.greatest("cases", F.lit(1))).alias("writeoff_rate"),
        "recovered_amount",
        "mean_hours_to_close",
    )


def case_outcome_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recovery and write-off rates, recovered dollars and hours to close per check type."""
    return outcome_rates(case_lifecycle_fold(spark, source_dir))


def case_reseed(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One New case per distinct register exception, keyed like the case stream."""
    reg = register_rows(spark, source_dir, as_of).select(
        "check_type", F.coalesce("reference_id", F.lit("")).alias("reference_id")
    )
    return reg.groupBy("check_type", "reference_id").agg(F.count(F.lit(1)).cast("bigint").alias("exceptions")).select(
        case_key("check_type", "reference_id").alias("case_key"),
        "check_type",
        "reference_id",
        F.lit("New").alias("status"),
        "exceptions",
    )
