"""Fold the case-event stream into the current state of every case.

Allowed status moves form a chain with one exit:
``New -> Investigating -> Recovering -> Recovered``, and ``WrittenOff`` (with
a non-empty reason) from any of the first three.  Because no move ever
returns to an earlier state, the accepted move into each state is simply
the *first* move into it after the accepted move into its predecessor.
The fold is therefore a short chain of per-case minimum aggregates instead
of a sequential scan over each case's events:

1. opened      = first OPENED event;
2. investigating = first move to Investigating after opened;
   written_off   = first valid move to WrittenOff after opened;
3. recovering  = first move to Recovering after investigating;
4. recovered   = first move to Recovered after recovering;

and a write-off cuts the chain where it happens.  Every step is a
partially-aggregated group-by, and the joins of moves to per-case
thresholds are salted, so a case with a huge event history is spread over
many tasks.  The result depends only on the set of events, never on their
arrival order or on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators.skew import salted_join
from leakguard.sources.tables import read_table

CASE_STATUSES = ["New", "Investigating", "Recovering", "Recovered", "WrittenOff"]
CLOSED_STATUSES = ["Recovered", "WrittenOff"]

FOLD_COLUMNS = [
    "case_key", "check_type", "reference_id", "status", "assignee", "opened_ts", "updated_ts",
    "recovered_amount", "rejected_events", "closed",
]


def distinct_events(events: DataFrame) -> DataFrame:
    """Repeated deliveries of an event are identical copies: keep one per event_id."""
    return events.dropDuplicates(["event_id"])


def _key() -> F.Column:
    return F.struct(F.col("event_ts").alias("ts"), F.col("event_id").alias("id"))


def _first_after(moves: DataFrame, per_case: DataFrame, threshold: str, targets: dict[str, F.Column]) -> DataFrame:
    """Per case and output name: first move matching its condition strictly after ``threshold``.

    One salted join of the moves to the per-case threshold serves every
    target that shares the threshold.
    """
    j = salted_join(moves, per_case.select("case_key", threshold).where(F.col(threshold).isNotNull()),
                    "case_key", F.col("event_id"))
    payload = F.struct(F.col("k.ts").alias("ts"), F.col("k.id").alias("id"), F.col("recovered_amount").alias("amount"),
                       F.col("reason").alias("reason"))
    after = j.withColumn("k", _key()).where(F.col("k") > F.col(threshold))
    return after.groupBy("case_key").agg(*[F.min(F.when(cond, payload)).alias(out) for out, cond in targets.items()])


def _fold_state(ev: DataFrame, materialize: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Per-case thresholds and acceptance flags of the status chain; ``ev`` has every event once.

    ``materialize`` may keep a per-case table that several steps read.
    """
    et = F.col("event_type")
    assigned = (et == "ASSIGNED") & F.col("assignee").isNotNull()
    base = materialize(ev.groupBy("case_key").agg(
        F.min(F.struct("event_ts", "event_id", "check_type", "reference_id")).alias("first"),
        F.min(F.when(et == "OPENED", _key())).alias("t_new"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(assigned).alias("n_assigned"),
        F.max(F.when(assigned, F.struct(F.col("event_ts").alias("ts"), F.col("event_id").alias("id"),
                                        F.col("assignee").alias("assignee")))).alias("last_assigned"),
        F.count_if(et == "NOTE_ADDED").alias("n_notes"),
        F.max(F.when(et == "NOTE_ADDED", _key())).alias("last_note"),
    ))
    moves = ev.where((et == "STATUS_CHANGED") & F.col("to_status").isin("Investigating", "WrittenOff", "Recovering", "Recovered")).select("case_key", "event_id", "event_ts", "to_status", "reason",
                                                     "recovered_amount")
    to = F.col("to_status")
    # A step needs only the moves found by the step before it, so the per-case tables are joined once, at the end.
    first_moves = materialize(_first_after(moves, base, "t_new", {
        "t_inv": to == "Investigating",
        "t_wo": (to == "WrittenOff") & F.col("reason").isNotNull() & (F.col("reason") != ""),
    }))
    rec = materialize(_first_after(moves.where(to == "Recovering"), first_moves.select("case_key", _k("t_inv").alias("t_inv")), "t_inv", {"t_rec": F.lit(True)}))
    done = _first_after(moves.where(to == "Recovered"), rec.select("case_key", _k("t_rec").alias("t_rec")), "t_rec", {"t_done": F.lit(True)})
    s4 = base.join(first_moves, "case_key", "left").join(rec, "case_key", "left").join(done, "case_key", "left")

    k = _k

    def before_wo(c: str) -> F.Column:
        return F.col(c).isNotNull() & (~F.col("wo_ok") | (k(c) < k("t_wo")))

    wo_ok = F.col("t_wo").isNotNull() & (F.col("t_done").isNull() | (k("t_wo") < k("t_done")))
    s4 = s4.withColumn("wo_ok", wo_ok)
    s4 = (
        s4.withColumn("inv_ok", before_wo("t_inv"))
        .withColumn("rec_ok", before_wo("t_rec"))
        .withColumn("done_ok", F.col("t_done").isNotNull() & ~F.col("wo_ok"))
    )
    return s4


def _k(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col(f"{c}.ts").alias("ts"), F.col(f"{c}.id").alias("id")))


def fold_case_events(events: DataFrame) -> DataFrame:
    """Current state of every case from its (possibly repeated, out-of-order) events."""
    return fold_from_state(_fold_state(distinct_events(events)))


def closed_cases(events: DataFrame) -> DataFrame:
    """Closed cases with the reason given for a write-off."""
    reason = F.when(F.col("wo_ok"), F.col("t_wo.reason")).alias("write_off_reason")
    return fold_from_state(_fold_state(distinct_events(events)), reason).where("closed")


def fold_from_state(s4: DataFrame, *more: F.Column) -> DataFrame:
    k = _k
    status = (
        F.when(F.col("wo_ok"), "WrittenOff")
        .when(F.col("done_ok"), "Recovered")
        .when(F.col("rec_ok"), "Recovering")
        .when(F.col("inv_ok"), "Investigating")
        .when(F.col("t_new").isNotNull(), "New")
    )
    accepted_keys = [
        F.col("t_new"),
        F.when(F.col("inv_ok"), k("t_inv")),
        F.when(F.col("rec_ok"), k("t_rec")),
        F.when(F.col("done_ok"), k("t_done")),
        F.when(F.col("wo_ok"), k("t_wo")),
        F.when(F.col("last_assigned").isNotNull(),
               F.struct(F.col("last_assigned.ts").alias("ts"), F.col("last_assigned.id").alias("id"))),
        F.col("last_note"),
    ]
    accepted = (
        F.col("t_new").isNotNull().cast("long")
        + F.col("inv_ok").cast("long")
        + F.col("rec_ok").cast("long")
        + F.col("done_ok").cast("long")
        + F.col("wo_ok").cast("long")
        + F.col("n_assigned")
        + F.col("n_notes")
    )
    return s4.select(
        "case_key",
        F.col("first.check_type").alias("check_type"),
        F.col("first.reference_id").alias("reference_id"),
        status.alias("status"),
        F.col("last_assigned.assignee").alias("assignee"),
        F.col("t_new.ts").alias("opened_ts"),
        F.greatest(*accepted_keys).getField("ts").alias("updated_ts"),
        F.when(F.col("done_ok"), F.col("t_done.amount")).alias("recovered_amount"),
        (F.col("n_events") - accepted).cast("bigint").alias("rejected_events"),
        status.isin(*CLOSED_STATUSES).alias("closed"),
        *more,
    ).withColumn("closed", F.coalesce("closed", F.lit(False)))


def case_lifecycle_fold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every case from the case-event table (batch form of the streaming fold)."""
    return fold_case_events(read_table(spark, source_dir, "case_events"))


def case_event_outcomes(ev: DataFrame, state: DataFrame) -> DataFrame:
    """Every event with whether the fold accepted it and, if not, why; ``ev`` has every event once."""
    state = state.select(
        "case_key", "t_new", "wo_ok", "inv_ok", "rec_ok", "done_ok",
        _k("t_inv").alias("k_inv"), _k("t_rec").alias("k_rec"), _k("t_done").alias("k_done"), _k("t_wo").alias("k_wo"),
    )
    j = ev.withColumn("k", _key()).join(state, "case_key", "left")
    et = F.col("event_type")
    move_ok = (
        (F.col("inv_ok") & (F.col("k") == F.col("k_inv")))
        | (F.col("rec_ok") & (F.col("k") == F.col("k_rec")))
        | (F.col("done_ok") & (F.col("k") == F.col("k_done")))
        | (F.col("wo_ok") & (F.col("k") == F.col("k_wo")))
    )
    accepted = (
        F.when(et == "OPENED", F.col("k") == F.col("t_new"))
        .when(et == "STATUS_CHANGED", F.coalesce(move_ok, F.lit(False)))
        .when(et == "ASSIGNED", F.col("assignee").isNotNull())
        .when(et == "NOTE_ADDED", F.lit(True))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(et == "OPENED", "case already opened")
        .when((et == "STATUS_CHANGED") & (F.col("to_status") == "WrittenOff")
              & (F.col("reason").isNull() | (F.col("reason") == "")), "write-off without reason")
        .when(et == "STATUS_CHANGED", "move not allowed from the current status")
        .when(et == "ASSIGNED", "assignment without assignee")
        .otherwise("unknown event type")
    )
    return j.select(
        *ev.columns, F.coalesce(accepted, F.lit(False)).alias("accepted")
    ).withColumn("reject_reason", F.when(~F.col("accepted"), reason))


def fold_and_outcomes(events: DataFrame, materialize: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Case state and per-event outcomes from one evaluation of the fold chain; ``events`` has every event once."""
    state = materialize(_fold_state(events, materialize))
    return fold_from_state(state), case_event_outcomes(events, state)
