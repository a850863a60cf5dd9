import random

import pandas as pd
import pytest

from leakguard.plans.cases import fold, queries
from leakguard.sources.tables import SCHEMAS
from tests.conftest import data_dir

QUERIES = {
    "case_status_counts": queries.case_status_counts,
    "open_exception_kpis": queries.open_exception_kpis,
    "worked_case_list": queries.worked_case_list,
    "case_outcome_rates": queries.case_outcome_rates,
    "case_reseed": queries.case_reseed,
}
ORDERED = {"case_status_counts", "worked_case_list"}


ALLOWED = {"New": {"Investigating", "WrittenOff"}, "Investigating": {"Recovering", "WrittenOff"},
           "Recovering": {"Recovered", "WrittenOff"}}


def brute_force_fold(rows):
    """Plain sequential fold used as the independent check of the aggregate-based fold."""
    out = {}
    for key in sorted({r["case_key"] for r in rows}):
        evs = sorted((r for r in rows if r["case_key"] == key), key=lambda r: (r["event_ts"], r["event_id"]))
        st = {"status": None, "assignee": None, "opened": None, "updated": None, "amount": None, "rej": 0}
        for e in evs:
            ok = False
            if e["event_type"] == "OPENED":
                ok = st["status"] is None
                if ok:
                    st["status"], st["opened"] = "New", e["event_ts"]
            elif e["event_type"] == "STATUS_CHANGED":
                to = e["to_status"]
                ok = to in ALLOWED.get(st["status"], set()) and (to != "WrittenOff" or bool(e["reason"]))
                if ok:
                    st["status"] = to
                    if to == "Recovered":
                        st["amount"] = e["recovered_amount"]
            elif e["event_type"] == "ASSIGNED":
                ok = e["assignee"] is not None
                if ok:
                    st["assignee"] = e["assignee"]
            elif e["event_type"] == "NOTE_ADDED":
                ok = True
            if ok:
                st["updated"] = e["event_ts"]
            else:
                st["rej"] += 1
        out[key] = (st["status"], st["assignee"], st["opened"], st["updated"], st["amount"], st["rej"])
    return out


def test_fold_matches_sequential_fold_in_any_arrival_order(spark):
    # Made-up case events exercising every rule: illegal moves, write-offs without reason,
    # late and repeated deliveries, ties on event_ts broken by event_id.
    rng = random.Random(7)
    types = ["OPENED", "STATUS_CHANGED", "STATUS_CHANGED", "STATUS_CHANGED", "ASSIGNED", "NOTE_ADDED", "BOGUS"]
    statuses = ["New", "Investigating", "Recovering", "Recovered", "WrittenOff", None]
    rows = []
    for i in range(600):
        case = f"case{rng.randrange(25):02d}"
        t = rng.choice(types)
        rows.append({
            "event_id": i, "case_key": case, "check_type": "fx_rate_deviation", "reference_id": case,
            "event_type": t, "to_status": rng.choice(statuses) if t == "STATUS_CHANGED" else ("New" if t == "OPENED" else None),
            "assignee": rng.choice(["ann", "bo", None]) if t == "ASSIGNED" else None,
            "reason": rng.choice(["dispute", "", None]) if t == "STATUS_CHANGED" else None,
            "recovered_amount": rng.choice([10.0, None]), "note_key": None, "note_body": None, "actor": "x",
            "event_ts": pd.Timestamp("2025-01-01") + pd.Timedelta(hours=rng.randrange(200)),
            "ingest_ts": pd.Timestamp("2025-02-01"),
        })
    expected = brute_force_fold(rows)
    for seed in range(2):
        shuffled = rows + rng.sample(rows, 40)  # repeated deliveries
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(pd.DataFrame(shuffled)[SCHEMAS["case_events"].fieldNames()], SCHEMAS["case_events"])
        got = {r["case_key"]: (r["status"], r["assignee"], r["opened_ts"], r["updated_ts"], r["recovered_amount"],
                               r["rejected_events"]) for r in fold.fold_case_events(df.repartition(7)).collect()}
        assert set(got) == set(expected)
        for key, exp in expected.items():
            g = got[key]
            assert g[0] == exp[0] and g[1] == exp[1] and g[4] == exp[4] and g[5] == exp[5], (key, g, exp)
            assert (g[2] is None) == (exp[2] is None) and (g[3] is None) == (exp[3] is None)
            if exp[3] is not None:
                assert pd.Timestamp(g[3]) == exp[3]


def test_steps_of_the_fold_do_not_repeat_each_other(spark):
    folded = fold.fold_case_events(spark.createDataFrame([], SCHEMAS["case_events"]).repartition(2))
    plan = folded._jdf.queryExecution().analyzed().toString()
    assert plan.count("LogicalRDD") <= 10


def test_open_exception_kpis_fold_the_cases_once(spark):
    plan = queries.open_exception_kpis(spark, data_dir("sf0.001"))._jdf.queryExecution().analyzed().toString()
    once = fold.case_lifecycle_fold(spark, data_dir("sf0.001"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("Relation [event_id#") == once.count("Relation [event_id#") > 0
