"""Partner, usage, commission and dispute checks over planted cases; all rows are made up for these tests."""

import pytest
from leakguard.plans.claims import commissions
from leakguard.plans.usage import mediation
from tests.tables import write_tables


def settlement_lines():
    def line(n, partner, side, amount, kind="mvno", **more):
        return {"settlement_line_id": n, "partner_id": partner, "period_start": "2025-03-01", "settlement_type": kind, "reported_by": side, "amount": amount, **more}

    return [
        line(1, 1, "OPERATOR", 100_000), line(2, 1, "OPERATOR", 50_000), line(2, 1, "OPERATOR", 50_000),
        line(3, 1, "PARTNER", 90_000, " MVNO ", discrepancy_reason="late feed", discrepancy_status="OPEN", escalated=True, resolve_by="2025-05-01"),
        line(4, 2, "OPERATOR", 30_000), line(5, 3, "PARTNER", 70_000, "wholesale"),
        line(6, 4, "OPERATOR", 1_000), line(7, 4, "PARTNER", 995),
    ]


def test_usage_is_missing_or_charged_twice_once_per_event(spark, tmp_path):
    def record(n, circuit, status="PROCESSED", rated=None):
        return {"usage_id": n, "circuit_id": circuit, "usage_type": "DATA_GB", "quantity": 10, "unit_rate": 0.5, "mediation_status": status,
                "rated_amount": rated, "start_ts": "2025-03-04 10:00:00", "received_ts": "2025-03-04 11:00:00"}

    usage = [
        record(1, "plain", rated=5), record(1, "plain", rated=5),
        record(2, "twice", rated=5), record(3, "twice", rated=5), record(4, "twice", "DUPLICATE_DETECTED"),
        record(5, "resent", "FAILED"), record(6, "resent", rated=5),
        record(7, "lost", "FAILED"), record(8, "lost", "SUPPRESSED"), record(9, None, "SUPPRESSED"), record(10, "unrated"),
    ]
    rows = mediation.mediation_duplicates(spark, write_tables(spark, str(tmp_path), usage_records=usage)).collect()
    assert {r["usage_id"]: (r["issue"], r["unbilled_amount"], r["overbilled_amount"]) for r in rows} == {
        3: ("RATED_TWICE", 0.0, 5.0), 5: ("FAILED_MEDIATION", 0.0, 0.0), 7: ("FAILED_MEDIATION", 5.0, 0.0),
        8: ("SUPPRESSED", 0.0, 0.0), 9: ("SUPPRESSED", 5.0, 0.0), 10: ("NOT_RATED", 5.0, 0.0),
    }
    assert len(rows) == 6


def test_commission_rules(spark, tmp_path):
    def entry(n, amount, agent=1, **more):
        base = {"commission_status": "PAID", "order_status": "Completed", "override_flag": False, "commission_type": "NEW_SALE", "deal_amount": 1000 + n}
        return {"commission_id": n, "order_id": n, "sales_agent_id": agent, "commission_amount": amount, "earned_date": "2025-01-01", **base, **more}

    rows = [
        entry(1, 100), entry(2, 100, clawback_flag=True, clawed_back_amount=30), entry(3, 100, order_status="Cancelled"),
        entry(4, 5000, 2, rule_maximum=400, spec_maximum=4500), entry(5, 100, override_flag=True, override_approver=" "),
        entry(6, 300), entry(7, 300, None, order_id=6, deal_amount=1006), entry(8, 300, order_id=6, deal_amount=1006, commission_status="REVERSED"),
    ]
    src = write_tables(spark, str(tmp_path), commissions=rows)
    got = {(r["commission_id"], r["sub_check_type"]): r["amount_at_risk"] for r in commissions.commission_leakage(spark, src).collect()}
    assert got == {
        (2, "clawback_failure"): 70.0, (3, "cancelled_order_commission"): 100.0, (4, "commission_cap_violation"): 4600.0,
        (4, "spec_max_exceeded"): 500.0, (5, "unauthorized_override"): 100.0, (7, "duplicate_commission"): 300.0,
    }
    agents = [tuple(r)[:4] for r in commissions.commission_agents(spark, src).collect()]
    assert agents == [(1, 2, 2, 5100.0), (2, 1, 3, 270.0)]
