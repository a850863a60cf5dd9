"""Views that draw on many checks: product regions, the service bridge, the full register, collections and the briefing."""

import os

import pytest

from leakguard.plans import briefing
from tests.tables import write_tables


def test_briefing_of_an_empty_company(spark, tmp_path):
    rows = briefing.daily_briefing(spark, write_tables(spark, str(tmp_path / "in")), location=str(tmp_path / "out")).collect()
    assert sorted((r["section"], r["category"], r["items"], r["recoverable"], r["share_of_items"]) for r in rows) == [
        ("collections", "ALL", 0, 0.0, None), ("compliance", "ALL", 0, None, None), ("order_to_bill", "ALL", 0, None, None),
        ("recovery", "ALL", 0, 0.0, None), ("triage", "ALL", 0, 0.0, None)]
