"""The monthly usage stream over arrivals in several batches, late, repeated and restarted."""

import os

import pytest

from leakguard.sources import storage
from leakguard.streaming import usage


def test_changes_are_read_as_the_latest_row_of_each_key(spark, tmp_path):
    schema, expected = "k string, other string, n long", {}
    for batch in range(7):
        rows = [("a", None, batch), (f"b{batch % 3}", "x", batch), (None, "y", batch)]
        expected |= {r[:2]: r[2] for r in rows}
        for _ in range(2):  # a replayed batch
            storage.write_changes(spark.createDataFrame(rows, schema), str(tmp_path), batch, ["k", "other"], whole_every=3)
        got = storage.read_changes(spark, str(tmp_path), spark.createDataFrame([], schema).schema, ["k", "other"])
        assert {(r["k"], r["other"]): r["n"] for r in got.collect()} == expected
    assert {"whole=2", "whole=5", "changed=6"} <= set(storage.list_children(spark, str(tmp_path)))
