"""Compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

from leakguard.plans.reference_sql import reference_sql
from leakguard.sources.tables import SCHEMAS

_DUCK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
    "VARCHAR[]": "array<string>",
}


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_reference(source_dir: str, name: str) -> tuple[pd.DataFrame, list[tuple[str, str]]]:
    con = duck_connection(source_dir)
    rel = con.sql(reference_sql(name))
    types = [(c, _DUCK_TYPES.get(str(t), str(t))) for c, t in zip(rel.columns, rel.types)]
    return rel.df(), types


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    # Read column by column as Python objects so nullable BIGINTs keep full precision.
    cols = [pdf[c].astype(object).tolist() for c in pdf.columns]
    return [tuple(_norm(v) for v in rec) for rec in zip(*cols)] if cols else []


def _sort_key(row: tuple):
    return tuple(
        (0, "") if v is None else (1, round(v, 2) if isinstance(v, float) else str(v)) for v in row
    )


def _close(a, b, rel=1e-6, abs_tol=0.0100001) -> bool:
    # Money is rounded to cents on both sides; a half-cent tie may round either way.
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:10] == str(b)[:10]
    return a == b or str(a) == str(b)


def assert_matches_reference(df, source_dir: str, name: str, ordered: bool = False) -> int:
    """Assert that Spark DataFrame ``df`` equals the reference SQL result; returns row count."""
    expected, types = run_reference(source_dir, name)
    got_types = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert [c for c, _ in got_types] == [c for c, _ in types], (got_types, types)
    for (c, g), (_, e) in zip(got_types, types):
        assert g == e or (g == "timestamp" and e == "timestamp_ntz"), f"{name}.{c}: spark {g} vs reference {e}"
    got_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp_rows = _rows(expected)
    assert len(got_rows) == len(exp_rows), f"{name}: {len(got_rows)} rows vs reference {len(exp_rows)}"
    if not ordered:
        got_rows = sorted(got_rows, key=_sort_key)
        exp_rows = sorted(exp_rows, key=_sort_key)
    for g, e in zip(got_rows, exp_rows):
        assert len(g) == len(e)
        for col, a, b in zip([c for c, _ in types], g, e):
            assert _close(a, b), f"{name}.{col}: spark {a!r} vs reference {b!r}\nrow spark {g}\nrow ref   {e}"
    return len(got_rows)
