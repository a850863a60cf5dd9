"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<query>.sql`` file next to a job states the query's result in plain
SQL over the source tables.  A file may use other queries' results by name
when its first lines say ``-- depends: a, b``; ``reference_sql`` inlines
those as common table expressions.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
_DEPENDS = re.compile(r"^--\s*depends:\s*(.+)$", re.MULTILINE)


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def available() -> list[str]:
    return sorted(_files())


def _text(name: str) -> str:
    return _files()[name].read_text().strip().rstrip(";")


def _deps(name: str) -> list[str]:
    m = _DEPENDS.search(_text(name))
    return [d.strip() for d in m.group(1).split(",") if d.strip()] if m else []


def reference_sql(name: str) -> str:
    """Self-contained SQL text for ``name`` with every dependency inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    if len(order) == 1:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in order[:-1])
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n) AS result"
