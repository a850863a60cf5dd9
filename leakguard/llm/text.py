"""Column expressions on text shared by the corpus operators.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; letter case is folded for A-Z only, so texts in
any script are compared as they are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(text: Column | str) -> Column:
    """The text, empty where there is none."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else (``lower`` is right, and faster, where the text is all ASCII)."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def words(text: Column) -> Column:
    """Array of the text's words in order."""
    return F.array_remove(F.split(text, GAP), F.lit(""))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row.

    Inside a lambda an outer expression is evaluated again for every element;
    binding it as the one element of an array keeps long texts linear.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
