"""Labelled-field extraction from document text layers.

A document line reads ``Label: value``.  Labels compare case-insensitively
after trimming; the value is the text after the first colon, trimmed; the
first line carrying a label wins.  All extraction is regular-expression
work inside the JVM, one pass over each document, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leakguard.functions.columns import col_or_name


def utf8_text(content: Column | str) -> Column:
    """Document bytes as text, NULL when the bytes are not valid UTF-8."""
    c = col_or_name(content)
    return F.when(F.is_valid_utf8(c.cast("string")), c.cast("string"))


def strip_ws(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def label_pattern(label: str) -> str:
    return r"(?im)^[ \t]*\Q" + label + r"\E[ \t]*:([^\r\n]*)"


def has_label(text: Column, label: str) -> Column:
    return F.coalesce(text.rlike(label_pattern(label)), F.lit(False))


def label_value(text: Column, label: str) -> Column:
    """Trimmed value of the first line labelled ``label`` (NULL when absent)."""
    return F.when(has_label(text, label), strip_ws(F.regexp_extract(text, label_pattern(label), 1)))


def leading_int(value: Column) -> Column:
    digits = F.regexp_extract(value, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.cast("int"))


def yes_no(value: Column) -> Column:
    v = F.lower(value)
    return F.when(v == "yes", F.lit(True)).when(v == "no", F.lit(False))


def iso_date(value: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL for any other text or an impossible date."""
    return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd"))
