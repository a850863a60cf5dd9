"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def billing_months(frequency: Column | str) -> Column:
    """Months one billed line covers for a contract line's billing frequency."""
    f = col_or_name(frequency)
    return F.when(f == "Monthly", F.lit(1)).when(f == "Quarterly", F.lit(3)).when(f == "Annual", F.lit(12))


def as_of_date(as_of: str) -> Column:
    return F.to_date(F.lit(as_of))


def aging_bucket(days_past_due: Column | str) -> Column:
    """Receivable aging bucket from days past the due date."""
    d = col_or_name(days_past_due)
    return (
        F.when(d <= 0, "Current")
        .when(d <= 30, "1-30")
        .when(d <= 60, "31-60")
        .when(d <= 90, "61-90")
        .otherwise("90+")
    )


def money_text(amount: Column | str) -> Column:
    """Amount rounded half away from zero, written with two decimals and no separators."""
    return F.round(col_or_name(amount), 2).cast("decimal(38,2)").cast("string")


def null_text(c: Column | str, placeholder: str) -> Column:
    return F.coalesce(col_or_name(c).cast("string"), F.lit(placeholder))


def case_key(check_type: Column | str, reference_id: Column | str) -> Column:
    """Key of a worked case: lower-case hex MD5 of ``check_type|reference_id``."""
    return F.md5(F.concat(col_or_name(check_type), F.lit("|"), F.coalesce(col_or_name(reference_id), F.lit(""))))


def mask_name(name: Column | str) -> Column:
    """First two characters of a name followed by ``****`` (NULL stays NULL)."""
    n = col_or_name(name)
    return F.when(n.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.substring(n, 1, 2), F.lit("****")))


def parse_money(text: Column | str) -> Column:
    """Read ``$1,234.50``, ``1234.50 USD`` or ``USD 1,234.50`` as a double (NULL when unreadable)."""
    t = col_or_name(text)
    cleaned = F.regexp_replace(F.regexp_replace(t, r"(?i)USD", ""), r"[\$,\s]", "")
    return F.when(cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), cleaned.cast("double"))


def period_month(period_name: Column | str) -> Column:
    """First day of the month named by a ``Mon-yy`` period (years 20yy)."""
    p = col_or_name(period_name)
    return F.to_date(F.concat(F.lit("01-"), F.initcap(p)), "dd-MMM-yy")


def month_period(month: Column | str) -> Column:
    """``Mon-yy`` period name of a date."""
    return F.date_format(col_or_name(month), "MMM-yy")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` or NULL when the denominator is NULL or zero (never raises under ANSI)."""
    return F.when(den != 0, num / den)


def surrogate_key(*cols: Column | str, seed: int = 42) -> Column:
    """Deterministic non-negative 63-bit key from business-key columns and a seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *[col_or_name(c) for c in cols]), F.lit((1 << 63) - 1))
