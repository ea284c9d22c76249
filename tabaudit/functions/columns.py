"""Column expressions shared by the census operators.

All are built-in Spark expressions, so they run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token the census files use for an unknown answer.
MISSING_TOKEN = "?"
# The substring that marks the positive income class, as in '>50K' or '>50K.'.
POSITIVE_INCOME = ">50K"


def income_class(income: Column) -> Column:
    """1 when the income text contains '>50K' (case-sensitive), else 0; null gives 0."""
    return F.when(income.contains(POSITIVE_INCOME), F.lit(1)).otherwise(F.lit(0)).cast("int")


def unknown_to_null(c: Column) -> Column:
    """Exactly '?' becomes null; everything else, ' ?' included, is kept."""
    return F.when(c == F.lit(MISSING_TOKEN), F.lit(None)).otherwise(c)


def is_missing(c: Column) -> Column:
    """Null or exactly '?'."""
    return c.isNull() | (c == F.lit(MISSING_TOKEN))


def right_closed_bins(value: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the bin with edge[i] < value <= edge[i+1]; null outside every bin."""
    expr = None
    for lo, hi, name in zip(edges[:-1], edges[1:], labels):
        cond = (value > F.lit(float(lo))) & (value <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def flag(cond: Column) -> Column:
    """A 0/1 integer from a condition; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def zero_if_undefined(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 (the convention of the quality metrics)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def unix_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def round_half_up_4(x: Column) -> Column:
    """Round to four decimals with halves rounded up: floor(x * 10000 + 0.5) / 10000."""
    return F.floor(x * F.lit(10000.0) + F.lit(0.5)) / F.lit(10000.0)


def fixed_4(x: Column) -> Column:
    """Text of a number rounded half up to four decimals, e.g. -0.0312 or 0.0000.

    Built from the integer count of ten-thousandths, so no floating-point
    formatting can round a second time.
    """
    units = F.floor(x * F.lit(10000.0) + F.lit(0.5)).cast("long")
    mag = F.abs(units)
    whole = (mag / F.lit(10000)).cast("long")
    frac = F.lpad((mag % F.lit(10000)).cast("string"), 4, "0")
    sign = F.when(units < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole.cast("string"), F.lit("."), frac)
