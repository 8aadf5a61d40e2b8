"""Scalar column expressions. All are built-in Spark expressions, so they stay
inside whole-stage code generation and need no Python at run time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive_revenue(revenue: str | Column = "revenue") -> Column:
    """True when revenue is a number greater than 0.

    Spark orders NaN above every number, so ``revenue > 0`` alone would keep NaN;
    null gives null, which a filter drops. The comparison is still pushed to the
    Parquet scan; the NaN test runs right after it.
    """
    r = _col(revenue)
    return (r > 0) & ~F.isnan(r)


def profit(revenue: str | Column = "revenue", cost: str | Column = "cost") -> Column:
    """Revenue minus cost, in float like its inputs; null when either is null."""
    return (_col(revenue) - _col(cost)).cast("float")


def profit_margin(profit_col: str | Column = "profit", revenue: str | Column = "revenue") -> Column:
    """Profit as a fraction of revenue, in double. Null when revenue is 0 or
    either side is null; NaN stays NaN. ``try_divide`` keeps ANSI mode from
    raising on a zero revenue."""
    return F.try_divide(_col(profit_col).cast("double"), _col(revenue).cast("double"))


def utc_day(ts: str | Column = "timestamp") -> Column:
    """The ``yyyy-MM-dd`` UTC day of a timestamp, whatever the session time zone.

    Whole seconds since the epoch, floored to days, turned into a date; a date
    casts to text as zero-padded ``yyyy-MM-dd``.
    """
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days).cast("string")
