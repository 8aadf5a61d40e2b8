"""Filters and the output contract of the daily metrics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.aggregates import DAILY_METRICS_SQL
from ledgerline.schemas import DAILY_METRICS_SCHEMA


def check_min_revenue(min_revenue) -> float | None:
    """Validate a revenue threshold: None (no filter) or a number other than NaN."""
    if min_revenue is None:
        return None
    if isinstance(min_revenue, bool) or not isinstance(min_revenue, (int, float)):
        raise TypeError(f"min_revenue must be a number, got {min_revenue!r}")
    if math.isnan(min_revenue):
        raise ValueError("min_revenue must not be NaN")
    return float(min_revenue)


def revenue_reaches(threshold, total: str = "total_revenue"):
    """``total >= threshold``; a null or NaN total never passes."""
    t = F.col(total)
    return (t >= threshold) & ~F.isnan(t)


def filter_min_revenue(daily: DataFrame, min_revenue: float | None = None) -> DataFrame:
    """Keep days whose total revenue reaches ``min_revenue`` (inclusive). None
    keeps every row; 0 is a real threshold."""
    threshold = check_min_revenue(min_revenue)
    if threshold is None:
        return daily
    return daily.filter(revenue_reaches(F.lit(threshold)))


def conform_schema(df: DataFrame, schema: T.StructType = DAILY_METRICS_SCHEMA) -> DataFrame:
    """Exactly the columns of ``schema``, in its order and types. A missing
    column raises; extra columns are dropped; values are cast, not changed."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Expected results as SQL (DuckDB dialect) with the default parameters: no threshold
# keeps every day; the conformed table is the daily metrics as they are.
FILTER_MIN_REVENUE_SQL = DAILY_METRICS_SQL

CONFORM_SCHEMA_SQL = DAILY_METRICS_SQL
