"""Row-level steps of the ETL: the revenue filter and the derived columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_positive_revenue, profit, profit_margin, utc_day


def filter_positive_revenue(df: DataFrame) -> DataFrame:
    """Keep sales whose revenue is a number greater than 0; losses stay."""
    return df.filter(is_positive_revenue("revenue"))


def with_profit(df: DataFrame) -> DataFrame:
    """Add ``profit`` = revenue - cost, in float."""
    return df.withColumn("profit", profit("revenue", "cost"))


def with_profit_margin(df: DataFrame) -> DataFrame:
    """Add ``profit`` (when absent) and ``profit_margin`` = profit / revenue, a
    double fraction. Never raises: a zero revenue gives a null margin."""
    if "profit" not in df.columns:
        df = with_profit(df)
    return df.withColumn("profit_margin", profit_margin("profit", "revenue"))


def with_date_key(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Set ``date`` to the ``yyyy-MM-dd`` UTC day of ``ts``; null when ``ts`` is null."""
    return df.withColumn("date", utc_day(ts))


def as_of_column(as_of: dt.date | str | None = None):
    """The run date as a date literal, or today's date for the whole query."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def with_processing_date(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Add ``processing_date``: ``as_of``, or the current date of the run. The
    optimizer folds ``current_date()`` into one literal, so every row agrees."""
    return df.withColumn("processing_date", as_of_column(as_of))


def enrich_transactions(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The ETL's row step: positive revenue, then profit, margin and run date."""
    return (
        df.transform(filter_positive_revenue)
        .transform(with_profit)
        .transform(with_profit_margin)
        .transform(lambda d: with_processing_date(d, as_of))
    )


# Expected results as SQL (DuckDB dialect, over a view named txns) stating what the row
# steps return; the tests compare the DataFrame results with it.
POSITIVE_REVENUE_SQL = "SELECT * FROM txns WHERE revenue > 0 AND NOT isnan(revenue)"

WITH_PROFIT_SQL = "SELECT *, revenue - cost AS profit FROM txns"

WITH_PROFIT_MARGIN_SQL = """
SELECT *, revenue - cost AS profit,
       CAST(revenue - cost AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS profit_margin
FROM txns
"""

WITH_DATE_KEY_SQL = """
SELECT transaction_id, product_id, customer_id, revenue, cost, timestamp,
       CAST(CAST(timezone('UTC', timestamp) AS DATE) AS VARCHAR) AS date
FROM txns
"""

WITH_PROCESSING_DATE_SQL = "SELECT *, current_date AS processing_date FROM txns"

# Enriched rows over any relation with the stored columns, given as {source}.
ENRICHED_OVER_SQL = """
SELECT s.*, revenue - cost AS profit,
       CAST(revenue - cost AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS profit_margin,
       current_date AS processing_date
FROM ({source}) AS s
WHERE revenue > 0 AND NOT isnan(revenue)
"""

ENRICH_TRANSACTIONS_SQL = ENRICHED_OVER_SQL.format(source="SELECT * FROM txns")
