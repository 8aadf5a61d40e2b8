"""The two analytics reports: latest days and top products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import DAILY_METRICS_SQL, PRODUCT_METRICS_OVER_SQL, product_metrics
from ledgerline.operators.filters import check_min_revenue, filter_min_revenue
from ledgerline.operators.ranking import (
    SAMPLE_ROWS_SQL,
    TOP_PRODUCTS_SQL,
    check_limit,
    newest_days_order,
    sample_rows,
    top_products,
    top_rows,
)
from ledgerline.schemas import DAILY_METRICS_COLUMNS

SAMPLE_SIZE = 100


def daily_report(daily: DataFrame, days: int = 7, min_revenue: float | None = None) -> DataFrame:
    """The latest ``days`` rows of the daily metrics, newest first, optionally
    only days reaching ``min_revenue``, each with ``records_returned``."""
    check_limit(days, "days")
    check_min_revenue(min_revenue)
    picked = top_rows(filter_min_revenue(daily, min_revenue), days, newest_days_order())
    # The limited rows already sit in one partition; the count adds no shuffle.
    returned = F.count(F.lit(1)).over(Window.partitionBy())
    return picked.select(*DAILY_METRICS_COLUMNS, returned.alias("records_returned"))


def product_report(enriched: DataFrame, top_n: int = 10, sample: int | None = None) -> DataFrame:
    """The ``top_n`` products by total revenue over all enriched sales, or over
    the first ``sample`` enriched sales when a sample size is given."""
    check_limit(top_n, "top_n")
    if sample is not None:
        return product_report_sample_scope(enriched, top_n, sample)
    return top_products(product_metrics(enriched), top_n)


def product_report_sample_scope(enriched: DataFrame, top_n: int = 10, sample: int = SAMPLE_SIZE) -> DataFrame:
    """The ``top_n`` products computed from the ``sample``-row enriched sample
    only, as the analytics service answers from the ETL's sample output."""
    check_limit(top_n, "top_n")
    return top_products(product_metrics(sample_rows(enriched, sample)), top_n)


# Expected results as SQL (DuckDB dialect) for the default parameters.
DAILY_REPORT_SQL = f"""
SELECT *, COUNT(*) OVER () AS records_returned
FROM (SELECT * FROM ({DAILY_METRICS_SQL}) AS d ORDER BY date DESC NULLS LAST LIMIT 7) AS latest
"""

PRODUCT_REPORT_SQL = TOP_PRODUCTS_SQL

PRODUCT_REPORT_SAMPLE_SCOPE_SQL = f"""
SELECT * FROM ({PRODUCT_METRICS_OVER_SQL.format(enriched=SAMPLE_ROWS_SQL)}) AS p
ORDER BY total_revenue DESC NULLS LAST, product_id ASC LIMIT 10
"""
