"""Aggregates over enriched sales: per day, per product and stage counts.

Sums use Spark's two-phase aggregation: a partial aggregate in the map task
shrinks each partition to one row per key before the shuffle, so a hot day or a
hot product costs one row per task, not one row per sale. Distinct ids hardly
shrink there, so they are shuffled by day and id first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_positive_revenue
from ledgerline.operators.enrich import ENRICH_TRANSACTIONS_SQL
from ledgerline.schemas import DAILY_METRICS_COLUMNS, PRODUCT_METRICS_COLUMNS
from ledgerline.session import dealt_by

# Relative standard deviation of the distinct-count sketch: 2%, i.e. 4,096
# registers per day and column. A 5% error is 2.5 standard deviations (about
# 99% of days within it) and 15% is 7.5, while the sketch stays a quarter of
# the size of a 1% one in every partial aggregate.


def _additive_daily_aggs():
    return [
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.count("transaction_id").alias("transaction_count"),
    ]


def _daily_with_distinct_ids(enriched: DataFrame, aggs: list[Column], day: str = "date", rows: int | None = None) -> DataFrame:
    """``aggs`` per day, with the exact numbers of distinct products and customers.

    The source is read twice: summed per day, and as one row for each id, which are
    counted in tasks of limited size. For that the source's rows are counted, unless ``rows`` says
    about how many there are."""
    rows = enriched.count() if rows is None else rows
    days = enriched.groupBy(F.col(day).alias("date")).agg(*aggs)
    names = {"product_id": "unique_products", "customer_id": "unique_customers"}
    ids = F.array(*(F.struct(F.lit(name).alias("name"), F.col(c).cast("long").alias("id")) for c, name in names.items()))
    seen = enriched.select(F.col(day).alias("date"), F.inline(ids)).where("id is not null")
    seen = dealt_by(seen, "date", "name", "id", rows=rows * len(names)).distinct()
    counts = seen.groupBy("date").agg(*(F.count_if(F.col("name") == name).alias(name) for name in names.values()))
    # A day has one row on each side at most, so the greatest value is the only one.
    merged = days.unionByName(counts, allowMissingColumns=True).groupBy("date")
    return merged.agg(
        *(F.max(c).alias(c) for c in days.columns if c != "date"), *(F.coalesce(F.max(n), F.lit(0)).alias(n) for n in names.values())
    )


def daily_metrics(enriched: DataFrame, day: str = "date", rows: int | None = None) -> DataFrame:
    """One row per day label of enriched sales (a null label is its own group).

    Revenue and profit are summed in double; the margin is the unweighted mean
    of row margins, not total profit over total revenue; the count is of
    non-null ids; products and customers are exact distinct counts. ``rows``, about how
    many sales there are, saves counting them.
    """
    return _daily_with_distinct_ids(enriched, _additive_daily_aggs(), day, rows).select(*DAILY_METRICS_COLUMNS)


def daily_distinct_counts(enriched: DataFrame) -> DataFrame:
    """Exact distinct non-null products and customers per day label."""
    return _daily_with_distinct_ids(enriched, [F.count(F.lit(1)).alias("n")]).drop("n")


def _estimated_distinct(column: str) -> Column:
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(column)), F.lit(0)).cast("long")


def daily_metrics_approx(enriched: DataFrame) -> DataFrame:
    """Daily metrics with theta-sketch estimates for the distinct counts.

    The sketches merge map-side, so no (day, id) pairs are shuffled at all: each
    task sends one sketch of bounded size per day. Counts up to 4096 come out
    exact, larger ones within a few percent.
    """
    out = enriched.groupBy("date").agg(
        *_additive_daily_aggs(),
        _estimated_distinct("product_id").alias("unique_products"),
        _estimated_distinct("customer_id").alias("unique_customers"),
    )
    return out.select(*DAILY_METRICS_COLUMNS)


def product_metrics(enriched: DataFrame) -> DataFrame:
    """One row per non-null product: summed revenue and profit (0 when every
    value is null), count of non-null ids, unweighted mean margin."""
    out = (
        enriched.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
            F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
            F.count("transaction_id").alias("transaction_count"),
            F.avg("profit_margin").alias("avg_profit_margin"),
        )
    )
    return out.select(*PRODUCT_METRICS_COLUMNS)


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def etl_stage_counts(raw: DataFrame) -> DataFrame:
    """One row with the row counts of the ETL's stages, in one pass over ``raw``:
    all rows, positive-revenue rows, and daily-metric rows (distinct day labels
    among them, a null label counting once)."""
    positive = is_positive_revenue("revenue")
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(positive).alias("enriched_rows"),
        (
            F.count_distinct(F.when(positive, F.col("date")))
            + F.coalesce(F.max(F.when(positive & F.col("date").isNull(), 1)), F.lit(0))
        ).alias("daily_rows"),
    )


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """Row counts of the ETL's three stages, one row per stage."""
    counts = etl_stage_counts(raw)
    stages = F.array(
        *[
            F.struct(F.lit(name).alias("stage"), F.col(column).cast("long").alias("row_count"))
            for name, column in (("raw", "raw_rows"), ("enriched", "enriched_rows"), ("daily", "daily_rows"))
        ]
    )
    return counts.select(F.inline(stages))


def storage_reduction(raw: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """``(1 - daily_rows / raw_rows) * 100``, comparing rows; null on empty input.

    Without ``daily`` both counts come from one pass over the raw rows. Given
    an already computed (or written) daily table, its rows are counted instead
    of aggregating the raw rows again; each count is a scalar subquery.
    """
    if daily is None:
        counts = etl_stage_counts(raw)
        raw_rows, daily_rows = F.col("raw_rows"), F.col("daily_rows")
    else:
        counts = raw.sparkSession.range(1)
        raw_rows = raw.select(F.count(F.lit(1))).scalar()
        daily_rows = daily.select(F.count(F.lit(1))).scalar()
    return counts.select(
        raw_rows.cast("long").alias("raw_rows"),
        daily_rows.cast("long").alias("daily_rows"),
        ((F.lit(1.0) - F.try_divide(daily_rows.cast("double"), raw_rows.cast("double"))) * 100).alias(
            "storage_reduction"
        ),
    )


def estimate_size(df: DataFrame, bytes_per_row: int = 1000) -> DataFrame:
    """Uncompressed size estimate: row count times a fixed row width, in MiB."""
    if bytes_per_row < 0:
        raise ValueError("bytes_per_row must not be negative")
    return row_count(df).select(
        "row_count",
        (F.col("row_count").cast("double") * bytes_per_row / (1024 * 1024)).alias("estimated_mib"),
    )


# Expected results as SQL (DuckDB dialect, over views named like the tables).
# Daily metrics over any enriched relation, given as {enriched}.
DAILY_METRICS_OVER_SQL = """
SELECT date,
       SUM(CAST(revenue AS DOUBLE)) AS total_revenue,
       SUM(CAST(profit AS DOUBLE)) AS total_profit,
       AVG(profit_margin) AS avg_profit_margin,
       COUNT(transaction_id) AS transaction_count,
       COUNT(DISTINCT product_id) AS unique_products,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM ({enriched}) AS e
GROUP BY date
"""

PRODUCT_METRICS_OVER_SQL = """
SELECT product_id,
       COALESCE(SUM(CAST(revenue AS DOUBLE)), 0) AS total_revenue,
       COALESCE(SUM(CAST(profit AS DOUBLE)), 0) AS total_profit,
       COUNT(transaction_id) AS transaction_count,
       AVG(profit_margin) AS avg_profit_margin
FROM ({enriched}) AS e
WHERE product_id IS NOT NULL
GROUP BY product_id
"""


DAILY_METRICS_SQL = DAILY_METRICS_OVER_SQL.format(enriched=ENRICH_TRANSACTIONS_SQL)

PRODUCT_METRICS_SQL = PRODUCT_METRICS_OVER_SQL.format(enriched=ENRICH_TRANSACTIONS_SQL)

DAILY_DISTINCT_COUNTS_SQL = f"""
SELECT date, COUNT(DISTINCT product_id) AS unique_products, COUNT(DISTINCT customer_id) AS unique_customers
FROM ({ENRICH_TRANSACTIONS_SQL}) AS e
GROUP BY date
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'raw' AS stage, COUNT(*) AS row_count FROM txns
UNION ALL
SELECT 'enriched', COUNT(*) FROM ({ENRICH_TRANSACTIONS_SQL}) AS e
UNION ALL
SELECT 'daily', COUNT(*) FROM ({DAILY_METRICS_SQL}) AS d
"""

STORAGE_REDUCTION_SQL = f"""
SELECT raw_rows, daily_rows,
       (1 - CAST(daily_rows AS DOUBLE) / NULLIF(CAST(raw_rows AS DOUBLE), 0)) * 100 AS storage_reduction
FROM (SELECT (SELECT COUNT(*) FROM txns) AS raw_rows,
             (SELECT COUNT(*) FROM ({DAILY_METRICS_SQL}) AS d) AS daily_rows) AS c
"""

ESTIMATE_SIZE_SQL = """
SELECT COUNT(*) AS row_count, CAST(COUNT(*) AS DOUBLE) * 1000 / 1048576 AS estimated_mib FROM txns
"""
