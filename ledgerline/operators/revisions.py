"""How each day's reported figures changed as late sales arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import profit, profit_margin, utc_day
from ledgerline.operators.enrich import filter_positive_revenue


def daily_metrics_revisions(arrivals: DataFrame) -> DataFrame:
    """The daily metrics of each day as every later daily run would have seen them.

    One row per day label and UTC day on which sales of that label arrived
    (``run_date``), with the number that arrived then (``new_rows``) and the metrics
    over all that had arrived by then. An id counts as distinct on the run date when
    it first appears, so distinct counts add up like the sums do, and each day's
    window runs over a row per run date.
    """
    sold = filter_positive_revenue(arrivals).select("*", utc_day("arrived_at").cast("date").alias("run_date"))
    sold = sold.withColumn("profit", profit()).withColumn("margin", profit_margin())
    sums = sold.groupBy("date", "run_date").agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.sum(F.col("revenue").cast("double")).alias("revenue"),
        F.sum(F.col("profit").cast("double")).alias("profit"),
        F.sum("margin").alias("margins"),
        F.count("margin").alias("margin_count"),
        F.count("transaction_id").alias("sales"),
    )

    def newcomers(column: str, name: str) -> DataFrame:
        first = sold.where(F.col(column).isNotNull()).groupBy("date", column).agg(F.min("run_date").alias("run_date"))
        return first.groupBy("date", "run_date").agg(F.count(F.lit(1)).alias(name))

    parts = sums.unionByName(newcomers("product_id", "products"), allowMissingColumns=True)
    parts = parts.unionByName(newcomers("customer_id", "customers"), allowMissingColumns=True)
    values = [c for c in parts.columns if c not in ("date", "run_date")]
    runs = parts.groupBy("date", "run_date").agg(*(F.sum(c).alias(c) for c in values))
    so_far = Window.partitionBy("date").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.sum(c).over(so_far) for c in values}
    return runs.select(
        "date",
        "run_date",
        "new_rows",
        total["revenue"].alias("total_revenue"),
        total["profit"].alias("total_profit"),
        F.try_divide(total["margins"], total["margin_count"]).alias("avg_profit_margin"),
        total["sales"].alias("transaction_count"),
        F.coalesce(total["products"], F.lit(0)).alias("unique_products"),
        F.coalesce(total["customers"], F.lit(0)).alias("unique_customers"),
    )


# Expected result as SQL (DuckDB dialect, over a view named sale_arrivals): each
# run date recomputed from all rows up to it.
DAILY_METRICS_REVISIONS_SQL = """
WITH sold AS (
    SELECT *, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS run_date, revenue - cost AS profit,
           CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) AS margin
    FROM sale_arrivals WHERE revenue > 0 AND NOT isnan(revenue)
),
runs AS (SELECT date, run_date, COUNT(*) AS new_rows FROM sold GROUP BY ALL)
SELECT r.date, r.run_date, r.new_rows, SUM(CAST(s.revenue AS DOUBLE)) AS total_revenue,
       SUM(CAST(s.profit AS DOUBLE)) AS total_profit, AVG(s.margin) AS avg_profit_margin,
       COUNT(s.transaction_id) AS transaction_count, COUNT(DISTINCT s.product_id) AS unique_products,
       COUNT(DISTINCT s.customer_id) AS unique_customers
FROM runs r JOIN sold s ON s.date IS NOT DISTINCT FROM r.date AND s.run_date <= r.run_date
GROUP BY ALL
"""
