"""When customers buy: their visits, and how soon they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.customers import utc_day
from ledgerline.operators.enrich import filter_positive_revenue
from ledgerline.session import dealt_by

IDLE_MINUTES = 30


def customer_visits(sales: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Each customer's positive-revenue sales as visits: a visit ends when the customer buys
    nothing for more than ``idle_minutes``. Sales without a customer or time are left out.

    Visits are first found within each UTC day, so one busy account is dealt to as many tasks
    as it has days. A day has few visits, since they are ``idle_minutes`` apart; those that
    go on past midnight are then joined per customer."""
    if idle_minutes <= 0:
        raise ValueError(f"idle_minutes must be positive, got {idle_minutes}")
    idle = idle_minutes * 60 * 1_000_000
    bought = filter_positive_revenue(sales).where("customer_id is not null and timestamp is not null")
    bought = bought.select("customer_id", "timestamp", F.col("revenue").cast("double").alias("revenue"), utc_day("timestamp").alias("day"))

    def numbered(rows: DataFrame, start: str, end: str, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(start, end)
        apart = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order)) > idle
        return dealt_by(rows, *keys).withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("visit", F.sum("starts").over(order))

    in_day = numbered(bought, "timestamp", "timestamp", "customer_id", "day").groupBy("customer_id", "day", "visit").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count("*").alias("sales"),
        F.sum("revenue").alias("total_revenue"),
    )
    visits = numbered(in_day, "started_at", "ended_at", "customer_id").groupBy("customer_id", "visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("sales").alias("sales"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return visits.select("customer_id", F.col("visit").cast("int").alias("visit"), "started_at", "ended_at", "sales", "total_revenue")


def time_to_next_purchase(sales: DataFrame) -> DataFrame:
    """The share of customers who buy again within each number of days.

    Every day on which a customer buys starts a wait for the next one. Waits that hadn't
    ended by the latest purchase day of all count for as long as they were observed, so
    recent customers don't look like lost ones (the Kaplan-Meier estimate). One row for
    each number of days after which a customer came back."""
    days = filter_positive_revenue(sales).where("customer_id is not null and timestamp is not null")
    days = days.select("customer_id", utc_day("timestamp").alias("day")).distinct()
    after = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = days.select("day", after.alias("next")).groupBy("day", "next").count()
    last = waits.agg(F.max("day")).scalar()
    waits = waits.groupBy(F.datediff(F.coalesce("next", last), "day").alias("days")).agg(
        F.sum("count").alias("ended_or_cut"), F.coalesce(F.sum(F.when(F.col("next").isNotNull(), F.col("count"))), F.lit(0)).alias("returned")
    )
    # One row for each length from here on, so these windows are as long as the calendar.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    found = waits.withColumn("waiting", F.sum("ended_or_cut").over(longer)).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("waiting")).over(shorter)
    return found.select("days", "waiting", "returned", (1 - still_away).alias("share_returned"))


# Expected results as SQL (DuckDB dialect, over the view txns).
CUSTOMER_VISITS_SQL = """
WITH s AS (
    SELECT *, coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER c) > 30 * 60 * 1000000, true)::int AS starts
    FROM txns WHERE revenue > 0 AND NOT isnan(revenue) AND customer_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW c AS (PARTITION BY customer_id ORDER BY timestamp)
), v AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY timestamp) AS visit FROM s)
SELECT customer_id, visit::int AS visit, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS sales,
       sum(revenue::double) AS total_revenue
FROM v GROUP BY customer_id, visit
"""

TIME_TO_NEXT_PURCHASE_SQL = """
WITH d AS (
    SELECT DISTINCT customer_id, (timestamp AT TIME ZONE 'UTC')::date AS day FROM txns
    WHERE revenue > 0 AND NOT isnan(revenue) AND customer_id IS NOT NULL AND timestamp IS NOT NULL
), n AS (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM d),
w AS (SELECT (coalesce(next, (SELECT max(day) FROM d)) - day)::int AS days, next IS NOT NULL AS back FROM n),
r AS (SELECT days, count(*) AS returned FROM w WHERE back GROUP BY days),
a AS (SELECT days, (SELECT count(*) FROM w WHERE w.days >= r.days) AS waiting, returned FROM r)
SELECT days, waiting, returned,
       1 - (SELECT product(1 - b.returned / b.waiting) FROM a b WHERE b.days <= a.days) AS share_returned FROM a
"""
