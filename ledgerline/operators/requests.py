"""Answering the logged analytics requests in bulk, and finding the invalid ones.

The request log grows with traffic; the daily metrics have one row per day
label and the product ranking one row per product. Requests are answered by
equi-joins on rank slots, so no (request, day) or (request, product) pairs far
beyond the answer are ever materialised or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import DAILY_METRICS_SQL, PRODUCT_METRICS_SQL
from ledgerline.operators.ranking import (
    newest_days_order,
    revenue_rank_order,
    with_position,
)
from ledgerline.schemas import DAILY_METRICS_COLUMNS, PRODUCT_METRICS_COLUMNS

DAILY_ENDPOINT = "/analytics/daily"
PRODUCTS_ENDPOINT = "/analytics/products"
DEFAULT_DAYS = 7
DEFAULT_TOP_N = 10


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose parameters the reports reject, with the first reason that
    holds. Null parameters take defaults and are valid; parameters an endpoint
    does not use never make it invalid."""
    daily = F.col("endpoint") == DAILY_ENDPOINT
    products = F.col("endpoint") == PRODUCTS_ENDPOINT
    reason = (
        F.when(daily & (F.col("days") < 0), F.lit("negative_days"))
        .when(daily & F.isnan(F.col("min_revenue")), F.lit("nan_min_revenue"))
        .when(products & (F.col("top_n") < 0), F.lit("negative_top_n"))
    )
    return requests.select("request_id", "endpoint", reason.alias("reason")).filter(F.col("reason").isNotNull())


def valid_daily_requests(requests: DataFrame) -> DataFrame:
    """Daily requests with valid parameters; a null ``days`` becomes 7."""
    m = F.col("min_revenue")
    return requests.filter(
        (F.col("endpoint") == DAILY_ENDPOINT)
        & (F.col("days").isNull() | (F.col("days") >= 0))
        & (m.isNull() | ~F.isnan(m))
    ).select("request_id", F.coalesce(F.col("days"), F.lit(DEFAULT_DAYS)).alias("days"), "min_revenue")


def valid_product_requests(requests: DataFrame) -> DataFrame:
    """Product requests with valid parameters; a null ``top_n`` becomes 10."""
    return requests.filter(
        (F.col("endpoint") == PRODUCTS_ENDPOINT) & (F.col("top_n").isNull() | (F.col("top_n") >= 0))
    ).select("request_id", F.coalesce(F.col("top_n"), F.lit(DEFAULT_TOP_N)).alias("top_n"))


def _days_in_blocks(ranked: DataFrame, levels: int) -> DataFrame:
    """The days, numbered by revenue in ``rank``, in blocks of 1, 2, 4, ... neighbours,
    each with its ``slot``, newest first. The first k days are always one block
    for each bit that is set in k; blocks with odd numbers are never needed."""
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    blocks = ranked.select("*", level).withColumn("block", F.call_function("shiftright", F.col("rank") - 1, F.col("level")))
    placed = with_position(blocks.where("block % 2 = 0").drop("rank"), [F.col("level"), F.col("block"), *newest_days_order()], "place")
    first = placed.groupBy("level", "block").agg(F.min("place").alias("first"))
    return placed.join(first, ["level", "block"]).withColumn("slot", F.col("place") - F.col("first") + 1).drop("place", "first")


def daily_report_batch(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """For every valid daily request, the rows its daily report returns, each
    with the request id and the request's ``records_returned``.

    A minimum revenue comes down to how many days reach it, found by sorting the
    minimums among the days. Requests that reach as many days and ask for as many
    are answered once, from the newest days of a few blocks that make up those
    days. So the work is about the size of the answers, whatever the number of days.
    """
    wanted = valid_daily_requests(requests)
    # NaN totals reach no minimum and sort last, as null ones do.
    days = daily.select(*DAILY_METRICS_COLUMNS, F.nanvl("total_revenue", F.lit(None).cast("double")).alias("amount"))
    minimums = wanted.where("min_revenue is not null").select("min_revenue", F.col("min_revenue").alias("amount")).distinct()
    is_day = F.col("min_revenue").isNull()
    ranked = with_position(
        days.unionByName(minimums, allowMissingColumns=True), [F.col("amount").desc_nulls_last(), ~is_day], "rank", amount=is_day.cast("long")
    )
    total = ranked.where(is_day).count()
    reached = ranked.where(~is_day).select("min_revenue", F.col("rank").alias("reached"))
    asked = wanted.join(reached, "min_revenue", "left").select(
        "request_id", F.when(is_day, F.lit(total)).otherwise(F.col("reached")).cast("long").alias("reached"), "days"
    )
    asked = asked.withColumn("days", F.least("days", "reached")).where("days > 0")

    levels = max(1, total.bit_length())
    part = F.call_function("shiftright", F.col("reached"), F.col("level"))
    questions = asked.select("reached", "days").distinct()
    blocks = questions.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")).withColumn("block", part - 1)
    slots = F.sequence(F.lit(1).cast("long"), F.least("days", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("level"))))
    slots = blocks.where("block >= 0 and block % 2 = 0").select("*", F.explode(slots).alias("slot"))
    found = slots.join(_days_in_blocks(ranked.where(is_day).select(*DAILY_METRICS_COLUMNS, "rank"), levels), ["level", "block", "slot"])
    newest = F.row_number().over(Window.partitionBy("reached", "days").orderBy(*newest_days_order()))
    answers = found.withColumn("newest", newest).where("newest <= days")
    return asked.join(answers, ["reached", "days"]).select(
        "request_id", *DAILY_METRICS_COLUMNS, F.col("days").alias("records_returned")
    )


def product_report_batch(requests: DataFrame, products: DataFrame) -> DataFrame:
    """For every valid product request, its top products by revenue.

    Products are ranked once. Each request expands into rank slots 1..min(top_n, ranked products), which
    equi-join the ranking: output-sized work with no pairs beyond the answer.
    """
    wanted = valid_product_requests(requests)
    ranked = with_position(products.select(*PRODUCT_METRICS_COLUMNS), revenue_rank_order(), "_slot")
    available = ranked.count()
    cap = F.least(F.col("top_n").cast("long"), F.lit(available).cast("long"))
    slots = wanted.select(
        "request_id",
        F.explode(F.when(cap > 0, F.sequence(F.lit(1).cast("long"), cap)).otherwise(F.array().cast("array<long>"))).alias(
            "_slot"
        ),
    )
    return slots.join(ranked, "_slot").select("request_id", *PRODUCT_METRICS_COLUMNS)


# Expected results as SQL (DuckDB dialect, over views txns and report_requests). It
# answers each request by brute force, which is fine for a check.
INVALID_REQUESTS_SQL = """
SELECT request_id, endpoint, reason FROM (
    SELECT request_id, endpoint,
           CASE WHEN endpoint = '/analytics/daily' AND days < 0 THEN 'negative_days'
                WHEN endpoint = '/analytics/daily' AND isnan(min_revenue) THEN 'nan_min_revenue'
                WHEN endpoint = '/analytics/products' AND top_n < 0 THEN 'negative_top_n' END AS reason
    FROM report_requests
) AS r WHERE reason IS NOT NULL
"""

DAILY_REPORT_BATCH_SQL = f"""
WITH daily AS ({DAILY_METRICS_SQL}),
wanted AS (
    SELECT request_id, COALESCE(days, 7) AS days, min_revenue FROM report_requests
    WHERE endpoint = '/analytics/daily' AND (days IS NULL OR days >= 0)
      AND (min_revenue IS NULL OR NOT isnan(min_revenue))
),
ranked AS (
    SELECT w.request_id, w.days, d.*,
           row_number() OVER (PARTITION BY w.request_id ORDER BY d.date DESC NULLS LAST) AS position
    FROM wanted w JOIN daily d
      ON w.min_revenue IS NULL OR (d.total_revenue >= w.min_revenue AND NOT isnan(d.total_revenue))
)
SELECT request_id, date, total_revenue, total_profit, avg_profit_margin, transaction_count,
       unique_products, unique_customers, COUNT(*) OVER (PARTITION BY request_id) AS records_returned
FROM ranked WHERE position <= days
"""

PRODUCT_REPORT_BATCH_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC) AS position
    FROM ({PRODUCT_METRICS_SQL}) AS p
),
wanted AS (
    SELECT request_id, COALESCE(top_n, 10) AS top_n FROM report_requests
    WHERE endpoint = '/analytics/products' AND (top_n IS NULL OR top_n >= 0)
)
SELECT w.request_id, r.product_id, r.total_revenue, r.total_profit, r.transaction_count, r.avg_profit_margin
FROM wanted w JOIN ranked r ON r.position <= w.top_n
"""
