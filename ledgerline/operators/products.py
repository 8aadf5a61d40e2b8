"""What sells together, at which amounts, and in which month: product analyses."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import columns
from ledgerline.operators.customers import utc_day
from ledgerline.operators.enrich import filter_positive_revenue
from ledgerline.session import dealt_by

PRODUCTS_PER_TASK = 500
LARGE_ACCOUNTS = 63  # one bit each of a long, the sign left out
SALE_ORDER = ("timestamp", "transaction_id", "customer_id", "revenue", "cost", "date")


def _to_pair(bought: DataFrame, totals: DataFrame, min_customers: int) -> DataFrame:
    """The purchases ``customer_id, product_id`` whose pairs must be formed to find every pair of
    products with ``min_customers`` customers.

    The customers with the most products have most of all pairs, nearly all of them too rare to
    count. Each of these customers is a bit of ``marks``, which tells who of them bought a
    product, so their share of a pair's customers needs no pairs of theirs: ``counts`` is 0 for
    them and 1 for others. If enough of them share a pair for it to count without others, the one
    with the fewest products comes after ``min_customers - 1`` with more. So only purchases
    that come after as many of the same product are kept."""
    most = [F.desc("products"), F.asc("customer_id")]
    large = bought.groupBy("customer_id").agg(F.count("*").alias("products")).orderBy(*most).limit(LARGE_ACCOUNTS)
    large = F.broadcast(large.select("customer_id", F.expr("shiftleft(1L, row_number() over (order by products desc, customer_id) - 1)").alias("bit")))
    marks = bought.join(large, "customer_id").groupBy("product_id").agg(F.bit_or("bit").alias("marks"))
    known = totals.join(marks, "product_id", "left").select("product_id", F.coalesce("marks", F.lit(0).cast("long")).alias("marks"))
    found = bought.join(known, "product_id").join(large, "customer_id", "left")
    more = F.bit_count(F.col("marks").bitwiseAND(F.col("bit") - 1))
    return found.where(F.col("bit").isNull() | (more >= min_customers - 1)).select(
        "customer_id", "product_id", "marks", F.col("bit").isNull().cast("int").alias("counts")
    )


def also_bought(sales: DataFrame, min_customers: int = 5) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers bought both of, and
    ``lift``: how much more often than if customers chose them independently.

    Each customer counts once for a product. Products with fewer customers can't be in a
    pair and are left out before pairing. The accounts with the most products are counted
    without forming all their pairs. Any other that bought very many is
    split by product, so its pairs are dealt to several tasks."""
    if min_customers < 1:
        raise ValueError(f"min_customers must be positive, got {min_customers}")
    bought = filter_positive_revenue(sales).where("customer_id is not null and product_id is not null")
    bought = bought.select("customer_id", "product_id").distinct()
    totals = bought.groupBy("product_id").agg(F.count("*").alias("customers")).where(F.col("customers") >= min_customers)
    basket = _to_pair(bought, totals, min_customers).withColumn("products", F.count("*").over(Window.partitionBy("customer_id")))
    basket = basket.where("products > 1").withColumn("parts", F.ceil(F.col("products") / PRODUCTS_PER_TASK).cast("int"))
    part = F.pmod(F.xxhash64("product_id"), "parts").cast("int")
    first = basket.select("customer_id", "counts", F.col("product_id").alias("product_a"), F.col("marks").alias("marks_a"), part.alias("part"))
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    second = basket.select("customer_id", F.col("product_id").alias("product_b"), F.col("marks").alias("marks_b"), parts.alias("part"))
    pairs = dealt_by(first, "customer_id", "part").join(dealt_by(second, "customer_id", "part"), ["customer_id", "part"]).where("product_a < product_b")
    pairs = pairs.select("product_a", "product_b", "counts", F.bit_count(F.col("marks_a").bitwiseAND(F.col("marks_b"))).alias("large"))
    pairs = pairs.groupBy("product_a", "product_b").agg((F.sum("counts") + F.max("large")).alias("customers_both"))
    pairs = pairs.where(F.col("customers_both") >= min_customers)
    for side in "ab":
        pairs = pairs.join(totals.select(F.col("product_id").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}")), f"product_{side}")
    everyone = bought.agg(F.count_distinct("customer_id").cast("double")).scalar()
    lift = F.col("customers_both") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return pairs.select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))


def price_changes(sales: DataFrame) -> DataFrame:
    """Each positive-revenue sale with what its product was last sold for, and the change
    as a fraction; both null for a product's first sale.

    Exact repeats of a record count once, and sales of the same moment follow each other by
    their other columns. Sales are ordered within a product's day, and the first of a day
    looks back to the last of the product's previous one: a product with a large share of all
    sales is split by day, and only one row a day meets in one task."""
    known = filter_positive_revenue(sales).where("product_id is not null and timestamp is not null")
    known = known.select("product_id", *SALE_ORDER).distinct().withColumn("day", utc_day("timestamp"))
    in_day = Window.partitionBy("product_id", "day").orderBy(*SALE_ORDER)
    sold = known.withColumn("previous", F.lag(F.struct("revenue", "timestamp")).over(in_day))
    last = known.groupBy("product_id", "day").agg(F.max(F.struct(*SALE_ORDER)).alias("last"))
    before = F.lag(F.struct("last.revenue", "last.timestamp")).over(Window.partitionBy("product_id").orderBy("day"))
    joined = sold.join(last.select("product_id", "day", before.alias("before")), ["product_id", "day"])
    previous = F.coalesce("previous", "before")
    return joined.select(
        "transaction_id",
        "product_id",
        "timestamp",
        "revenue",
        previous["revenue"].alias("previous_revenue"),
        previous["timestamp"].alias("previous_at"),
        (F.col("revenue").cast("double") / previous["revenue"].cast("double") - 1).alias("change"),
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Revenue, profit, sales and distinct customers by UTC month and product, with the
    subtotals of each month, of each product and of everything.

    Sales are summed per customer first. Every level then adds up customers, each of which
    it holds once, so distinct counts stay exact and no level goes back to the sales."""
    rows = filter_positive_revenue(sales).select(
        F.date_format(utc_day("timestamp"), "yyyy-MM").alias("month"),
        "product_id",
        "customer_id",
        "transaction_id",
        F.col("revenue").cast("double").alias("revenue"),
        columns.profit().cast("double").alias("profit"),
    )
    measures = {"revenue": "total_revenue", "profit": "total_profit", "n": "transaction_count"}
    keys = ("month", "product_id", "customer_id")
    base = dealt_by(rows, *keys).groupBy(*keys)
    base = base.agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.count("transaction_id").alias("n"))
    month, product, customer = (F.col(c) for c in keys)
    levels = base.groupingSets([[month, product, customer], [month, customer], [product, customer], [customer]], month, product, customer)
    levels = levels.agg(F.grouping("month").alias("no_month"), F.grouping("product_id").alias("no_product"), *(F.sum(c).alias(c) for c in measures))
    found = levels.groupBy("no_month", "no_product", "month", "product_id").agg(
        *(F.sum(c).alias(name) for c, name in measures.items()), F.count("customer_id").alias("unique_customers")
    )
    level = F.when(F.col("no_month") + F.col("no_product") == 2, "total").when(F.col("no_month") == 1, "product")
    level = level.when(F.col("no_product") == 1, "month").otherwise("month_product")
    return found.select(level.alias("level"), "month", "product_id", *measures.values(), "unique_customers")


def demand_forecast(sales: DataFrame, first_day: dt.date, days: int = 28, memory_days: float = 100) -> DataFrame:
    """How many sales of each product to expect in the ``days`` from ``first_day`` on, and how many there were.

    The forecast is the product's average daily sales before ``first_day``, where a day's weight falls
    by 1/e every ``memory_days``: long enough to even out chance, short enough to follow
    trends. Days without sales count as 0, back to the first sale of any product. Products without an
    earlier sale have no forecast. Later sales change ``actual_sales`` only."""
    if days < 1 or memory_days <= 0:
        raise ValueError("days and memory_days must be positive")
    sold = filter_positive_revenue(sales).where("product_id is not null and timestamp is not null")
    sold = sold.select("product_id", F.datediff(utc_day("timestamp"), F.lit(first_day)).alias("day"))
    history = -(sold.agg(F.min("day")).first()[0] or 0)
    weights = sum(math.exp(-age / memory_days) for age in range(1, history + 1))
    past = F.when(F.col("day") < 0, F.exp(F.col("day") / memory_days))
    found = sold.groupBy("product_id").agg(F.sum(past).alias("weight"), F.count_if(F.col("day").between(0, days - 1)).alias("actual_sales"))
    return found.where("weight is not null").select("product_id", (F.col("weight") * days / (weights or 1.0)).alias("forecast_sales"), "actual_sales")


# Expected results as SQL (DuckDB dialect, over the view txns).
ALSO_BOUGHT_SQL = """
WITH b AS (
    SELECT DISTINCT customer_id, product_id FROM txns
    WHERE revenue > 0 AND NOT isnan(revenue) AND customer_id IS NOT NULL AND product_id IS NOT NULL
), n AS (SELECT product_id, count(*) AS customers FROM b GROUP BY product_id),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers_both
    FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY ALL HAVING count(*) >= 5
)
SELECT p.*, a.customers AS customers_a, c.customers AS customers_b,
       customers_both * (SELECT count(DISTINCT customer_id) FROM b) / (a.customers * c.customers) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
"""

PRICE_CHANGES_SQL = """
WITH s AS (
    SELECT DISTINCT * FROM txns
    WHERE revenue > 0 AND NOT isnan(revenue) AND product_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT transaction_id, product_id, timestamp, revenue, lag(revenue) OVER w AS previous_revenue, lag(timestamp) OVER w AS previous_at,
       revenue::double / lag(revenue) OVER w::double - 1 AS change
FROM s WINDOW w AS (PARTITION BY product_id ORDER BY timestamp, transaction_id NULLS FIRST, customer_id NULLS FIRST,
                    revenue, cost NULLS FIRST, date NULLS FIRST)
"""

SALES_CUBE_SQL = """
WITH s AS (
    SELECT *, strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month FROM txns WHERE revenue > 0 AND NOT isnan(revenue)
)
SELECT CASE grouping(month, product_id) WHEN 0 THEN 'month_product' WHEN 1 THEN 'month' WHEN 2 THEN 'product' ELSE 'total' END AS level,
       month, product_id, sum(revenue::double) AS total_revenue, sum((revenue - cost)::double) AS total_profit,
       count(transaction_id) AS transaction_count, count(DISTINCT customer_id) AS unique_customers
FROM s GROUP BY CUBE (month, product_id) HAVING count(*) > 0
"""

DEMAND_FORECAST_SQL = """
WITH s AS (
    SELECT product_id, (timestamp AT TIME ZONE 'UTC')::date - DATE '2026-12-04' AS day FROM txns
    WHERE revenue > 0 AND NOT isnan(revenue) AND product_id IS NOT NULL AND timestamp IS NOT NULL
), w AS (SELECT sum(exp(-age / 100)) AS total FROM range(1, (SELECT 1 - min(day) FROM s)) AS r(age))
SELECT product_id, 28 * sum(exp(day / 100)) FILTER (day < 0) / (SELECT total FROM w) AS forecast_sales,
       count(*) FILTER (day BETWEEN 0 AND 27) AS actual_sales
FROM s GROUP BY product_id HAVING count(*) FILTER (day < 0) > 0
"""
