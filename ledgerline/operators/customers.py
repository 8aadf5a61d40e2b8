"""Customer behaviour and trends over sale times: segments, retention, trailing
weeks and how late sales arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.enrich import filter_positive_revenue
from ledgerline.operators.ranking import with_position
from ledgerline.session import dealt_by, scratch_root

MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int"))


def _fifths(customers: DataFrame, measure: Column) -> Column:
    """A score from 1 to 5 by the share of customers whose ``measure`` is lower.

    Customers are counted by value before the values are sorted, so a value that most
    of them share is one row. The lowest value of each score, five numbers at most,
    then scores every customer without a join."""
    total = customers.count()
    values = customers.groupBy(measure.alias("value")).agg(F.count("*").alias("n"))
    placed = with_position(values, [F.col("value").asc_nulls_first()], "up_to", amount=F.col("n"))
    score = F.floor((F.col("up_to") - F.col("n")) * 5 / F.lit(total)) + 1
    lowest = placed.where("value is not null").groupBy(score.cast("int").alias("score")).agg(F.min("value").alias("value")).collect()
    return F.array_max(F.array(F.lit(1), *(F.when(measure >= F.lit(row["value"]), F.lit(row["score"])) for row in lowest)))


def customer_segments(sales: DataFrame) -> DataFrame:
    """Each customer's latest sale, sale count and revenue, each scored from 1 to 5 by
    the share of customers with a lower value. Equal values score alike."""
    bought = filter_positive_revenue(sales).where("customer_id is not null")
    customers = bought.groupBy("customer_id").agg(
        F.max("timestamp").alias("last_sale"),
        F.count("transaction_id").alias("transaction_count"),
        F.sum(F.col("revenue").cast("double")).alias("total_revenue"),
    )
    scratch_root(sales.sparkSession)
    customers = customers.checkpoint()
    return customers.select(
        "*",
        _fifths(customers, F.unix_micros("last_sale")).alias("recency_score"),
        _fifths(customers, F.col("transaction_count")).alias("frequency_score"),
        _fifths(customers, F.round("total_revenue", 2)).alias("monetary_score"),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of its customers
    bought, as a number and a share, and for how much."""
    bought = filter_positive_revenue(sales).where("customer_id is not null and timestamp is not null")
    day = utc_day("timestamp")
    months = bought.groupBy("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).agg(
        F.sum(F.col("revenue").cast("double")).alias("revenue")
    )
    months = months.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    cohorts = months.groupBy("first", (F.col("month") - F.col("first")).alias("month_offset")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("total_revenue")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return cohorts.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_revenue",
    )


def _weekly_id_changes(sales: DataFrame, names: dict[str, str]) -> DataFrame:
    """Per day, by how much the number of different ids of the last seven days changes,
    for each id column under its new name."""
    ids = F.array(*(F.struct(F.lit(name).alias("name"), F.col(c).cast("long").alias("id")) for c, name in names.items()))
    seen = dealt_by(sales.select("day", F.inline(ids)).where("id is not null"), "name", "id", "day").distinct()
    visits = Window.partitionBy("name", "id").orderBy("day")
    seen = dealt_by(seen, "name", "id").select(
        "name",
        "day",
        F.coalesce(F.date_diff("day", F.lag("day").over(visits)) > 6, F.lit(True)).alias("comes"),
        F.coalesce(F.date_diff(F.lead("day").over(visits), "day") > 6, F.lit(True)).alias("goes"),
    )
    comes = F.when(F.col("comes"), F.struct("day", F.lit(1).alias("change")))
    goes = F.when(F.col("goes"), F.struct(F.date_add("day", 7).alias("day"), F.lit(-1).alias("change")))
    changes = seen.select("name", F.inline(F.array_compact(F.array(comes, goes))))
    return changes.groupBy("day").agg(*(F.sum(F.when(F.col("name") == n, F.col("change"))).alias(n) for n in names.values()))


def trailing_week_metrics(sales: DataFrame) -> DataFrame:
    """For every calendar day, the metrics of the seven days ending on it and the
    change of revenue against the seven before.

    Distinct ids can't be added up over days. So an id adds one on the day it appears and
    takes it off again when seven days have passed without it; the sum of these
    changes up to a day is its number of ids. Windows over all days have one row each."""
    bought = filter_positive_revenue(sales).where("timestamp is not null").withColumn("day", utc_day("timestamp"))
    daily = bought.groupBy("day").agg(F.sum(F.col("revenue").cast("double")).alias("revenue"), F.count("transaction_id").alias("n"))
    days = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    out = days.select(F.explode(F.sequence("a", "b")).alias("day")).join(daily, "day", "left")
    week = Window.orderBy("day").rowsBetween(-6, 0)
    out = out.select(
        "day",
        F.coalesce(F.sum("revenue").over(week), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("n").over(week), F.lit(0)).alias("transaction_count"),
    )
    changes = _weekly_id_changes(bought, {"product_id": "unique_products", "customer_id": "unique_customers"})
    out = out.join(changes, "day", "left")
    order = Window.orderBy("day")
    before = F.when(F.row_number().over(order) > 13, F.lag("total_revenue", 7).over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("unique_products", "unique_customers")]
    change = F.try_divide("total_revenue", before) - 1
    return out.select("day", "total_revenue", "transaction_count", *counts, change.alias("revenue_change"))


def sale_lateness(arrivals: DataFrame) -> DataFrame:
    """Per UTC day of sale, how many seconds after the sale its first record arrived:
    median, 99th percentile and maximum, and how many missed the day itself.

    A histogram tells which range of delays holds a day's percentiles, each range about 1%
    wide. Only the delays inside those ranges are then sorted, so no task gets a day."""
    first = arrivals.where("transaction_id is not null").groupBy("transaction_id")
    first = first.agg(F.min(F.struct("arrived_at", "arrival_no", "timestamp")).alias("first")).select("first.*").where("timestamp is not null")
    delay = F.unix_micros("arrived_at") - F.unix_micros("timestamp")
    scratch_root(arrivals.sparkSession)
    first = first.select(
        utc_day("timestamp").alias("sale_day"),
        (utc_day("arrived_at") > utc_day("timestamp")).alias("missed"),
        delay.alias("delay"),
        (F.signum(delay) * F.floor(F.log2(F.abs(delay) + 1) * 64)).cast("int").alias("range"),
    ).checkpoint()

    ranges = first.groupBy("sale_day", "range").agg(
        F.count("*").alias("n"), F.max("delay").alias("longest"), F.count_if("missed").alias("missed")
    )
    day = Window.partitionBy("sale_day")
    ranges = ranges.withColumn("sales", F.sum("n").over(day)).withColumn("up_to", F.sum("n").over(day.orderBy("range")))
    before = F.col("up_to") - F.col("n")

    def holds(percent: int) -> Column:
        return (F.col("up_to") * 100 >= F.col("sales") * percent) & (before * 100 < F.col("sales") * percent)

    inside = first.join(ranges.where(holds(50) | holds(99)).select("sale_day", "range", "sales", before.alias("before")), ["sale_day", "range"])
    inside = inside.groupBy("sale_day", "range", "sales", "before", "delay").agg(F.count("*").alias("n"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("sale_day", "range").orderBy("delay"))
    inside = inside.select("sale_day", "sales", "delay", reached.alias("reached"))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("sales") * percent, F.col("delay"))) / 1e6

    percentiles = inside.groupBy("sale_day").agg(percentile(50).alias("median_delay"), percentile(99).alias("p99_delay"))
    totals = ranges.groupBy("sale_day").agg(
        F.sum("n").alias("sales"), (F.max("longest") / 1e6).alias("max_delay"), F.sum("missed").alias("missed_sales")
    )
    return totals.join(percentiles, "sale_day").select("sale_day", "sales", "median_delay", "p99_delay", "max_delay", "missed_sales")


# Expected results as SQL (DuckDB dialect, over views txns and sale_arrivals).
CUSTOMER_SEGMENTS_SQL = """
WITH c AS (
    SELECT customer_id, max(timestamp) AS last_sale, count(transaction_id) AS transaction_count,
           sum(revenue::double) AS total_revenue
    FROM txns WHERE revenue > 0 AND NOT isnan(revenue) AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_sale NULLS FIRST) - 1) // count(*) OVER ())::int AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // count(*) OVER ())::int AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(total_revenue, 2)) - 1) // count(*) OVER ())::int AS monetary_score
FROM c
"""

COHORT_RETENTION_SQL = """
WITH s AS (
    SELECT customer_id, revenue::double AS revenue, date_trunc('month', timestamp AT TIME ZONE 'UTC') AS month
    FROM txns WHERE revenue > 0 AND NOT isnan(revenue) AND customer_id IS NOT NULL AND timestamp IS NOT NULL
), f AS (SELECT customer_id, min(month) AS first FROM s GROUP BY customer_id),
n AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, date_diff('month', first, month)::int AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(revenue) AS total_revenue
FROM s JOIN f USING (customer_id) JOIN n USING (first) GROUP BY first, month, cohort_size
"""

TRAILING_WEEK_METRICS_SQL = """
WITH s AS (
    SELECT *, (timestamp AT TIME ZONE 'UTC')::date AS d FROM txns
    WHERE revenue > 0 AND NOT isnan(revenue) AND timestamp IS NOT NULL
), days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::date AS day FROM s),
w AS (
    SELECT day, coalesce(sum(revenue::double), 0) AS total_revenue, count(transaction_id) AS transaction_count,
           count(DISTINCT product_id) AS unique_products, count(DISTINCT customer_id) AS unique_customers
    FROM days LEFT JOIN s ON d BETWEEN day - 6 AND day GROUP BY day
)
SELECT *, CASE WHEN row_number() OVER (ORDER BY day) > 13
               THEN total_revenue / nullif(lag(total_revenue, 7) OVER (ORDER BY day), 0) - 1 END AS revenue_change FROM w
"""

SALE_LATENESS_SQL = """
WITH f AS (
    SELECT * FROM sale_arrivals WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, arrival_no) = 1
), d AS (
    SELECT (timestamp AT TIME ZONE 'UTC')::date AS sale_day, (arrived_at AT TIME ZONE 'UTC')::date AS arrival_day,
           (epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6 AS delay FROM f WHERE timestamp IS NOT NULL
)
SELECT sale_day, count(*) AS sales, quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.99) AS p99_delay,
       max(delay) AS max_delay, count(*) FILTER (arrival_day > sale_day) AS missed_sales
FROM d GROUP BY sale_day
"""
