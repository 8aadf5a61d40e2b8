"""Synthetic sales for load tests, generated on the executors.

Each column is a uniform draw from a hash of the row id, the seed and the
column, so the same seed gives the same table on any cluster and any number of
partitions, and no data passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_day
from ledgerline.schemas import TRANSACTION_COLUMNS

# Value ranges of the generated columns.
PRODUCTS = 50
CUSTOMERS = 2000
REVENUE_LOW, REVENUE_SPAN = 5.0, 100.0
COST_LOW, COST_SPAN = 3.0, 60.0

_UNIT = float(2**53)


def uniform(seed: int, salt: int, row_id: str = "transaction_id") -> Column:
    """A draw in [0, 1) from a 64-bit hash of the row id, seed and salt."""
    bits = F.pmod(F.xxhash64(F.col(row_id), F.lit(seed), F.lit(salt)), F.lit(2**53))
    return bits.cast("double") / _UNIT


def generate_transactions(
    spark: SparkSession,
    n: int = 1_000_000,
    seed: int = 0,
    start: dt.date | str = "2025-01-01",
    days: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` sales with ids 0..n-1, products 0-49, customers 0-1999, revenue in
    [5, 105) and cost in [3, 63) as floats, and sale times spread uniformly
    over ``days`` days from ``start`` (UTC); ``date`` is the UTC day."""
    if n < 0 or days < 1:
        raise ValueError("n must not be negative and days must be at least 1")
    if isinstance(start, str):
        start = dt.date.fromisoformat(start)
    origin = int(dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc).timestamp())
    ids = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "transaction_id")
    seconds = F.floor(uniform(seed, 5) * (days * 86_400)).cast("long") + F.lit(origin)
    out = ids.select(
        "transaction_id",
        F.floor(uniform(seed, 1) * PRODUCTS).cast("int").alias("product_id"),
        F.floor(uniform(seed, 2) * CUSTOMERS).cast("int").alias("customer_id"),
        (uniform(seed, 3) * REVENUE_SPAN + REVENUE_LOW).cast("float").alias("revenue"),
        (uniform(seed, 4) * COST_SPAN + COST_LOW).cast("float").alias("cost"),
        F.timestamp_seconds(seconds).alias("timestamp"),
    )
    return out.withColumn("date", utc_day("timestamp")).select(*TRANSACTION_COLUMNS)
