"""Ordering, top-k and global row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import DAILY_METRICS_SQL, PRODUCT_METRICS_SQL
from ledgerline.operators.enrich import ENRICH_TRANSACTIONS_SQL
from ledgerline.session import scratch_root


def check_limit(n, name: str = "n") -> int:
    """Validate a row limit: a non-negative integer."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"{name} must be an integer, got {n!r}")
    if n < 0:
        raise ValueError(f"{name} must not be negative, got {n}")
    return n


ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", amount: Column | None = None) -> DataFrame:
    """Add a 1-based position in ``order``, computed without a single-task window.
    With ``amount`` the position is the sum of that whole number over the rows up
    to and including this one.

    The rows are range-partitioned and sorted, then checkpointed, which fixes
    each row's partition and its place inside it (and survives executor loss).
    ``monotonically_increasing_id`` then yields, with no shuffle, the partition
    index and the row's index within it; a partition's offset is the count of
    rows in the partitions before it, from a table of one row per partition.
    Rows equal in ``order`` get distinct positions in an arbitrary but fixed
    order.
    """
    scratch_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_rows.withColumn("_ll_id", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_ll_id"), ROW_BITS).alias("_ll_part"),
        (F.col("_ll_id") - F.shiftleft(F.shiftright(F.col("_ll_id"), ROW_BITS), ROW_BITS) + 1).alias("_ll_local"),
    )
    if amount is not None:
        so_far = Window.partitionBy("_ll_part").orderBy("_ll_id").rowsBetween(Window.unboundedPreceding, 0)
        tagged = tagged.withColumn("_ll_local", F.coalesce(F.sum(amount).over(so_far), F.lit(0)))
    sizes = tagged.groupBy("_ll_part").agg(F.max("_ll_local").alias("_ll_rows"))
    offsets = sizes.select(
        "_ll_part",
        F.coalesce(
            F.sum("_ll_rows").over(Window.orderBy("_ll_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_ll_offset"),
    )
    # One row per partition: a bounded broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_ll_part")
        .withColumn(name, F.col("_ll_offset") + F.col("_ll_local"))
        .drop("_ll_id", "_ll_part", "_ll_local", "_ll_offset")
    )


def top_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, returned in that order.

    Every task keeps its best ``n`` rows in a bounded heap, and one task merges
    them, so the answer's ``n`` rows pass through a single task."""
    check_limit(n)
    return df.orderBy(*order).limit(n)


def newest_days_order(day: str = "date") -> list[Column]:
    """Newest day label first, compared as text; a null label last."""
    return [F.col(day).desc_nulls_last()]


def revenue_rank_order() -> list[Column]:
    """Highest total revenue first, a null total last, ties to the smaller id."""
    return [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]


def latest_days(daily: DataFrame, days: int = 7) -> DataFrame:
    """The ``days`` rows with the greatest day label, newest first. Counts rows,
    not calendar days, so gaps are skipped."""
    check_limit(days, "days")
    return top_rows(daily, days, newest_days_order())


def top_products(products: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by total revenue, ties to the smaller id."""
    check_limit(top_n, "top_n")
    return top_rows(products, top_n, revenue_rank_order())


def sample_order(columns: Sequence[str]) -> list[Column]:
    """Ascending on every column, nulls first: a total order for samples."""
    return [F.col(c).asc_nulls_first() for c in columns]


def sample_rows(enriched: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` enriched rows by transaction id, then every other column;
    a reproducible stand-in for an unordered ``limit``."""
    check_limit(n)
    keys = ["transaction_id", "product_id", "customer_id", "revenue", "cost", "timestamp", "date"]
    rest = [c for c in enriched.columns if c not in keys]
    return top_rows(enriched, n, sample_order([c for c in keys if c in enriched.columns] + rest))


# Expected results as SQL (DuckDB dialect) for the default limits.
SAMPLE_ROWS_SQL = f"""
SELECT * FROM ({ENRICH_TRANSACTIONS_SQL}) AS e
ORDER BY transaction_id ASC NULLS FIRST, product_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
         revenue ASC NULLS FIRST, cost ASC NULLS FIRST, timestamp ASC NULLS FIRST, date ASC NULLS FIRST
LIMIT 100
"""

LATEST_DAYS_SQL = f"SELECT * FROM ({DAILY_METRICS_SQL}) AS d ORDER BY date DESC NULLS LAST LIMIT 7"

TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_METRICS_SQL}) AS p ORDER BY total_revenue DESC NULLS LAST, product_id ASC LIMIT 10
"""
