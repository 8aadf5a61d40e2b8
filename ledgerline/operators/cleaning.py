"""Validation and de-duplication of raw sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_positive_revenue, utc_day
from ledgerline.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from ledgerline.session import join_path
from ledgerline.sources import files

REASON_MISSING_ID = "missing_transaction_id"
REASON_REVENUE = "revenue_not_positive"
REASON_MISSING_DATE = "missing_date"
REASON_DATE_MISMATCH = "date_mismatch"


def dedup_transactions(df: DataFrame) -> DataFrame:
    """Collapse exact repeats (all columns equal, null = null, NaN = NaN) to one row.

    A distinct is a group-by on every column: each map task first removes its
    local repeats, so even one row repeated a billion times shuffles once per
    task. Spark normalises NaN in grouping keys, which makes NaN equal to NaN.
    """
    return df.select(*TRANSACTION_COLUMNS).distinct()


def quarantine_reason():
    """The first validation rule a sale breaks, or null for a valid sale."""
    positive = F.coalesce(is_positive_revenue("revenue"), F.lit(False))
    return (
        F.when(F.col("transaction_id").isNull(), F.lit(REASON_MISSING_ID))
        .when(~positive, F.lit(REASON_REVENUE))
        .when(F.col("date").isNull(), F.lit(REASON_MISSING_DATE))
        .when(
            F.col("timestamp").isNotNull() & (F.col("date") != utc_day("timestamp")),
            F.lit(REASON_DATE_MISMATCH),
        )
    )


def tag_invalid_transactions(df: DataFrame) -> DataFrame:
    """Every sale, unchanged, plus ``reason``: the first rule it breaks, else null."""
    return df.select(*TRANSACTION_COLUMNS, quarantine_reason().alias("reason"))


CLEAN = "clean"
QUARANTINE = "quarantine"


def quarantine_invalid_transactions(df: DataFrame, root: str, compression: str = "snappy") -> tuple[DataFrame, DataFrame]:
    """Split sales into a clean table (valid rows, stored columns) at
    ``<root>/outcome=clean`` and a quarantine table (invalid rows with their
    reason) at ``<root>/outcome=quarantine``, replacing both.

    One scan and one write: the tagged rows are written partitioned by outcome,
    so nothing is cached and the source is read once. Returns both tables read
    back.
    """
    spark = df.sparkSession
    outcome = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    (
        tag_invalid_transactions(df)
        .withColumn("outcome", outcome)
        .write.mode("overwrite")
        .partitionBy("outcome")
        .option("compression", compression)
        .parquet(root)
    )

    empty = spark.createDataFrame([], TRANSACTION_SCHEMA).withColumn("reason", F.lit(None).cast("string"))

    def read_part(name: str, columns: list[str]) -> DataFrame:
        # An outcome without rows writes no folder.
        path = join_path(root, f"outcome={name}")
        source = spark.read.parquet(path) if files.exists(spark, path) else empty
        return source.select(*columns)

    return read_part(CLEAN, TRANSACTION_COLUMNS), read_part(QUARANTINE, TRANSACTION_COLUMNS + ["reason"])


OUTLIER_FACTOR = 1000.0
# Rank accuracy of the median sketch: within 0.1% of the rows of the true median.
MEDIAN_ACCURACY = 1_000


def flag_revenue_outliers(df: DataFrame, factor: float = OUTLIER_FACTOR, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Every sale, plus ``median_revenue`` of its product and ``is_outlier``:
    positive revenue more than ``factor`` times that median.

    Such sales are usually amounts recorded in the wrong unit, and a few of
    them dominate a day's revenue. The median per product is a quantile sketch
    (``percentile_approx``), merged map-side, so a product holding a large share
    of all sales never gathers its values in one task; with a factor of 1000 an
    approximate median changes no verdict but those within a hair of the bound.
    Sales without a product, or without positive revenue, are never outliers.
    """
    if factor <= 0:
        raise ValueError("factor must be positive")
    positive = F.coalesce(is_positive_revenue("revenue"), F.lit(False))
    medians = (
        df.filter(positive & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.percentile_approx("revenue", 0.5, accuracy).cast("double").alias("median_revenue"))
    )
    flagged = df.select(*TRANSACTION_COLUMNS).join(medians, "product_id", "left")
    outlier = positive & F.coalesce(F.col("revenue") > F.lit(factor) * F.col("median_revenue"), F.lit(False))
    return flagged.select(*TRANSACTION_COLUMNS, "median_revenue", outlier.alias("is_outlier"))


def revenue_outliers(df: DataFrame, factor: float = OUTLIER_FACTOR, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """The outlying sales with their product's median revenue and the ratio."""
    return (
        flag_revenue_outliers(df, factor, accuracy)
        .filter(F.col("is_outlier"))
        .select(
            *TRANSACTION_COLUMNS,
            "median_revenue",
            (F.col("revenue").cast("double") / F.col("median_revenue")).alias("ratio"),
        )
    )


def without_revenue_outliers(df: DataFrame, factor: float = OUTLIER_FACTOR, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Every sale except the outlying ones, columns unchanged."""
    return flag_revenue_outliers(df, factor, accuracy).filter(~F.col("is_outlier")).select(*TRANSACTION_COLUMNS)


def transaction_id_conflicts(df: DataFrame) -> DataFrame:
    """Ids delivered as two or more distinct rows, with their row and version counts.

    Two aggregations, each with a map-side partial step: the first collapses
    exact copies per (all columns), the second counts versions per id. A hot id
    therefore never lands in one task as raw rows.
    """
    versions = (
        df.filter(F.col("transaction_id").isNotNull())
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") >= 2)
        .select("transaction_id", "row_count", "versions")
    )


# Expected results as SQL (DuckDB dialect, over a view named txns).
DEDUP_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM txns"

QUARANTINE_REASON_SQL = """
SELECT *,
       CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
            WHEN revenue IS NULL OR isnan(revenue) OR revenue <= 0 THEN 'revenue_not_positive'
            WHEN date IS NULL THEN 'missing_date'
            WHEN timestamp IS NOT NULL
                 AND date <> CAST(CAST(timezone('UTC', timestamp) AS DATE) AS VARCHAR) THEN 'date_mismatch'
       END AS reason
FROM txns
"""

TRANSACTION_ID_CONFLICTS_SQL = """
WITH versions AS (
    SELECT transaction_id, product_id, customer_id, revenue, cost, timestamp, date, COUNT(*) AS copies
    FROM txns WHERE transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT transaction_id, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS versions
FROM versions GROUP BY transaction_id HAVING COUNT(*) >= 2
"""
