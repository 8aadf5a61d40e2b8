"""Enriched sales stored by day, so that reports and reruns read only the days they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import ENRICHED_COLUMNS

PARTITION = "day"
LONGEST_NAME = 60


def day_folder(date: Column) -> Column:
    """The partition of a day label. Null and empty labels have partitions of their
    own, and very long ones are named by their hash, as folder names are limited."""
    name = F.when(F.length(date) > LONGEST_NAME, F.concat(F.lit("h"), F.sha1(date.cast("binary")))).otherwise(F.concat(F.lit("v"), date))
    return F.coalesce(name, F.lit("null"))


def store_sales_by_day(enriched: DataFrame, path: str, days: list[str | None] | None = None) -> None:
    """Write enriched sales under ``path``, one partition per day label.

    The whole folder is replaced, or only the given ``days``. A chosen day without
    sales is emptied: it keeps one row without a processing date, which
    ``read_sales_by_day`` leaves out. The label itself stays a text column in the
    files. Rows are gathered by day before the write, so a day has few files;
    adaptive execution splits a day that is too large for one task.
    """
    rows = enriched.select(*ENRICHED_COLUMNS)
    mode = "static"
    if days is not None:
        chosen = enriched.sparkSession.createDataFrame([(d,) for d in set(days)], "chosen string")
        same = F.col("date").eqNullSafe(F.col("chosen"))
        rows, mode = rows.join(chosen, same, "left_semi"), "dynamic"
        emptied = chosen.join(rows.select("date"), same, "left_anti").select(F.col("chosen").alias("date"))
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    rows = rows.withColumn(PARTITION, day_folder(F.col("date"))).hint("rebalance", F.col(PARTITION))
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(PARTITION).parquet(path, compression="snappy")


def read_sales_by_day(spark: SparkSession, path: str, days: list[str | None] | None = None) -> DataFrame:
    """The stored sales, or those of the given ``days`` only, read from their partitions."""
    stored = spark.read.parquet(path).where("processing_date is not null")
    if days is not None:
        labels = [F.lit(d).cast("string") for d in days]
        in_folder = F.col(PARTITION).isin([day_folder(d) for d in labels]) if labels else F.lit(False)
        stored = stored.where(in_folder)
    return stored.select(*ENRICHED_COLUMNS)


def day_totals(sales: DataFrame) -> DataFrame:
    """What each stored day holds: its rows, revenue and profit."""
    return sales.groupBy("date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("revenue").cast("double")).alias("total_revenue"),
        F.sum(F.col("profit").cast("double")).alias("total_profit"),
    )
