"""Daily metrics by sale time that close each day after a lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_day
from ledgerline.operators.enrich import enrich_transactions
from ledgerline.streaming.sources import fixed_run_date, read_sales_stream, run_to_completion

# Relative standard deviation of the distinct-count sketches kept in streaming
# state: about 2%, with 4,096 registers per day and column. Every open day's
# sketches are rewritten into the state store each micro-batch, so a finer
# sketch costs state size and batch time.
STREAM_DISTINCT_RSD = 0.02

WATERMARKED_COLUMNS = [
    "date",
    "window_start",
    "window_end",
    "total_revenue",
    "total_profit",
    "avg_profit_margin",
    "transaction_count",
    "unique_products",
    "unique_customers",
]


def watermarked_daily_metrics(enriched_stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Per UTC day of sale time, the daily metrics of a stream of enriched sales.

    The watermark trails the latest sale time seen by ``lateness``; a day is
    emitted once, when the watermark passes its end, and sales for a closed day
    are dropped. State holds only the open days. Distinct counts are
    HyperLogLog++ estimates, the only distinct aggregate a streaming
    aggregation keeps; sales without a timestamp have no day and are skipped.
    """
    day = F.window("timestamp", "1 day")
    return (
        enriched_stream.withWatermark("timestamp", lateness)
        .groupBy(day.alias("window"))
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.avg("profit_margin").alias("avg_profit_margin"),
            F.count("transaction_id").alias("transaction_count"),
            F.approx_count_distinct("product_id", STREAM_DISTINCT_RSD).alias("unique_products"),
            F.approx_count_distinct("customer_id", STREAM_DISTINCT_RSD).alias("unique_customers"),
        )
        .select(
            utc_day(F.col("window.start")).alias("date"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *WATERMARKED_COLUMNS[3:],
        )
    )


def stream_daily_metrics_watermarked(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each closed day's metrics to the Parquet table at ``output_dir``.
    Days still open when the available input ends are emitted by a later run,
    once newer sales move the watermark past them."""
    stream = enrich_transactions(read_sales_stream(spark, landing_dir, max_files_per_trigger), fixed_run_date(None))
    run_to_completion(
        watermarked_daily_metrics(stream, lateness)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return spark.read.parquet(output_dir)
