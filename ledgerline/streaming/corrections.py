"""Sale records that arrive again, matched to their first arrival while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import ARRIVAL_SCHEMA, TRANSACTION_COLUMNS
from ledgerline.streaming.sources import read_sales_stream, run_to_completion


def match_repeats(arrivals: DataFrame, within: str = "14 days", lateness: str = "1 day") -> DataFrame:
    """Each arrival ``again`` of an id with each ``first`` one up to ``within`` before it,
    from a stream of arrivals.

    The stream is joined with itself. An arrival leaves the state once the watermark,
    ``lateness`` behind the newest arrival, has passed the time in which it can be matched."""
    timed = arrivals.where("transaction_id is not null").withWatermark("arrived_at", lateness)
    record = F.struct("arrival_no", *TRANSACTION_COLUMNS)
    first = timed.select(F.col("transaction_id").alias("first_id"), F.col("arrived_at").alias("first_at"), record.alias("first"))
    again = timed.select("transaction_id", F.col("arrived_at").alias("again_at"), record.alias("again"))
    return first.join(
        again,
        F.expr(f"first_id = transaction_id and first.arrival_no < again.arrival_no and again_at >= first_at "
               f"and again_at <= first_at + interval {within}"),
    ).drop("first_id")


def corrections(repeats: DataFrame) -> DataFrame:
    """The repeats that differ from the earliest arrival they were matched to, and by how much
    they changed revenue and cost. Records sent again unchanged are left out."""
    matched = repeats.groupBy("transaction_id", "again.arrival_no").agg(
        F.min(F.struct("first_at", "first")).alias("old"), F.first("again_at").alias("again_at"), F.first("again").alias("again")
    )
    changed = [~F.col(f"again.{c}").eqNullSafe(F.col(f"old.first.{c}")) for c in TRANSACTION_COLUMNS[1:]]
    return matched.where(F.array_contains(F.array(*changed), True)).select(
        "transaction_id",
        "arrival_no",
        F.col("old.first_at").alias("first_at"),
        F.col("again_at").alias("corrected_at"),
        *(F.col(f"{side}.{c}").alias(f"{name}_{c}") for c in ("revenue", "cost") for side, name in (("old.first", "first"), ("again", "corrected"))),
    )


def stream_match_corrections(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, within: str = "14 days", lateness: str = "1 day"
) -> DataFrame:
    """Match the arrivals landing in ``landing_dir`` and return the corrections found so far.
    Matches are appended to ``output_dir`` exactly once; a restart goes on where the last run ended."""
    stream = read_sales_stream(spark, landing_dir, schema=ARRIVAL_SCHEMA)
    run_to_completion(
        match_repeats(stream, within, lateness)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return corrections(spark.read.parquet(output_dir))


# Expected result as SQL (DuckDB dialect, over the view sale_arrivals).
MATCH_CORRECTIONS_SQL = """
WITH m AS (
    SELECT b.*, a AS old FROM sale_arrivals a JOIN sale_arrivals b ON a.transaction_id = b.transaction_id
        AND a.arrival_no < b.arrival_no AND b.arrived_at BETWEEN a.arrived_at AND a.arrived_at + INTERVAL 14 DAY
    QUALIFY row_number() OVER (PARTITION BY b.arrival_no ORDER BY a.arrived_at, a.arrival_no) = 1
)
SELECT transaction_id, arrival_no, old.arrived_at AS first_at, arrived_at AS corrected_at, old.revenue AS first_revenue,
       revenue AS corrected_revenue, old.cost AS first_cost, cost AS corrected_cost
FROM m WHERE (product_id, customer_id, revenue, cost, timestamp, date)
    IS DISTINCT FROM (old.product_id, old.customer_id, old.revenue, old.cost, old.timestamp, old.date)
"""
