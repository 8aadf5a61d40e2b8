"""Filling the gaps that skipped or failed daily runs left in the published snapshots."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import DAILY_METRICS_SQL, daily_metrics
from ledgerline.operators.enrich import enrich_transactions, filter_positive_revenue
from ledgerline.operators.ranking import sample_order, sample_rows
from ledgerline.operators.snapshots import DAILY_DATASET, SAMPLE_DATASET, snapshot_objects
from ledgerline.schemas import TRANSACTION_COLUMNS
from ledgerline.session import scratch_path
from ledgerline.sources.parquet import write_table
from ledgerline.sources.publish import snapshot_folder

SAMPLE_SIZE = 100
WRITES_AT_ONCE = 8
REVENUE_COLUMN = {DAILY_DATASET: "total_revenue", SAMPLE_DATASET: "revenue"}


def missing_snapshots(listing: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Each dataset and calendar day without a data file that holds anything."""
    there = snapshot_objects(listing).where(F.col("is_data_file") & (F.col("size_bytes") > 0))
    days = F.sequence(F.lit(first_run), F.lit(last_run)) if first_run <= last_run else F.array().cast("array<date>")
    wanted = listing.sparkSession.range(1).select(F.explode(days.cast("array<string>")).alias("run_date"))
    wanted = wanted.select(F.explode(F.array(*map(F.lit, REVENUE_COLUMN))).alias("dataset"), "run_date")
    return wanted.join(there, ["dataset", "run_date"], "left_anti")


def backfill_snapshots(
    spark: SparkSession, sales: DataFrame, listing: DataFrame, root: str, first_run: dt.date, last_run: dt.date
) -> DataFrame:
    """Publish each missing snapshot under ``root`` as the run of its day would have made it, from
    the sales labelled up to that day, and report what reading it back gives.

    The sales are read once per dataset: the metrics of a day stay the same in every later snapshot,
    and each sample is found among the first rows of every day. What is then written for a
    gap is a few rows per day. Other folders aren't touched, a rerun replaces what
    it wrote, and a snapshot that can't be written fails the run."""
    missing = [tuple(row) for row in missing_snapshots(listing, first_run, last_run).collect()]
    labelled = sales.where("date is not null")
    metrics = write_table(daily_metrics(enrich_transactions(labelled, last_run)), scratch_path(spark, "backfill-metrics"))
    first = F.row_number().over(Window.partitionBy("date").orderBy(*sample_order(TRANSACTION_COLUMNS)))
    heads = filter_positive_revenue(labelled).select(*TRANSACTION_COLUMNS, first.alias("place")).where(F.col("place") <= SAMPLE_SIZE)
    heads = write_table(heads.drop("place"), scratch_path(spark, "backfill-samples"))

    def publish(gap: tuple[str, str]) -> None:
        dataset, day = gap
        rows = (metrics if dataset == DAILY_DATASET else heads).where(F.col("date") <= day)
        if dataset == SAMPLE_DATASET:
            rows = sample_rows(enrich_transactions(rows, dt.date.fromisoformat(day)), SAMPLE_SIZE)
        write_table(rows.coalesce(1), snapshot_folder(root, dataset, day))

    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(publish, missing))
    report = spark.createDataFrame(missing, "dataset string, run_date string")
    found = spark.createDataFrame([], "dataset string, run_date string, n long, revenue double")
    for dataset, revenue in REVENUE_COLUMN.items():
        if folders := [snapshot_folder(root, dataset, day) for name, day in missing if name == dataset]:
            day = F.regexp_extract("_metadata.file_path", r"/([0-9-]{10})/[^/]*$", 1)
            held = spark.read.parquet(*folders).groupBy(F.lit(dataset).alias("dataset"), day.alias("run_date"))
            found = found.unionByName(held.agg(F.count("*").alias("n"), F.sum(F.col(revenue).cast("double")).alias("revenue")))
    return report.join(found, ["dataset", "run_date"], "left").select(
        "dataset", "run_date", F.coalesce("n", F.lit(0)).alias("row_count"), F.coalesce("revenue", F.lit(0.0)).alias("total_revenue")
    )


# Expected result as SQL (DuckDB dialect, over the views txns and landed_files).
BACKFILL_SNAPSHOTS_SQL = f"""
WITH there AS (
    SELECT DISTINCT split_part(object_key, '/', 2) AS dataset, split_part(object_key, '/', 3) AS run_date FROM landed_files
    WHERE size_bytes > 0 AND regexp_full_match(object_key, 'processed-data/[^/]*/[^/]*/[^/._][^/]*\\.parquet')
), wanted AS (
    SELECT dataset, strftime(day, '%Y-%m-%d') AS run_date
    FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS d(day), (VALUES ('daily-metrics'), ('sample-data')) AS n(dataset)
), missing AS (SELECT * FROM wanted ANTI JOIN there USING (dataset, run_date)),
held AS (
    SELECT dataset, run_date, total_revenue FROM missing JOIN ({DAILY_METRICS_SQL}) AS m ON m.date <= run_date AND dataset = 'daily-metrics'
    UNION ALL
    SELECT dataset, run_date, revenue::double FROM (
        SELECT * FROM missing JOIN txns t ON t.date <= run_date AND dataset = 'sample-data' WHERE revenue > 0 AND NOT isnan(revenue)
        QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY transaction_id NULLS FIRST, product_id NULLS FIRST,
            customer_id NULLS FIRST, revenue, cost NULLS FIRST, timestamp NULLS FIRST, date) <= 100)
)
SELECT dataset, run_date, count(total_revenue) AS row_count, coalesce(sum(total_revenue), 0) AS total_revenue
FROM missing LEFT JOIN held USING (dataset, run_date) GROUP BY dataset, run_date
"""
