"""Named queries over a data folder holding the warehouse tables
(``txns``, ``txns_delta``, ``landed_files``, ``report_requests``, ``sale_arrivals``).

Each takes ``(spark, data_dir)`` and returns a DataFrame. Parameters take their
documented defaults; run dates and ``as_of`` are the current UTC date, taken
once per query, whatever the session time zone.
Queries that write (snapshots, versioned tables, ETL outputs) write under a
fresh folder of the session's shared scratch root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import aggregates, audit, cleaning, customers, delta, enrich, products, ranking, requests, revisions, snapshots, visits
from ledgerline.operators.filters import conform_schema as conform_to_schema
from ledgerline.operators.filters import filter_min_revenue as keep_min_revenue
from ledgerline.plans import backfill, etl, quality, reports
from ledgerline.session import join_path, scratch_path
from ledgerline.sources import by_day, parquet, publish
from ledgerline.tables import load, table_path


WAREHOUSE_TABLES = ("txns", "txns_delta", "sale_arrivals", "landed_files", "report_requests")


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "txns")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_transactions(_txns(spark, data_dir), today())


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.daily_metrics(_enriched(spark, data_dir))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.product_metrics(_enriched(spark, data_dir))


# Row steps


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales read under their declared schema; bad input raises."""
    return parquet.read_transactions(spark, table_path(data_dir, "txns"))


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales written as Snappy Parquet to a fresh folder and read back."""
    return parquet.write_table(_txns(spark, data_dir), scratch_path(spark, "write-table"))


def filter_positive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with revenue a number greater than 0."""
    return enrich.filter_positive_revenue(_txns(spark, data_dir))


def with_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with profit, revenue minus cost."""
    return enrich.with_profit(_txns(spark, data_dir))


def with_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with profit and profit margin."""
    return enrich.with_profit_margin(_txns(spark, data_dir))


def with_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its day label set to the UTC day of its timestamp."""
    return enrich.with_date_key(_txns(spark, data_dir))


def with_processing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale stamped with today's UTC date."""
    return enrich.with_processing_date(_txns(spark, data_dir), today())


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL's row step: positive revenue, profit, margin and run date."""
    return _enriched(spark, data_dir)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales with exact repeats collapsed to one row."""
    return cleaning.dedup_transactions(_txns(spark, data_dir))


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the first validation rule it breaks, after writing clean and quarantined rows apart."""
    clean, held = cleaning.quarantine_invalid_transactions(_txns(spark, data_dir), scratch_path(spark, "quarantine"))
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(held)


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales over 1000 times their product's median revenue."""
    return cleaning.revenue_outliers(_txns(spark, data_dir))


def daily_metrics_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics after holding back the revenue outliers."""
    sales = _txns(spark, data_dir)
    kept = cleaning.without_revenue_outliers(sales)
    return aggregates.daily_metrics(enrich.enrich_transactions(kept, today()), rows=sales.count())


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids delivered as two or more different rows."""
    return cleaning.transaction_id_conflicts(_txns(spark, data_dir))


# Aggregates


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, mean margin, sale count and distinct products and customers per day label."""
    return _daily(spark, data_dir)


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct products and customers per day label."""
    return aggregates.daily_distinct_counts(_enriched(spark, data_dir))


def daily_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics with sketch-estimated distinct counts."""
    return aggregates.daily_metrics_approx(_enriched(spark, data_dir))


def daily_metrics_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics after collapsing redelivered copies of sales."""
    deduped = cleaning.dedup_transactions(_txns(spark, data_dir))
    return aggregates.daily_metrics(enrich.enrich_transactions(deduped, today()))


def daily_metrics_utc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics by the UTC day of each sale's timestamp."""
    relabelled = enrich.with_date_key(_txns(spark, data_dir))
    return aggregates.daily_metrics(enrich.enrich_transactions(relabelled, today()))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, sale count and mean margin per product."""
    return _products(spark, data_dir)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the ETL stages: raw, enriched and daily."""
    return aggregates.stage_row_counts(_txns(spark, data_dir))


def storage_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the daily aggregate shrinks the raw rows, in percent."""
    return aggregates.storage_reduction(_txns(spark, data_dir))


def estimate_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncompressed size estimate of the raw sales at 1000 bytes per row."""
    return aggregates.estimate_size(_txns(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics with exactly the response columns and types."""
    return conform_to_schema(_daily(spark, data_dir))


# Top-k and reports


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 enriched sales by id, then the other columns."""
    return ranking.sample_rows(_enriched(spark, data_dir), 100)


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven newest rows of the daily metrics."""
    return ranking.latest_days(_daily(spark, data_dir), 7)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return ranking.top_products(_products(spark, data_dir), 10)


def filter_min_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics with no revenue threshold: every day."""
    return keep_min_revenue(_daily(spark, data_dir), None)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily analytics answer for the default seven days."""
    return reports.daily_report(_daily(spark, data_dir), 7, None)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product analytics answer: top ten products over all enriched sales."""
    return reports.product_report(_enriched(spark, data_dir), 10)


def product_report_sample_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten products over the 100-row enriched sample."""
    return reports.product_report_sample_scope(_enriched(spark, data_dir), 10)


def daily_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged daily request answered at once."""
    return requests.daily_report_batch(load(spark, data_dir, "report_requests"), _daily(spark, data_dir))


def product_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged product request answered at once."""
    return requests.product_report_batch(load(spark, data_dir, "report_requests"), _products(spark, data_dir))


def invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests whose parameters the reports reject, with the reason."""
    return requests.invalid_requests(load(spark, data_dir, "report_requests"))


# Customers and trends


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    return customers.customer_segments(_txns(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month buy again in later months."""
    return customers.cohort_retention(_txns(spark, data_dir))


def trailing_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics of the seven days ending on each calendar day."""
    return customers.trailing_week_metrics(_txns(spark, data_dir))


def sale_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the sales of each day reached the warehouse."""
    return customers.sale_lateness(load(spark, data_dir, "sale_arrivals"))


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales of each customer grouped into visits, 30 idle minutes apart."""
    return visits.customer_visits(_txns(spark, data_dir))


def time_to_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of customers who buy again within each number of days."""
    return visits.time_to_next_purchase(_txns(spark, data_dir))


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least five of the same customers bought, and how unlikely that is by chance."""
    return products.also_bought(_txns(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with what its product was last sold for."""
    return products.price_changes(_txns(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month and product with all subtotals."""
    return products.sales_cube(_txns(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sales of each product in the four weeks from 2026-12-04 on, beside the real ones."""
    return products.demand_forecast(_txns(spark, data_dir), dt.date(2026, 12, 4))


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every column of the warehouse tables."""
    return audit.warehouse_profile({name: load(spark, data_dir, name) for name in WAREHOUSE_TABLES})


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent sales that the stored table lacks, holds in an old version or repeats."""
    return audit.reconcile_sales(_txns(spark, data_dir), load(spark, data_dir, "sale_arrivals"))


def daily_metrics_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's metrics as every later daily run would have seen them."""
    return revisions.daily_metrics_revisions(load(spark, data_dir, "sale_arrivals"))


def store_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched sales stored by day, and what each day holds when read back."""
    path = scratch_path(spark, "sales-by-day")
    by_day.store_sales_by_day(_enriched(spark, data_dir), path)
    return by_day.day_totals(by_day.read_sales_by_day(spark, path))


# Deliveries


def affected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day labels the later delivery may change, and whether each is already stored."""
    return delta.affected_days(_txns(spark, data_dir), load(spark, data_dir, "txns_delta"))


# Snapshots


def _etl_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    enriched = _enriched(spark, data_dir)
    return {
        etl.DAILY_DATASET: aggregates.daily_metrics(enriched),
        etl.SAMPLE_DATASET: ranking.sample_rows(enriched, etl.SAMPLE_SIZE),
    }


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics and the sample published as today's snapshot folders."""
    return publish.publish_snapshot(spark, _etl_outputs(spark, data_dir), scratch_path(spark, "publish"), today())


def publish_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two datasets published with a fallback root, reporting where each went."""
    root = scratch_path(spark, "publish")
    return publish.publish_with_fallback(
        spark, _etl_outputs(spark, data_dir), join_path(root, "remote"), join_path(root, "fallback"), today()
    )


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published folder: data files, bytes, empty files, writes and other files."""
    return snapshots.snapshot_inventory(load(spark, data_dir, "landed_files"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, the newest published folder holding real data."""
    return snapshots.latest_snapshot(load(spark, data_dir, "landed_files"))


def snapshot_rerun_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published folders holding files of more than one write."""
    return snapshots.snapshot_rerun_folders(load(spark, data_dir, "landed_files"))


def stray_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published objects that are not usable data."""
    return snapshots.stray_files(load(spark, data_dir, "landed_files"))


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshots missing from the published listing for 2025 and 2026, made and read back."""
    listing, root = load(spark, data_dir, "landed_files"), scratch_path(spark, "backfill")
    return backfill.backfill_snapshots(spark, _txns(spark, data_dir), listing, root, dt.date(2025, 1, 1), dt.date(2026, 12, 31))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL status of every run day in the published listing."""
    return snapshots.status_history(load(spark, data_dir, "landed_files"))


# Jobs


def daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL job into fresh folders; returns the daily metrics it wrote."""
    root = scratch_path(spark, "daily-etl")
    run = etl.daily_etl(spark, table_path(data_dir, "txns"), join_path(root, "out"), join_path(root, "published"), today())
    return run.daily


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run (ETL, quality check, status) summarised in one row."""
    root = scratch_path(spark, "scheduled-run")
    return etl.scheduled_run(
        spark, table_path(data_dir, "txns"), join_path(root, "out"), join_path(root, "published"), today()
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily schedule (ETL, benchmark, quality check), one row per step."""
    root = scratch_path(spark, "daily-run")
    return etl.daily_run(spark, table_path(data_dir, "txns"), join_path(root, "out"), join_path(root, "published"), today())


def enrich_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of rows the full enrichment processed."""
    result = etl.enrich_benchmark(spark, table_path(data_dir, "txns"))
    return spark.createDataFrame([(result.enriched_rows,)], "enriched_rows long")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of a fresh ETL run's two outputs."""
    root = scratch_path(spark, "quality")
    run = etl.daily_etl(spark, table_path(data_dir, "txns"), join_path(root, "out"), join_path(root, "published"), today())
    return quality.data_quality_report(spark, {"daily_metrics": run.daily_path, "sample_data": run.sample_path})


def pipeline_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of a fresh ETL run from its output folders."""
    root = scratch_path(spark, "status")
    run = etl.daily_etl(spark, table_path(data_dir, "txns"), join_path(root, "out"), join_path(root, "published"), today())
    return quality.etl_status(spark, {"daily_metrics": run.daily_path, "sample_data": run.sample_path})


# Expected results as SQL (DuckDB dialect) for the queries composed here.
READ_TRANSACTIONS_SQL = "SELECT * FROM txns"

DAILY_METRICS_CLEAN_SQL = aggregates.DAILY_METRICS_OVER_SQL.format(
    enriched=enrich.ENRICHED_OVER_SQL.format(source=cleaning.DEDUP_TRANSACTIONS_SQL)
)

DAILY_METRICS_UTC_DAY_SQL = aggregates.DAILY_METRICS_OVER_SQL.format(
    enriched=enrich.ENRICHED_OVER_SQL.format(source=enrich.WITH_DATE_KEY_SQL)
)

STORE_SALES_BY_DAY_SQL = f"""
SELECT date, COUNT(*) AS row_count, SUM(CAST(revenue AS DOUBLE)) AS total_revenue, SUM(CAST(profit AS DOUBLE)) AS total_profit
FROM ({enrich.ENRICH_TRANSACTIONS_SQL}) AS e GROUP BY date
"""
