"""Later deliveries of sale records: upsert, affected days and the incremental
refresh of the daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import DAILY_METRICS_OVER_SQL, daily_metrics
from ledgerline.operators.enrich import ENRICHED_OVER_SQL, enrich_transactions
from ledgerline.schemas import DAILY_METRICS_COLUMNS, TRANSACTION_COLUMNS
from ledgerline.session import ROWS_PER_TASK, dealt_by, scratch_root
from ledgerline.sources import versioned


def merge_transaction_delta(base: DataFrame, delta: DataFrame, rows: int | None = None) -> DataFrame:
    """Upsert ``delta`` into ``base``: delivered ids replace every stored row with
    that id, new ids are added, and stored rows with a null id stay.

    One anti-join over one scan of the stored table: a null id never equals a
    delivered id, so the anti-join keeps those rows. When the delivered ids are
    too many to broadcast, tasks hold their share of them in a hash table and the stored
    rows pass by unsorted. That shuffle puts all null ids in one partition;
    adaptive execution splits that skewed partition of the stored side.
    Applying the same delivery twice gives the same rows. ``rows``, about how many
    rows ``delta`` has, saves counting them.
    """
    rows = delta.count() if rows is None else rows
    delivered = dealt_by(delta.select(*TRANSACTION_COLUMNS), "transaction_id", "timestamp", "customer_id", rows=rows).distinct()
    delivered_ids = delta.select("transaction_id").filter(F.col("transaction_id").isNotNull()).distinct()
    delivered_ids = delivered_ids.hint("broadcast" if rows <= ROWS_PER_TASK else "shuffle_hash")
    kept = base.select(*TRANSACTION_COLUMNS).join(delivered_ids, "transaction_id", "left_anti")
    return kept.select(*TRANSACTION_COLUMNS).unionByName(delivered)


def affected_labels(base: DataFrame, delta: DataFrame) -> DataFrame:
    """The distinct day labels a delivery may change: its own labels and those
    of stored rows whose id it delivers (a null label included)."""
    delivered_ids = delta.select("transaction_id").filter(F.col("transaction_id").isNotNull()).distinct()
    touched = (
        base.select("transaction_id", "date")
        .filter(F.col("transaction_id").isNotNull())
        .join(delivered_ids, "transaction_id", "left_semi")
        .select("date")
    )
    return delta.select("date").unionByName(touched).distinct()


def affected_days(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Day labels a delivery may change, with ``in_base`` telling whether the
    label already occurs in the stored table (null counting as a label)."""
    labels = affected_labels(base, delta)
    stored_labels = base.select(F.col("date").alias("_stored_date")).distinct().withColumn("in_base", F.lit(True))
    return labels.join(stored_labels, labels["date"].eqNullSafe(stored_labels["_stored_date"]), "left").select(
        "date", F.coalesce(F.col("in_base"), F.lit(False)).alias("in_base")
    )


def refresh_daily_metrics(stored_daily: DataFrame, base: DataFrame, delta: DataFrame) -> DataFrame:
    """The daily metrics after a delivery, recomputing only the affected days.

    Distinct counts cannot be added, so each affected day is recomputed from all
    of its merged rows; other days keep their stored rows. A day left with no
    positive-revenue sale disappears. ``base`` is read twice: its ids and labels to
    find the affected days, which are saved, then the rows of those days.
    """
    scratch_root(base.sparkSession)
    days = affected_labels(base, delta).select(F.col("date").alias("_day")).checkpoint()
    stored_rows = base.join(days, base["date"].eqNullSafe(days["_day"]), "left_semi")
    recomputed = daily_metrics(enrich_transactions(merge_transaction_delta(stored_rows, delta)))
    kept = stored_daily.join(days, stored_daily["date"].eqNullSafe(days["_day"]), "left_anti")
    return kept.select(*DAILY_METRICS_COLUMNS).unionByName(recomputed)


def upsert_delivery(spark: SparkSession, table_root: str, delivery: DataFrame) -> str:
    """Upsert a delivery into the versioned sales table at ``table_root`` and
    return the new version's folder. Readers keep seeing the previous version
    until the new one commits; applying the same delivery again yields a
    version with the same rows."""
    current = versioned.read_current(spark, table_root)
    return versioned.commit_version(merge_transaction_delta(current, delivery), table_root)


def apply_daily_refresh(spark: SparkSession, metrics_root: str, base: DataFrame, delivery: DataFrame) -> str:
    """Replace the affected days of the versioned daily metrics table at
    ``metrics_root`` and return the new version's folder; other days are copied
    unchanged. ``base`` is the sales table from before the delivery's upsert, since
    the days that its replaced rows leave are affected too."""
    stored = versioned.read_current(spark, metrics_root)
    return versioned.commit_version(refresh_daily_metrics(stored, base, delivery), metrics_root)


def apply_delivery(spark: SparkSession, table_root: str, metrics_root: str, delivery: DataFrame) -> None:
    """Bring the daily metrics and then the sales table up to date with a delivery.
    If it stops in between, applying the same delivery again finishes it."""
    apply_daily_refresh(spark, metrics_root, versioned.read_current(spark, table_root), delivery)
    upsert_delivery(spark, table_root, delivery)


# Expected results as SQL (DuckDB dialect, over views txns and txns_delta).
MERGE_TRANSACTION_DELTA_SQL = """
SELECT * FROM txns t
WHERE t.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM txns_delta d WHERE d.transaction_id = t.transaction_id)
UNION ALL
SELECT DISTINCT * FROM txns_delta
"""

AFFECTED_DAYS_SQL = """
WITH labels AS (
    SELECT date FROM txns_delta
    UNION
    SELECT t.date FROM txns t WHERE t.transaction_id IN (SELECT transaction_id FROM txns_delta)
)
SELECT l.date, EXISTS (SELECT 1 FROM txns t WHERE t.date IS NOT DISTINCT FROM l.date) AS in_base
FROM labels l
"""

DAILY_METRICS_INCREMENTAL_SQL = DAILY_METRICS_OVER_SQL.format(
    enriched=ENRICHED_OVER_SQL.format(source=MERGE_TRANSACTION_DELTA_SQL)
)
