"""Daily metrics that stay right while sale records are sent again and corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import daily_metrics
from ledgerline.operators.enrich import enrich_transactions
from ledgerline.schemas import ARRIVAL_SCHEMA
from ledgerline.streaming.batch_log import feed_table


def latest_versions(arrivals: DataFrame) -> DataFrame:
    """Of each sale the record that arrived last, ties going to the greater arrival
    number. Records without a sale id can't be matched and all stay."""
    newest = F.max_by(F.struct(*ARRIVAL_SCHEMA.names), F.struct("arrived_at", "arrival_no"))
    known = arrivals.where("transaction_id is not null").groupBy("transaction_id").agg(newest.alias("sale")).select("sale.*")
    return known.unionByName(arrivals.where("transaction_id is null").select(*ARRIVAL_SCHEMA.names))


def stream_corrected_metrics(
    spark: SparkSession,
    table_root: str,
    landing_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take the arrival files in ``landing_dir`` into the versioned table of each sale's
    latest version at ``table_root``, and return the daily metrics over it.

    The version is chosen before any filter, so a cancelled sale counts nowhere and
    one that changed its day counts on the new day only. Files may land in any
    order; a rerun with the same checkpoint continues.
    """

    def merge(stored: DataFrame | None, arrived: DataFrame) -> DataFrame:
        arrived = arrived.select(*ARRIVAL_SCHEMA.names)
        return latest_versions(arrived if stored is None else stored.unionByName(arrived))

    sales = feed_table(spark, table_root, landing_dir, checkpoint_dir, ARRIVAL_SCHEMA, merge, max_files_per_trigger)
    return daily_metrics(enrich_transactions(sales))
