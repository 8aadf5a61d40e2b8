"""Continuous upserts of delivered sale records into the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.delta import merge_transaction_delta
from ledgerline.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from ledgerline.streaming.batch_log import BATCH, feed_table


def newest_deliveries(delivered: DataFrame) -> DataFrame:
    """Of each id the rows of the last batch that delivered it; rows without an id all stay."""
    last = delivered.where("transaction_id is not null").groupBy(F.col("transaction_id").alias("id")).agg(F.max(BATCH).alias("last")).hint("shuffle_hash")
    older = (F.col("transaction_id") == F.col("id")) & (F.col(BATCH) < F.col("last"))
    return delivered.join(last, older, "left_anti").select(*TRANSACTION_COLUMNS)


def stream_merge_delta(
    spark: SparkSession,
    table_root: str,
    delivery_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert every delivery file landing in ``delivery_dir`` into the versioned sales
    table at ``table_root``, and return the updated table.

    Processes what is available and stops; a rerun with the same checkpoint
    continues. Of an id delivered more than once the newest delivery counts.
    """

    def merge(stored: DataFrame | None, delivered: DataFrame) -> DataFrame:
        stored = spark.createDataFrame([], TRANSACTION_SCHEMA) if stored is None else stored
        return merge_transaction_delta(stored, newest_deliveries(delivered), delivered.count())

    return feed_table(spark, table_root, delivery_dir, checkpoint_dir, TRANSACTION_SCHEMA, merge, max_files_per_trigger)
