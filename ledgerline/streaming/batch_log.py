"""Micro-batches on their way into a versioned table.

Rewriting a large table for every micro-batch would cost its whole size each
time. So a micro-batch only writes its own rows, to ``<table>/_batches/batch=<id>``,
replacing the folder if it is replayed. When the stream has caught up, all batches
that the current version lacks are merged into the next one in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import join_path
from ledgerline.sources import files, versioned
from ledgerline.streaming.sources import read_sales_stream, run_to_completion

FOLDER = "_batches"
BATCH = "batch"


def newer_batches(spark: SparkSession, table_root: str, schema: T.StructType, after: int) -> tuple[DataFrame, int]:
    """The logged rows of all batches after ``after``, with their ``batch``, and the last batch's id."""
    root = join_path(table_root, FOLDER)
    last = max((int(name.removeprefix(f"{BATCH}=")) for name in files.child_folders(spark, root)), default=after)
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if last <= after:
        return spark.createDataFrame([], schema), after
    return spark.read.schema(schema).parquet(root).where(F.col(BATCH) > after), last


def feed_table(
    spark: SparkSession,
    table_root: str,
    landing_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in all files that have landed, then commit ``merge(stored, newer)`` as the
    table's next version and return the current one. ``stored`` is None for a new table.

    A stopped run goes on from its checkpoint, and batches that it logged but did
    not merge are merged then. Batch ids count per checkpoint, so a table that
    already holds batches refuses a new one.
    """
    known = versioned.current_version(spark, table_root)
    if known and known.batch != versioned.NO_BATCH and not files.exists(spark, checkpoint_dir):
        raise ValueError(f"{table_root} holds batches of another stream; continue with that stream's checkpoint")

    def log(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(table_root, FOLDER, f"{BATCH}={batch_id}"))

    stream = read_sales_stream(spark, landing_dir, max_files_per_trigger, schema)
    run_to_completion(stream.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint_dir))
    newer, last = newer_batches(spark, table_root, schema, known.batch if known else versioned.NO_BATCH)
    if known is None or last > known.batch:
        stored = spark.read.parquet(known.path) if known else None
        versioned.commit_version(merge(stored, newer), table_root, batch=last)
    return versioned.read_current(spark, table_root)
