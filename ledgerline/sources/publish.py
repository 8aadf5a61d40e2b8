"""Publication of dated snapshots under a storage root:
``<root>/processed-data/<dataset>/<run_date>/``.

Executors write the snapshot straight to the root (any Hadoop file system or
object store URI, such as ``s3a://``); nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import join_path
from ledgerline.sources.parquet import write_table

log = logging.getLogger(__name__)

SNAPSHOT_PREFIX = "processed-data"

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def run_date_text(run_date: dt.date | str) -> str:
    """A run date as ``yyyy-MM-dd``."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return run_date.isoformat()


def snapshot_folder(root: str, dataset: str, run_date: dt.date | str) -> str:
    """The folder of one dataset's snapshot for one run day."""
    return join_path(root, SNAPSHOT_PREFIX, dataset, run_date_text(run_date))


def _read_back_count(spark: SparkSession, path: str):
    return spark.read.parquet(path).select(F.count(F.lit(1))).scalar()


def publish_snapshot(
    spark: SparkSession, datasets: dict[str, DataFrame], root: str, run_date: dt.date | str
) -> DataFrame:
    """Write each dataset to its run-date folder under ``root``, replacing that
    folder only, and return one row per dataset with the rows read back."""
    day = run_date_text(run_date)
    rows = None
    for name, df in datasets.items():
        path = snapshot_folder(root, name, day)
        write_table(df, path)
        row = spark.range(1).select(
            F.lit(name).alias("dataset"),
            F.lit(day).alias("run_date"),
            F.lit(path).alias("path"),
            _read_back_count(spark, path).alias("row_count"),
        )
        rows = row if rows is None else rows.unionByName(row)
    if rows is None:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return rows


def publish_with_fallback(
    spark: SparkSession,
    datasets: dict[str, DataFrame],
    root: str,
    fallback_root: str,
    run_date: dt.date | str,
) -> DataFrame:
    """Publish each dataset under ``root``; when that write fails, write it the
    same way under ``fallback_root``. One row per dataset says where it went
    ('remote' or 'fallback'). If both writes fail, the error is raised.

    A failed write is never reported: the reported folder is the one whose
    write committed.
    """
    day = run_date_text(run_date)
    rows = None
    for name, df in datasets.items():
        path = snapshot_folder(root, name, day)
        location = "remote"
        try:
            write_table(df, path)
        except Exception as err:
            log.warning("publishing %s to %s failed (%s); writing to the fallback root", name, path, err)
            path = snapshot_folder(fallback_root, name, day)
            location = "fallback"
            write_table(df, path)
        row = spark.range(1).select(
            F.lit(name).alias("dataset"),
            F.lit(location).alias("location"),
            F.lit(path).alias("path"),
            _read_back_count(spark, path).alias("row_count"),
        )
        rows = row if rows is None else rows.unionByName(row)
    if rows is None:
        schema = "dataset string, location string, path string, row_count long"
        return spark.createDataFrame([], schema)
    return rows
