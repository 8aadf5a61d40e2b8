"""Locating the warehouse tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import join_path

TABLE_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` inside ``data_dir``."""
    return join_path(data_dir, name + TABLE_SUFFIX)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
