"""Data quality of the ETL's outputs and the pipeline status derived from it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("exists", T.BooleanType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def _condition(err: AnalysisException) -> str | None:
    getter = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return getter() if getter else None


def inspect_dataset(spark: SparkSession, name: str, path: str) -> tuple:
    """(dataset, path, exists, record_count, columns, error) for one output folder.

    The count runs on the executors; only the number returns. A missing folder
    gives ``exists = False``; an unreadable one gives its error.
    """
    try:
        df = spark.read.parquet(path)
        return (name, path, True, df.count(), list(df.columns), None)
    except AnalysisException as err:
        if _condition(err) == "PATH_NOT_FOUND":
            return (name, path, False, None, None, None)
        return (name, path, True, None, None, str(err).splitlines()[0])
    except Exception as err:
        return (name, path, True, None, None, str(err).splitlines()[0] if str(err) else type(err).__name__)


def data_quality_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per named output folder: whether it exists, its row count and
    columns, or the error met reading it."""
    rows = [inspect_dataset(spark, name, path) for name, path in paths.items()]
    return spark.createDataFrame(rows, QUALITY_SCHEMA)


def pipeline_status(report: DataFrame, daily_name: str = "daily_metrics", sample_name: str = "sample_data") -> DataFrame:
    """'completed' when both the daily metrics and the sample exist and read
    without error, else 'no_data'."""
    usable = F.col("exists") & F.col("error").isNull()
    flags = report.agg(
        F.coalesce(F.bool_or(usable & (F.col("dataset") == daily_name)), F.lit(False)).alias("daily_metrics"),
        F.coalesce(F.bool_or(usable & (F.col("dataset") == sample_name)), F.lit(False)).alias("sample_data"),
    )
    return flags.withColumn(
        "etl_status",
        F.when(F.col("daily_metrics") & F.col("sample_data"), F.lit("completed")).otherwise(F.lit("no_data")),
    )


def etl_status(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The pipeline status straight from the output folders: the quality
    report of ``paths`` (keys ``daily_metrics`` and ``sample_data``), reduced to
    one row."""
    return pipeline_status(data_quality_report(spark, paths))


# Expected results as SQL (DuckDB dialect): a run whose two outputs were both written
# reports both present and 'completed'.
PIPELINE_STATUS_SQL = "SELECT true AS daily_metrics, true AS sample_data, 'completed' AS etl_status"
