"""The ETL job, the scheduled daily run and the enrichment benchmark."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.aggregates import DAILY_METRICS_SQL, daily_metrics, etl_stage_counts
from ledgerline.operators.enrich import ENRICH_TRANSACTIONS_SQL, enrich_transactions
from ledgerline.operators.ranking import sample_rows
from ledgerline.plans.quality import data_quality_report, pipeline_status
from ledgerline.session import join_path
from ledgerline.sources.parquet import read_transactions, write_table
from ledgerline.sources.publish import run_date_text, snapshot_folder

log = logging.getLogger(__name__)

DAILY_DATASET = "daily-metrics"
SAMPLE_DATASET = "sample-data"
SAMPLE_SIZE = 100

PUBLICATION_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


@dataclass
class EtlRun:
    """What one ETL run wrote, where, how many rows each stage has, and how long it took."""

    run_date: str
    daily: DataFrame
    sample: DataFrame
    daily_path: str
    sample_path: str
    publication: DataFrame
    raw_rows: int
    enriched_rows: int
    daily_rows: int
    sample_rows: int
    seconds: float

    @property
    def storage_reduction(self) -> float | None:
        """``(1 - daily rows / raw rows) * 100``; None for an empty source."""
        return None if self.raw_rows == 0 else (1 - self.daily_rows / self.raw_rows) * 100


def _publish(spark, datasets, local_paths, publish_root, run_date, fallback_root):
    placed = []
    for name, df in datasets.items():
        target = snapshot_folder(publish_root, name, run_date)
        try:
            write_table(df, target)
            placed.append((name, "remote", target))
            continue
        except Exception as err:
            log.warning("publishing %s to %s failed: %s", name, target, err)
        if fallback_root is not None:
            target = snapshot_folder(fallback_root, name, run_date)
            write_table(df, target)
            placed.append((name, "fallback", target))
        else:
            placed.append((name, "local", local_paths[name]))
    return spark.createDataFrame(placed, PUBLICATION_SCHEMA)


def daily_etl(
    spark: SparkSession,
    source: str,
    output_root: str,
    publish_root: str,
    run_date: dt.date | str,
    fallback_root: str | None = None,
) -> EtlRun:
    """Read raw sales, enrich them, write the daily metrics and a 100-row sample
    as Snappy Parquet under ``output_root`` (replacing both folders), and
    publish both to ``<publish_root>/processed-data/<dataset>/<run_date>/``.

    The stages' row counts come from a pass over two columns of the source, which
    stays exact when tasks are repeated. Publication copies the written outputs, not a recomputation. When
    it fails, the dataset is written under ``fallback_root`` if given, else it
    stays in the local output folder; ``publication`` reports where each one
    is. Any other failure raises.
    """
    started = time.perf_counter()
    day = run_date_text(run_date)
    raw = read_transactions(spark, source)
    enriched = enrich_transactions(raw, day)
    daily_path = join_path(output_root, DAILY_DATASET)
    sample_path = join_path(output_root, SAMPLE_DATASET)
    daily = write_table(daily_metrics(enriched, rows=raw.count()), daily_path)
    sample = write_table(sample_rows(enriched, SAMPLE_SIZE), sample_path)
    publication = _publish(
        spark,
        {DAILY_DATASET: daily, SAMPLE_DATASET: sample},
        {DAILY_DATASET: daily_path, SAMPLE_DATASET: sample_path},
        publish_root,
        day,
        fallback_root,
    )
    counts = etl_stage_counts(raw).first()
    return EtlRun(
        day,
        daily,
        sample,
        daily_path,
        sample_path,
        publication,
        counts["raw_rows"],
        counts["enriched_rows"],
        counts["daily_rows"],
        min(SAMPLE_SIZE, counts["enriched_rows"]),
        time.perf_counter() - started,
    )


SCHEDULED_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("enriched_rows", T.LongType()),
        T.StructField("daily_rows", T.LongType()),
        T.StructField("sample_rows", T.LongType()),
        T.StructField("storage_reduction", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


class RunFailed(RuntimeError):
    """A scheduled run's outputs do not match what the run should have written."""


def scheduled_run(
    spark: SparkSession,
    source: str,
    output_root: str,
    publish_root: str,
    run_date: dt.date | str,
    fallback_root: str | None = None,
) -> DataFrame:
    """The daily run: the ETL, then the quality report on both outputs and the
    status, summarised in one row. The outputs must exist, read without error
    and hold as many rows as follow from the source (the sample min(100, enriched));
    otherwise the run fails rather than reporting success."""
    run = daily_etl(spark, source, output_root, publish_root, run_date, fallback_root)
    checked = data_quality_report(spark, {"daily_metrics": run.daily_path, "sample_data": run.sample_path})
    report = {r["dataset"]: r for r in checked.collect()}
    problems = [f"{name}: {r['error'] or 'missing'}" for name, r in report.items() if not r["exists"] or r["error"]]
    expected = {"daily_metrics": run.daily_rows, "sample_data": run.sample_rows}
    if not problems:
        problems = [
            f"{name} has {report[name]['record_count']} rows, expected {rows}"
            for name, rows in expected.items()
            if report[name]["record_count"] != rows
        ]
    if problems:
        raise RunFailed("; ".join(problems))
    row = (
        dt.date.fromisoformat(run.run_date),
        run.raw_rows,
        run.enriched_rows,
        report["daily_metrics"]["record_count"],
        report["sample_data"]["record_count"],
        run.storage_reduction,
        pipeline_status(checked).first()["etl_status"],
    )
    return spark.createDataFrame([row], SCHEDULED_RUN_SCHEMA)


def _rows_read(df: DataFrame) -> int:
    """How many rows ``df`` has, every column of every row computed."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return seen.get["rows"]


@dataclass
class BenchmarkResult:
    enriched_rows: int
    seconds: float


def enrich_benchmark(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> BenchmarkResult:
    """Time the full enrichment of every row, derived columns included.

    The enriched rows go to Spark's ``noop`` sink, which evaluates every column
    and discards it, and an observation counts the rows in the same pass; a
    bare ``count()`` would let the optimizer drop profit and margin.
    """
    enriched = enrich_transactions(read_transactions(spark, source), as_of)
    started = time.perf_counter()
    rows = _rows_read(enriched)
    seconds = time.perf_counter() - started
    log.info("enriched %d rows in %.3f s", rows, seconds)
    return BenchmarkResult(rows, seconds)


DAILY_RUN_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("step_no", T.IntegerType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("elapsed_seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def with_retries(name: str, step: Callable[[], tuple[int, int]], retries: int) -> tuple[int, int, float]:
    """The row counts that ``step`` returns and the seconds of its successful attempt.
    Raises RunFailed once it has failed ``retries + 1`` times."""
    for attempt in range(retries + 1):
        started = time.perf_counter()
        try:
            return *step(), time.perf_counter() - started
        except Exception as err:
            log.warning("%s failed, attempt %d of %d: %s", name, attempt + 1, retries + 1, err)
            failure = err
    raise RunFailed(f"{name} failed {retries + 1} times: {failure}") from failure


def daily_run(
    spark: SparkSession,
    source: str,
    output_root: str,
    publish_root: str,
    run_date: dt.date | str,
    fallback_root: str | None = None,
) -> DataFrame:
    """The whole daily schedule, one row per step: the ETL (retried twice), the
    enrichment benchmark and the quality check of both outputs (retried once each).

    A step starts when the one before it has completed; one that keeps failing
    fails the run. The quality check fails when an output is missing or unreadable
    or lacks rows."""
    written: list[EtlRun] = []

    def run_etl() -> tuple[int, int]:
        written.append(daily_etl(spark, source, output_root, publish_root, run_date, fallback_root))
        return written[-1].raw_rows, written[-1].daily_rows

    def run_benchmark() -> tuple[int, int]:
        return written[-1].raw_rows, enrich_benchmark(spark, source, run_date).enriched_rows

    def run_quality() -> tuple[int, int]:
        run = written[-1]
        # Every column is read, so that an unreadable page is found, not only a bad footer.
        found = sum(_rows_read(spark.read.parquet(path)) for path in (run.daily_path, run.sample_path))
        if found != run.daily_rows + run.sample_rows:
            raise RunFailed(f"outputs hold {found} rows, expected {run.daily_rows + run.sample_rows}")
        return run.daily_rows + run.sample_rows, found

    steps = [("etl", run_etl, 2), ("benchmark", run_benchmark, 1), ("quality", run_quality, 1)]
    rows = [(name, number, *with_retries(name, step, retries), "completed") for number, (name, step, retries) in enumerate(steps, 1)]
    return spark.createDataFrame(rows, DAILY_RUN_SCHEMA)


# Expected results as SQL (DuckDB dialect, over a view named txns). The ETL returns the
# daily metrics; the benchmark the number of enriched rows; the scheduled run
# its one summary row, dated today.
DAILY_ETL_SQL = DAILY_METRICS_SQL

ENRICH_BENCHMARK_SQL = f"SELECT COUNT(*) AS enriched_rows FROM ({ENRICH_TRANSACTIONS_SQL}) AS e"

SCHEDULED_RUN_SQL = f"""
WITH counts AS (
    SELECT (SELECT COUNT(*) FROM txns) AS raw_rows,
           (SELECT COUNT(*) FROM ({ENRICH_TRANSACTIONS_SQL}) AS e) AS enriched_rows,
           (SELECT COUNT(*) FROM ({DAILY_METRICS_SQL}) AS d) AS daily_rows
)
SELECT current_date AS run_date, raw_rows, enriched_rows, daily_rows, LEAST(100, enriched_rows) AS sample_rows,
       (1 - CAST(daily_rows AS DOUBLE) / NULLIF(CAST(raw_rows AS DOUBLE), 0)) * 100 AS storage_reduction,
       'completed' AS status
FROM counts
"""
