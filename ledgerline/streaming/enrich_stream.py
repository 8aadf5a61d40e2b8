"""Continuous enrichment of landing sale files into an append-only table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.enrich import enrich_transactions
from ledgerline.streaming.sources import fixed_run_date, read_sales_stream, run_to_completion


def stream_enrich_transactions(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    as_of: dt.date | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Enrich every sale file landing in ``landing_dir`` and append the rows to
    the Parquet table at ``output_dir``, processing what is available and
    stopping; run it again (on a schedule or after a failure) to continue.

    The file sink commits each micro-batch in its own log together with the
    checkpoint's offsets, so a restart neither loses nor repeats rows. Returns
    the output table as committed so far.
    """
    day = fixed_run_date(as_of)
    enriched = enrich_transactions(read_sales_stream(spark, landing_dir, max_files_per_trigger), day)
    run_to_completion(
        enriched.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return spark.read.parquet(output_dir)
