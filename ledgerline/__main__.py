"""Command line for the scheduled jobs and the two reports.

    python -m ledgerline daily-etl --source S --output O --publish P [--fallback F] [--run-date D]
    python -m ledgerline scheduled-run --source S --output O --publish P [--run-date D]
    python -m ledgerline daily-run --source S --output O --publish P [--run-date D]
    python -m ledgerline benchmark --source S
    python -m ledgerline daily-report --metrics M [--days 7] [--min-revenue X]
    python -m ledgerline product-report --source S [--top-n 10] [--sample N]

Paths may be any Hadoop file system or object-store URI. Cluster settings come
from spark-submit or spark-defaults; set ``spark.checkpoint.dir`` to shared
storage there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from ledgerline.operators.enrich import enrich_transactions
from ledgerline.plans import etl, reports
from ledgerline.session import build_session
from ledgerline.sources.parquet import read_transactions


def _today() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description="Sales analytics jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name in ("daily-etl", "scheduled-run", "daily-run"):
        job = jobs.add_parser(name)
        job.add_argument("--source", required=True, help="raw transactions Parquet folder")
        job.add_argument("--output", required=True, help="root for the daily-metrics and sample-data folders")
        job.add_argument("--publish", required=True, help="snapshot root; snapshots go to processed-data/<dataset>/<run date>/")
        job.add_argument("--fallback", help="snapshot root to use when publishing fails")
        job.add_argument("--run-date", default=_today(), help="yyyy-MM-dd, default today (UTC)")
    benchmark = jobs.add_parser("benchmark", help="time the enrichment of every row")
    benchmark.add_argument("--source", required=True, help="raw transactions Parquet folder")
    daily = jobs.add_parser("daily-report")
    daily.add_argument("--metrics", required=True, help="daily metrics Parquet folder")
    daily.add_argument("--days", type=int, default=7)
    daily.add_argument("--min-revenue", type=float)
    products = jobs.add_parser("product-report")
    products.add_argument("--source", required=True, help="raw transactions Parquet folder")
    products.add_argument("--top-n", type=int, default=10)
    products.add_argument("--sample", type=int, help="rank only the first N enriched sales")
    return parser


def _print_rows(df) -> None:
    # Report answers are small (top-k rows); they are printed as JSON lines.
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), default=str))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.job == "daily-etl":
        run = etl.daily_etl(spark, args.source, args.output, args.publish, args.run_date, args.fallback)
        summary = {
            "run_date": run.run_date,
            "raw_rows": run.raw_rows,
            "enriched_rows": run.enriched_rows,
            "daily_rows": run.daily_rows,
            "sample_rows": run.sample_rows,
            "storage_reduction": run.storage_reduction,
            "seconds": run.seconds,
        }
        print(json.dumps(summary))
        _print_rows(run.publication)
    elif args.job == "scheduled-run":
        _print_rows(etl.scheduled_run(spark, args.source, args.output, args.publish, args.run_date, args.fallback))
    elif args.job == "daily-run":
        _print_rows(etl.daily_run(spark, args.source, args.output, args.publish, args.run_date, args.fallback))
    elif args.job == "benchmark":
        result = etl.enrich_benchmark(spark, args.source)
        print(json.dumps({"enriched_rows": result.enriched_rows, "seconds": result.seconds}))
    elif args.job == "daily-report":
        _print_rows(reports.daily_report(spark.read.parquet(args.metrics), args.days, args.min_revenue))
    else:
        enriched = enrich_transactions(read_transactions(spark, args.source))
        _print_rows(reports.product_report(enriched, args.top_n, args.sample))
    return 0


if __name__ == "__main__":
    sys.exit(main())
