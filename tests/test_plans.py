"""Physical plans keep the properties the design relies on."""

import os
import re

import pytest

from ledgerline import queries, session
from ledgerline.operators import aggregates, delta, enrich
from tests.conftest import data_dir


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_daily_metrics_pushes_the_revenue_filter_and_prunes_columns(spark, capsys):
    txns = spark.read.parquet(os.path.join(data_dir("sf0.001"), "txns.parquet"))
    text = plan_text(aggregates.daily_metrics(enrich.enrich_transactions(txns, "2024-01-01")), capsys)
    assert "GreaterThan(revenue,0.0)" in text
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "timestamp" not in scan.split("ReadSchema:")[1]
    assert "PartialMerge" in text or "partial_" in text


def test_upsert_scans_the_stored_table_once(spark, capsys):
    folder = data_dir("sf0.001")
    base = spark.read.parquet(os.path.join(folder, "txns.parquet"))
    delivery = spark.read.parquet(os.path.join(folder, "txns_delta.parquet"))
    text = plan_text(delta.merge_transaction_delta(base, delivery), capsys)
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "txns.parquet" in line]
    assert len(scans) == 1
    assert "LeftAnti" in text


def test_large_deliveries_do_not_sort_the_stored_table(spark, capsys):
    sales = spark.read.parquet(os.path.join(data_dir("sf0.001"), "txns.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small, large = (plan_text(delta.merge_transaction_delta(sales, sales, rows), capsys) for rows in (1000, 5_000_000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in small and "ShuffledHashJoin" in large
    assert "SortMergeJoin" not in small + large


def test_request_batches_pair_no_request_with_every_row(spark, capsys):
    from ledgerline.operators import requests

    folder = data_dir("sf0.001")
    txns = spark.read.parquet(os.path.join(folder, "txns.parquet"))
    log = spark.read.parquet(os.path.join(folder, "report_requests.parquet"))
    enriched = enrich.enrich_transactions(txns, "2024-01-01")
    daily_text = plan_text(requests.daily_report_batch(log, aggregates.daily_metrics(enriched)), capsys)
    product_text = plan_text(requests.product_report_batch(log, aggregates.product_metrics(enriched)), capsys)
    for text in (daily_text, product_text):
        assert "Cartesian" not in text and "NestedLoop" not in text and "collect_list" not in text


def test_top_k_neither_sorts_nor_ranks_its_whole_input(spark, capsys):
    from pyspark.sql import functions as F

    from ledgerline.operators import ranking

    df = spark.range(0, 1000, numPartitions=64)
    text = plan_text(ranking.top_rows(df, 500, [F.col("id").desc()]), capsys)
    assert "TakeOrderedAndProject" in text and "Window" not in text and "+- Sort" not in text


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("sales_cube", ["month", "product_id", "customer_id"]),
        ("customer_visits", ["customer_id", "day"]),
        ("customer_visits", ["customer_id"]),
        ("daily_report", ["date", "name", "id"]),
        ("daily_metrics_without_outliers", ["date", "name", "id"]),
        ("trailing_week_metrics", ["name", "id", "day"]),
        ("trailing_week_metrics", ["name", "id"]),
    ],
)
def test_rows_held_in_memory_are_dealt_to_all_tasks(spark, capsys, name, keys):
    """Adaptive execution may not merge these tasks, and no table of ids is built before the shuffle."""
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")), capsys)
    dealt = r"hashpartitioning\(" + ", ".join(rf"{key}#\d+L?" for key in keys) + r", 8\), REPARTITION_BY_NUM"
    assert re.search(dealt, text)


@pytest.mark.parametrize("name", ["daily_metrics", "daily_metrics_without_outliers", "warehouse_profile"])
def test_tasks_that_hold_rows_in_memory_grow_in_number(spark, capsys, monkeypatch, name):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")), capsys)
    tasks = re.findall(r", (\d+)\), REPARTITION_BY_NUM", text)
    assert tasks and max(map(int, tasks)) > 8


@pytest.mark.parametrize("name", ["pipeline_status", "scheduled_run"])
def test_etl_deals_out_ids_by_the_number_of_sales(spark, monkeypatch, name):
    asked = []
    monkeypatch.setattr(aggregates, "dealt_by", lambda df, *keys, rows=0: asked.append(rows) or session.dealt_by(df, *keys, rows=rows))
    getattr(queries, name)(spark, data_dir("sf0.001")).collect()
    assert asked == [2 * spark.read.parquet(f"{data_dir('sf0.001')}/txns.parquet").count()]
