import datetime as dt
import math

import pytest

from ledgerline.functions.columns import utc_day
from ledgerline.operators import aggregates, enrich
from tests.edge_rows import EDGE_ROWS, edge_frame, ts


def by_date(rows):
    return {r["date"]: r for r in rows}


def test_positive_revenue_drops_zero_negative_null_and_nan(spark):
    rows = EDGE_ROWS + [(6, 4, 13, float("nan"), 1.0, ts("2024-01-05"), "2024-01-05"),
                        (7, 4, 13, None, 1.0, ts("2024-01-05"), "2024-01-05")]
    kept = enrich.filter_positive_revenue(edge_frame(spark, rows)).collect()
    assert sorted(r["transaction_id"] or 0 for r in kept) == [0, 1, 2, 3]


def test_profit_and_margin_types_and_nulls(spark):
    df = enrich.with_profit_margin(edge_frame(spark))
    assert dict(df.dtypes)["profit"] == "float"
    assert dict(df.dtypes)["profit_margin"] == "double"
    rows = {r["transaction_id"]: r for r in df.collect()}
    assert rows[1]["profit_margin"] == 0.5
    assert rows[2]["profit_margin"] == -0.5
    assert rows[3]["profit"] is None and rows[3]["profit_margin"] is None
    assert rows[4]["profit_margin"] is None  # zero revenue, no error under ANSI mode
    assert rows[5]["profit_margin"] == 2.0  # negative revenue is a number like any other


def test_nan_inputs_give_nan(spark):
    df = enrich.with_profit_margin(
        edge_frame(spark, [(1, 1, 1, float("nan"), 1.0, ts("2024-01-01"), "2024-01-01")])
    )
    r = df.first()
    assert math.isnan(r["profit"]) and math.isnan(r["profit_margin"])


def test_daily_metrics_hand_computed(spark):
    daily = by_date(aggregates.daily_metrics(enrich.enrich_transactions(edge_frame(spark))).collect())
    assert set(daily) == {"2024-01-01", "2024-01-03"}
    first = daily["2024-01-01"]
    assert (first["total_revenue"], first["total_profit"], first["avg_profit_margin"]) == (120.0, 40.0, 0.0)
    assert (first["transaction_count"], first["unique_products"], first["unique_customers"]) == (2, 2, 1)
    third = daily["2024-01-03"]
    assert (third["total_revenue"], third["total_profit"], third["avg_profit_margin"]) == (90.0, 5.0, 0.5)
    assert (third["transaction_count"], third["unique_products"], third["unique_customers"]) == (1, 1, 1)


def test_daily_metrics_null_date_is_a_group_and_all_null_profit_is_null(spark):
    rows = [(1, 1, 1, 10.0, None, ts("2024-01-01"), None), (2, 1, 1, 5.0, None, ts("2024-01-01"), None)]
    (only,) = aggregates.daily_metrics(enrich.enrich_transactions(edge_frame(spark, rows))).collect()
    assert only["date"] is None
    assert only["total_revenue"] == 15.0
    assert only["total_profit"] is None and only["avg_profit_margin"] is None


def test_repeated_rows_count_each_time(spark):
    rows = [EDGE_ROWS[0], EDGE_ROWS[0]]
    (only,) = aggregates.daily_metrics(enrich.enrich_transactions(edge_frame(spark, rows))).collect()
    assert only["transaction_count"] == 2 and only["unique_products"] == 1


def test_product_metrics_drop_null_products_and_zero_fill_sums(spark):
    rows = EDGE_ROWS + [(9, 8, 1, 5.0, None, ts("2024-01-01"), "2024-01-01")]
    products = {r["product_id"]: r for r in aggregates.product_metrics(enrich.enrich_transactions(edge_frame(spark, rows))).collect()}
    assert None not in products
    assert products[1]["total_revenue"] == 100.0 and products[2]["total_revenue"] == 100.0
    assert products[8]["total_profit"] == 0.0 and products[8]["avg_profit_margin"] is None
    assert products[2]["transaction_count"] == 2


def test_storage_reduction_and_empty_input(spark):
    raw = edge_frame(spark)
    (r,) = aggregates.storage_reduction(raw).collect()
    assert (r["raw_rows"], r["daily_rows"]) == (6, 2)
    assert r["storage_reduction"] == pytest.approx(66.6666666667)
    empty = edge_frame(spark, [])
    (e,) = aggregates.storage_reduction(empty).collect()
    assert e["raw_rows"] == 0 and e["storage_reduction"] is None
    daily = aggregates.daily_metrics(enrich.enrich_transactions(raw))
    assert tuple(aggregates.storage_reduction(raw, daily).first()) == tuple(r)


def test_estimate_size(spark):
    (r,) = aggregates.estimate_size(edge_frame(spark), 1000).collect()
    assert r["row_count"] == 6 and r["estimated_mib"] == pytest.approx(6000 / 1048576)


def test_stage_counts(spark):
    rows = EDGE_ROWS + [(8, 1, 1, 5.0, 1.0, ts("2024-01-01"), None), (9, 1, 1, -5.0, 1.0, ts("2024-01-01"), "2024-02-02")]
    counts = {r["stage"]: r["row_count"] for r in aggregates.stage_row_counts(edge_frame(spark, rows)).collect()}
    assert counts == {"raw": 8, "enriched": 5, "daily": 3}
    empty = {r["stage"]: r["row_count"] for r in aggregates.stage_row_counts(edge_frame(spark, [])).collect()}
    assert empty == {"raw": 0, "enriched": 0, "daily": 0}


def test_utc_day_ignores_session_time_zone(spark):
    instant = dt.datetime(2025, 3, 4, 23, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,), (None,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Tokyo", "America/Los_Angeles", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(utc_day("ts")).collect()] == ["2025-03-04", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_processing_date_literal_and_default(spark):
    df = enrich.with_processing_date(edge_frame(spark), "2024-02-01")
    assert {r["processing_date"] for r in df.collect()} == {dt.date(2024, 2, 1)}
    assert enrich.with_processing_date(edge_frame(spark)).select("processing_date").distinct().count() == 1


def test_approx_distinct_within_bounds(spark):
    rows = [(i, i % 700, i % 1900, 10.0, 1.0, ts("2024-01-01"), "2024-01-01") for i in range(20000)]
    rows += [(1, 1, 1, 10.0, 1.0, ts("2024-01-02"), "2024-01-02")]
    got = by_date(aggregates.daily_metrics_approx(enrich.enrich_transactions(edge_frame(spark, rows))).collect())
    assert abs(got["2024-01-01"]["unique_products"] - 700) <= 35
    assert abs(got["2024-01-01"]["unique_customers"] - 1900) <= 95
    assert got["2024-01-02"]["unique_products"] == 1 and got["2024-01-02"]["unique_customers"] == 1


def test_approx_distinct_is_exact_on_small_days(spark):
    from pyspark.sql import functions as F

    sales = spark.range(0, 12_000).select(
        (F.col("id") % 2000).cast("string").alias("date"), F.lit(2.0).alias("revenue"), F.lit(1.0).alias("profit"),
        F.lit(0.5).alias("profit_margin"), F.col("id").alias("transaction_id"),
        F.hash("id").alias("product_id"), (F.hash("id") % 100_000_007).alias("customer_id"),
    )
    days = aggregates.daily_metrics_approx(sales)
    assert days.where("unique_products <> 6 or unique_customers <> 6").count() == 0
