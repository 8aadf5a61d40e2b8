import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import aggregates, enrich, ranking
from ledgerline.operators.filters import conform_schema, filter_min_revenue
from ledgerline.plans import reports
from ledgerline.schemas import DAILY_METRICS_SCHEMA
from tests.edge_rows import EDGE_ROWS, edge_frame, ts


def daily_of(spark, rows=None):
    return aggregates.daily_metrics(enrich.enrich_transactions(edge_frame(spark, rows)))


def test_latest_days_counts_rows_not_calendar_days(spark):
    got = [r["date"] for r in ranking.latest_days(daily_of(spark), 7).collect()]
    assert got == ["2024-01-03", "2024-01-01"]
    assert ranking.latest_days(daily_of(spark), 0).count() == 0
    with pytest.raises(ValueError):
        ranking.latest_days(daily_of(spark), -1)


def test_null_day_sorts_last(spark):
    rows = EDGE_ROWS + [(8, 1, 1, 5.0, 1.0, ts("2024-01-01"), None)]
    got = [r["date"] for r in ranking.latest_days(daily_of(spark, rows), 3).collect()]
    assert got == ["2024-01-03", "2024-01-01", None]


def test_daily_report_min_revenue_then_days(spark):
    report = reports.daily_report(daily_of(spark), days=1, min_revenue=120)
    rows = report.collect()
    assert [r["date"] for r in rows] == ["2024-01-01"]
    assert rows[0]["records_returned"] == 1
    assert reports.daily_report(daily_of(spark), 3).first()["records_returned"] == 2
    with pytest.raises(ValueError):
        reports.daily_report(daily_of(spark), 7, float("nan"))


def test_filter_min_revenue_zero_is_a_threshold(spark):
    assert filter_min_revenue(daily_of(spark), None).count() == 2
    assert filter_min_revenue(daily_of(spark), 0).count() == 2
    assert filter_min_revenue(daily_of(spark), 90.0).count() == 2
    assert filter_min_revenue(daily_of(spark), 90.5).count() == 1
    with pytest.raises(ValueError):
        filter_min_revenue(daily_of(spark), float("nan"))


def test_top_products_tie_goes_to_smaller_id(spark):
    products = aggregates.product_metrics(enrich.enrich_transactions(edge_frame(spark)))
    got = [r["product_id"] for r in ranking.top_products(products, 10).collect()]
    assert got == [1, 2]
    assert [r["product_id"] for r in ranking.top_products(products, 1).collect()] == [1]
    assert ranking.top_products(products, 0).count() == 0
    with pytest.raises(ValueError):
        ranking.top_products(products, -1)


def test_smoke_parameters(spark):
    assert reports.daily_report(daily_of(spark), 3).count() == 2
    assert reports.product_report(enrich.enrich_transactions(edge_frame(spark)), 3).count() == 2


def test_sample_rows_order_and_bounds(spark):
    enriched = enrich.enrich_transactions(edge_frame(spark))
    assert [r["transaction_id"] for r in ranking.sample_rows(enriched, 100).collect()] == [None, 1, 2, 3]
    assert ranking.sample_rows(enriched, 2).count() == 2
    assert ranking.sample_rows(enriched, 0).count() == 0
    with pytest.raises(ValueError):
        ranking.sample_rows(enriched, -3)


def test_with_position_matches_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id")).repartition(13)
    order = [F.col("k").desc(), F.col("id")]
    got = {r["id"]: r["position"] for r in ranking.with_position(df, order).collect()}
    want = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_conform_schema(spark):
    daily = daily_of(spark).withColumn("extra", F.lit(1)).withColumn("transaction_count", F.col("transaction_count").cast("int"))
    out = conform_schema(daily)
    assert out.schema.simpleString() == DAILY_METRICS_SCHEMA.simpleString()
    with pytest.raises(ValueError):
        conform_schema(daily.drop("unique_customers"))


def test_product_report_sample_scope_uses_sample_only(spark):
    rows = [(i, i % 3, 1, 10.0 + i, 1.0, ts("2024-01-01"), "2024-01-01") for i in range(300)]
    enriched = enrich.enrich_transactions(edge_frame(spark, rows))
    scoped = {r["product_id"]: r["transaction_count"] for r in reports.product_report_sample_scope(enriched, 10).collect()}
    assert sum(scoped.values()) == 100
    same = {r["product_id"]: r["transaction_count"] for r in reports.product_report(enriched, 10, sample=100).collect()}
    assert same == scoped
