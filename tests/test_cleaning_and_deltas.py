import os
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators import aggregates, cleaning, delta, enrich
from tests.conftest import data_dir
from tests.cleaning_rows import BASE, DELIVERY
from tests.edge_rows import edge_frame, ts
from tests.frames import assert_same_rows, rows_of_spark

def as_keys(rows):
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows)


def test_dedup_collapses_exact_copies_and_nan(spark):
    deduped = cleaning.dedup_transactions(edge_frame(spark, BASE))
    assert deduped.count() == 6
    assert cleaning.dedup_transactions(deduped).count() == 6


def test_conflicts_match_brute_force(spark):
    got = {r["transaction_id"]: (r["row_count"], r["versions"]) for r in cleaning.transaction_id_conflicts(edge_frame(spark, BASE)).collect()}
    assert got == {1: (3, 2)}


def test_quarantine_reasons_and_tables(spark, scratch):
    rows = BASE + [(7, 7, 7, 3.0, 1.0, ts("2024-01-07", 23), "2024-01-08"), (8, 8, 8, 0.0, 1.0, ts("2024-01-07"), None)]
    tagged = {(r["transaction_id"], r["date"]): r["reason"] for r in cleaning.tag_invalid_transactions(edge_frame(spark, rows)).collect()}
    assert tagged[(None, "2024-01-04")] == "missing_transaction_id"
    assert tagged[(2, "2024-01-02")] == "revenue_not_positive"
    assert tagged[(5, None)] == "missing_date"
    assert tagged[(3, "2024-01-03")] == "date_mismatch"
    assert tagged[(7, "2024-01-08")] == "date_mismatch"
    assert tagged[(8, None)] == "revenue_not_positive"
    assert tagged[(1, "2024-01-01")] is None
    clean, held = cleaning.quarantine_invalid_transactions(edge_frame(spark, rows), os.path.join(scratch, "split"))
    assert clean.count() == 3 and "reason" not in clean.columns
    assert held.count() == len(rows) - 3 and held.filter(F.col("reason").isNull()).count() == 0
    folders = {n for n in os.listdir(os.path.join(scratch, "split")) if n.startswith("outcome=")}
    assert folders == {"outcome=clean", "outcome=quarantine"}
    only_valid, none_held = cleaning.quarantine_invalid_transactions(edge_frame(spark, rows[:1]), os.path.join(scratch, "one"))
    assert only_valid.count() == 1 and none_held.count() == 0 and "reason" in none_held.columns


def test_merge_replaces_ids_keeps_nulls_and_is_idempotent(spark):
    base, delivery = edge_frame(spark, BASE), edge_frame(spark, DELIVERY)
    merged = delta.merge_transaction_delta(base, delivery)
    got = as_keys(merged.collect())
    want = as_keys([r for r in BASE if r[0] is None or r[0] not in {1, 5, 6}] + [DELIVERY[0], DELIVERY[2], DELIVERY[3]])
    assert got == want
    again = delta.merge_transaction_delta(merged, delivery)
    assert as_keys(again.collect()) == got


def test_affected_days(spark):
    base, delivery = edge_frame(spark, BASE), edge_frame(spark, DELIVERY)
    got = {r["date"]: r["in_base"] for r in delta.affected_days(base, delivery).collect()}
    assert got == {"2024-01-05": False, "2024-01-02": True, "2024-01-06": False, "2024-01-01": True, None: True}


def test_incremental_refresh_equals_full_recompute(spark):
    base, delivery = edge_frame(spark, BASE), edge_frame(spark, DELIVERY)
    stored = aggregates.daily_metrics(enrich.enrich_transactions(base))
    refreshed = delta.refresh_daily_metrics(stored, base, delivery)
    full = aggregates.daily_metrics(enrich.enrich_transactions(delta.merge_transaction_delta(base, delivery)))
    assert_same_rows(rows_of_spark(refreshed), rows_of_spark(full))


def test_delta_laws_on_the_odd_tables(spark):
    folder = data_dir("odd")
    base = spark.read.parquet(os.path.join(folder, "txns.parquet"))
    delivery = spark.read.parquet(os.path.join(folder, "txns_delta.parquet"))
    merged = delta.merge_transaction_delta(base, delivery)
    with_id = base.filter(F.col("transaction_id").isNotNull())
    kept = with_id.join(delivery.select("transaction_id").distinct(), "transaction_id", "left_anti").count() + base.filter(
        F.col("transaction_id").isNull()
    ).count()
    assert merged.count() == kept + delivery.select("transaction_id").distinct().count()
    clean = aggregates.daily_metrics(enrich.enrich_transactions(cleaning.dedup_transactions(base)))
    full = aggregates.daily_metrics(enrich.enrich_transactions(base))
    joined = clean.alias("c").join(full.alias("f"), F.col("c.date").eqNullSafe(F.col("f.date")))
    assert joined.filter("c.transaction_count > f.transaction_count").count() == 0
    assert joined.filter("c.unique_products != f.unique_products OR c.unique_customers != f.unique_customers").count() == 0


def test_revenue_outliers_against_exact_medians(spark):
    rows = [(i, 1, 1, 10.0 + i % 5, 1.0, ts("2024-01-01"), "2024-01-01") for i in range(200)]
    rows += [(900, 1, 1, 120000.0, 1.0, ts("2024-01-01"), "2024-01-01"), (901, 1, 1, 11000.0, 1.0, ts("2024-01-01"), "2024-01-01")]
    rows += [(902, 2, 1, 5.0, 1.0, ts("2024-01-01"), "2024-01-01"), (903, None, 1, 1e9, 1.0, ts("2024-01-01"), "2024-01-01")]
    rows += [(904, 1, 1, float("nan"), 1.0, ts("2024-01-01"), "2024-01-01")]
    got = cleaning.revenue_outliers(edge_frame(spark, rows)).collect()
    assert [r["transaction_id"] for r in got] == [900]
    assert got[0]["median_revenue"] == 12.0 and got[0]["ratio"] == 10000.0
    assert cleaning.revenue_outliers(edge_frame(spark, rows), factor=900).count() == 2


def test_without_outliers_keeps_every_other_row(spark):
    rows = [(i, 1, 1, 10.0 + i % 5, 1.0, ts("2024-01-01"), "2024-01-01") for i in range(200)]
    rows += [(900, 1, 1, 120000.0, 1.0, ts("2024-01-02"), "2024-01-02"), (903, None, 1, 1e9, 1.0, ts("2024-01-01"), "2024-01-01")]
    rows += [(904, 1, 1, -3.0, 1.0, ts("2024-01-01"), "2024-01-01"), (904, 1, 1, -3.0, 1.0, ts("2024-01-01"), "2024-01-01")]
    kept = cleaning.without_revenue_outliers(edge_frame(spark, rows))
    assert kept.count() == len(rows) - 1
    assert kept.filter("transaction_id = 900").count() == 0
    daily = {r["date"] for r in aggregates.daily_metrics(enrich.enrich_transactions(kept)).collect()}
    assert daily == {"2024-01-01"}
