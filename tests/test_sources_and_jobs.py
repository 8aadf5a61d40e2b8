import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import enrich
from ledgerline.plans import etl, quality
from ledgerline.sources import by_day, parquet, publish
from tests.edge_rows import EDGE_ROWS, edge_frame, ts
from tests.frames import assert_same_rows, rows_of_spark


def test_read_transactions_passes_rows_through(spark, scratch):
    path = os.path.join(scratch, "txns")
    edge_frame(spark, EDGE_ROWS + EDGE_ROWS).write.parquet(path)
    df = parquet.read_transactions(spark, path)
    assert df.count() == 12
    assert [f.name for f in df.schema.fields][0] == "transaction_id"


def test_read_transactions_failures(spark, scratch):
    with pytest.raises(Exception):
        parquet.read_transactions(spark, os.path.join(scratch, "missing"))
    wrong = os.path.join(scratch, "wrong")
    edge_frame(spark).withColumn("revenue", F.col("revenue").cast("double")).write.parquet(wrong)
    with pytest.raises(parquet.SchemaMismatchError):
        parquet.read_transactions(spark, wrong)
    renamed = os.path.join(scratch, "renamed")
    edge_frame(spark).withColumnRenamed("cost", "costs").write.parquet(renamed)
    with pytest.raises(parquet.SchemaMismatchError):
        parquet.read_transactions(spark, renamed)
    corrupt = os.path.join(scratch, "corrupt")
    os.makedirs(corrupt)
    # Deliberately corrupted bytes for the test: not a Parquet file.
    with open(os.path.join(corrupt, "part-00000.parquet"), "wb") as handle:
        handle.write(b"PAR1 this is not parquet at all")
    with pytest.raises(Exception):
        parquet.read_transactions(spark, corrupt).count()


@pytest.mark.parametrize("column", ["transaction_id", "cost", "timestamp", "date"])
def test_read_transactions_rejects_one_file_without_a_column(spark, scratch, column):
    path = os.path.join(scratch, "sales by file")
    edge_frame(spark, EDGE_ROWS).write.parquet(path)
    edge_frame(spark, EDGE_ROWS).withColumn(column, F.lit(None).cast(edge_frame(spark).schema[column].dataType)).write.mode("append").parquet(path)
    assert parquet.read_transactions(spark, path).count() == 2 * len(EDGE_ROWS)
    edge_frame(spark, EDGE_ROWS).drop(column).write.mode("append").parquet(path)
    with pytest.raises(parquet.SchemaMismatchError, match=f"missing column {column}"):
        parquet.read_transactions(spark, path)


def test_read_transactions_empty_table(spark, scratch):
    path = os.path.join(scratch, "empty")
    edge_frame(spark, []).write.parquet(path)
    assert parquet.read_transactions(spark, path).count() == 0


def test_write_table_replaces_and_round_trips(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = EDGE_ROWS + [EDGE_ROWS[0]] + [(9, 9, 9, float("nan"), None, None, None)]
    parquet.write_table(edge_frame(spark, rows), path)
    back = parquet.write_table(edge_frame(spark, rows), path)
    assert back.count() == len(rows)
    assert back.schema == edge_frame(spark).schema
    assert back.filter(F.isnan("revenue")).count() == 1


def test_publish_rerun_replaces_only_its_folder(spark, scratch):
    root = os.path.join(scratch, "store")
    datasets = {"daily-metrics": edge_frame(spark), "sample-data": edge_frame(spark).limit(2)}
    publish.publish_snapshot(spark, datasets, root, "2024-01-01").collect()
    first = set(os.listdir(publish.snapshot_folder(root, "daily-metrics", "2024-01-01")))
    publish.publish_snapshot(spark, datasets, root, dt.date(2024, 1, 2)).collect()
    rows = {r["dataset"]: r for r in publish.publish_snapshot(spark, datasets, root, "2024-01-01").collect()}
    assert rows["daily-metrics"]["row_count"] == 6 and rows["sample-data"]["row_count"] == 2
    assert rows["daily-metrics"]["path"].endswith("processed-data/daily-metrics/2024-01-01")
    again = set(os.listdir(publish.snapshot_folder(root, "daily-metrics", "2024-01-01")))
    assert not (first & again - {"_SUCCESS", "._SUCCESS.crc"})
    assert os.path.isdir(publish.snapshot_folder(root, "sample-data", "2024-01-02"))


def test_publish_with_fallback(spark, scratch):
    blocker = os.path.join(scratch, "not-a-folder")
    with open(blocker, "w") as handle:
        handle.write("a file where the remote root should be")
    fallback = os.path.join(scratch, "fallback")
    rows = {r["dataset"]: r for r in publish.publish_with_fallback(
        spark, {"daily-metrics": edge_frame(spark)}, blocker, fallback, "2024-01-01"
    ).collect()}
    assert rows["daily-metrics"]["location"] == "fallback"
    assert rows["daily-metrics"]["row_count"] == 6
    assert rows["daily-metrics"]["path"].startswith(fallback)
    with pytest.raises(Exception):
        publish.publish_with_fallback(spark, {"daily-metrics": edge_frame(spark)}, blocker, blocker, "2024-01-01")
    ok = publish.publish_with_fallback(spark, {"daily-metrics": edge_frame(spark)}, os.path.join(scratch, "r"), fallback, "2024-01-01")
    assert ok.first()["location"] == "remote"


def test_quality_report_and_status(spark, scratch):
    good = os.path.join(scratch, "good")
    edge_frame(spark).write.parquet(good)
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    report = {r["dataset"]: r for r in quality.data_quality_report(
        spark, {"daily_metrics": good, "sample_data": os.path.join(scratch, "absent"), "other": broken}
    ).collect()}
    assert report["daily_metrics"]["exists"] and report["daily_metrics"]["record_count"] == 6
    assert report["daily_metrics"]["columns"][0] == "transaction_id"
    assert report["sample_data"]["exists"] is False
    assert report["other"]["exists"] and report["other"]["error"]
    status = quality.pipeline_status(quality.data_quality_report(spark, {"daily_metrics": good, "sample_data": good})).first()
    assert status["etl_status"] == "completed"
    status = quality.pipeline_status(quality.data_quality_report(spark, {"daily_metrics": good})).first()
    assert status["etl_status"] == "no_data" and status["sample_data"] is False
    status = quality.etl_status(spark, {"daily_metrics": good, "sample_data": broken}).first()
    assert (status["daily_metrics"], status["sample_data"], status["etl_status"]) == (True, False, "no_data")


def test_daily_etl_and_scheduled_run(spark, scratch):
    source = os.path.join(scratch, "raw")
    edge_frame(spark).write.parquet(source)
    run = etl.daily_etl(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "pub"), "2024-01-09")
    assert run.daily.count() == 2 and run.sample.count() == 4
    assert {r["location"] for r in run.publication.collect()} == {"remote"}
    assert run.storage_reduction == pytest.approx(66.6666666667)
    assert (run.raw_rows, run.enriched_rows, run.daily_rows, run.sample_rows) == (6, 4, 2, 4)
    assert run.sample.select("processing_date").distinct().first()[0] == dt.date(2024, 1, 9)
    summary = etl.scheduled_run(spark, source, os.path.join(scratch, "out2"), os.path.join(scratch, "pub2"), "2024-01-09").first()
    assert (summary["raw_rows"], summary["enriched_rows"], summary["daily_rows"], summary["sample_rows"]) == (6, 4, 2, 4)
    assert summary["status"] == "completed"
    again = etl.scheduled_run(spark, source, os.path.join(scratch, "out2"), os.path.join(scratch, "pub2"), "2024-01-09").first()
    assert again == summary
    with pytest.raises(Exception):
        etl.scheduled_run(spark, os.path.join(scratch, "nothing"), os.path.join(scratch, "o3"), os.path.join(scratch, "p3"), "2024-01-09")


def test_etl_keeps_local_outputs_when_publishing_fails(spark, scratch):
    source = os.path.join(scratch, "raw")
    edge_frame(spark).write.parquet(source)
    blocker = os.path.join(scratch, "blocked")
    with open(blocker, "w") as handle:
        handle.write("a file where the publish root should be")
    run = etl.daily_etl(spark, source, os.path.join(scratch, "out"), blocker, "2024-01-09")
    placed = {r["dataset"]: r for r in run.publication.collect()}
    assert placed["daily-metrics"]["location"] == "local"
    assert placed["daily-metrics"]["path"] == run.daily_path


def test_enrich_benchmark_counts_enriched_rows(spark, scratch):
    source = os.path.join(scratch, "raw")
    edge_frame(spark).write.parquet(source)
    result = etl.enrich_benchmark(spark, source)
    assert result.enriched_rows == 4 and result.seconds >= 0


def test_read_transactions_rejects_a_folder_with_mixed_file_schemas(spark, scratch):
    mixed = os.path.join(scratch, "mixed")
    edge_frame(spark).coalesce(1).write.parquet(os.path.join(mixed, "a"))
    edge_frame(spark).withColumn("revenue", F.col("revenue").cast("double")).coalesce(1).write.parquet(os.path.join(mixed, "b"))
    with pytest.raises(Exception):
        parquet.read_transactions(spark, mixed + "/*").count()
    extra = os.path.join(scratch, "extra")
    edge_frame(spark).coalesce(1).write.parquet(os.path.join(extra, "a"))
    edge_frame(spark).withColumn("note", F.lit("x")).coalesce(1).write.parquet(os.path.join(extra, "b"))
    with pytest.raises(parquet.SchemaMismatchError):
        parquet.read_transactions(spark, extra + "/*")


def test_daily_run_retries_and_fails_with_its_step(spark, scratch, monkeypatch):
    source, out, published = (os.path.join(scratch, p) for p in ("raw", "out", "pub"))
    edge_frame(spark).write.parquet(source)
    tried = []

    def breaks_twice(*args):
        tried.append(args)
        if len(tried) < 3:
            raise OSError("storage is away")
        return whole_etl(*args)

    whole_etl = etl.daily_etl
    monkeypatch.setattr(etl, "daily_etl", breaks_twice)
    rows = etl.daily_run(spark, source, out, published, "2024-01-09").orderBy("step_no").collect()
    assert [tuple(r)[:4] for r in rows] == [("etl", 1, 6, 2), ("benchmark", 2, 6, 4), ("quality", 3, 6, 6)]
    assert len(tried) == 3 and all(r["elapsed_seconds"] > 0 and r["status"] == "completed" for r in rows)
    with pytest.raises(etl.RunFailed, match="etl failed 3 times"):
        etl.daily_run(spark, os.path.join(scratch, "nothing"), out, published, "2024-01-09")


def test_sales_by_day_keep_odd_labels_and_replace_chosen_days(spark, scratch):
    path = os.path.join(scratch, "by-day")
    labels = ["2024-01-01", "2024-01-02", "", None, "null", "a/b=c", "x" * 300]
    rows = [(i, 1, 1, 5.0, 1.0, ts("2024-01-01"), label) for i, label in enumerate(labels)]
    sales = enrich.enrich_transactions(edge_frame(spark, rows + rows), "2024-01-09")
    for _ in range(2):
        by_day.store_sales_by_day(sales, path)
    assert_same_rows(rows_of_spark(by_day.read_sales_by_day(spark, path)), rows_of_spark(sales))
    by_day.store_sales_by_day(sales.where("transaction_id <> 1").distinct(), path, ["2024-01-02", None])
    counts = {r["date"]: r["row_count"] for r in by_day.day_totals(by_day.read_sales_by_day(spark, path)).collect()}
    assert counts == {label: 1 if label is None else 2 for label in labels if label != "2024-01-02"}
    one = by_day.read_sales_by_day(spark, path, ["2024-01-01"])
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().toString()
    assert one.count() == 2 and by_day.read_sales_by_day(spark, path, [None]).count() == 1
