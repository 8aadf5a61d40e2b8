import datetime as dt
import os

import pytest

from ledgerline.operators import  enrich
from ledgerline.schemas import ARRIVAL_SCHEMA
from ledgerline.streaming.enrich_stream import stream_enrich_transactions
from ledgerline.streaming.corrected_stream import stream_corrected_metrics
from ledgerline.streaming.corrections import stream_match_corrections
from ledgerline.streaming.watermarked import stream_daily_metrics_watermarked
from tests.edge_rows import EDGE_ROWS, edge_frame, ts
from tests.frames import assert_same_rows, rows_of_spark

LATE = [
    (20, 1, 10, 30.0, 10.0, ts("2024-01-01", 20), "2024-01-01"),
    (21, 7, 19, 40.0, None, ts("2024-01-05"), "2024-01-05"),
    (22, 7, 19, 40.0, 10.0, ts("2024-01-05"), None),
]


def land(spark, rows, folder, name):
    edge_frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_enrich_stream_survives_restart(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    land(spark, EDGE_ROWS, landing, "a")
    first = stream_enrich_transactions(spark, landing + "/*", out, ckpt, as_of="2024-02-01").count()
    land(spark, LATE, landing, "b")
    result = stream_enrich_transactions(spark, landing + "/*", out, ckpt, as_of="2024-02-01", max_files_per_trigger=1)
    expected = enrich.enrich_transactions(edge_frame(spark, EDGE_ROWS + LATE), dt.date(2024, 2, 1))
    assert first == 4
    assert_same_rows(rows_of_spark(result), rows_of_spark(expected))
    again = stream_enrich_transactions(spark, landing + "/*", out, ckpt, as_of="2024-02-01")
    assert again.count() == result.count()


def test_corrected_stream_counts_each_sale_in_its_latest_version(spark, scratch):
    table, landing, ckpt = (os.path.join(scratch, p) for p in ("table", "landing", "ckpt"))

    def arrival(number, day, sale, revenue, label="2024-01-01"):
        return (number, ts(day), sale, 1, 10, revenue, 1.0, ts("2024-01-01"), label)

    def arrive(rows, name):
        spark.createDataFrame(rows, ARRIVAL_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
        found = stream_corrected_metrics(spark, table, landing + "/*", ckpt).collect()
        return {r["date"]: (r["total_revenue"], r["transaction_count"]) for r in found}

    # The later correction of sale 1 lands first.
    assert arrive([arrival(5, "2024-01-05", 1, 9.0), arrival(2, "2024-01-01", None, 4.0)], "a") == {"2024-01-01": (13.0, 1)}
    found = arrive([arrival(1, "2024-01-01", 1, 5.0), arrival(3, "2024-01-01", 2, 7.0), arrival(4, "2024-01-01", 2, 8.0)], "b")
    assert found == {"2024-01-01": (21.0, 2)}
    found = arrive([arrival(6, "2024-01-06", 1, 0.0), arrival(7, "2024-01-06", 2, 8.0, "2024-01-02"), arrival(8, "2024-01-06", None, 1.0, None)], "c")
    assert found == {"2024-01-01": (4.0, 0), "2024-01-02": (8.0, 1), None: (1.0, 0)}


def test_watermark_drops_sales_later_than_the_allowance(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    early = [(i, 1, i, 10.0, 1.0, ts(f"2024-01-{d:02d}"), f"2024-01-{d:02d}") for i, d in enumerate(range(1, 6))]
    land(spark, early, landing, "a")
    stream_daily_metrics_watermarked(spark, landing + "/*", out, ckpt, lateness="1 day")
    # A sale for 2 January arriving after the watermark has passed 3 January.
    land(spark, [(99, 1, 99, 500.0, 1.0, ts("2024-01-02"), "2024-01-02")], landing, "b")
    land(spark, [(100, 1, 100, 10.0, 1.0, ts("2024-01-09"), "2024-01-09")], landing, "c")
    result = stream_daily_metrics_watermarked(spark, landing + "/*", out, ckpt, lateness="1 day", max_files_per_trigger=1)
    by_day = {r["date"]: r for r in result.collect()}
    assert by_day["2024-01-02"]["total_revenue"] == 10.0
    assert "2024-01-09" not in by_day
    assert by_day["2024-01-01"]["unique_customers"] == 1


def test_corrections_are_matched_to_the_first_arrival_across_restarts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))

    def arrive(name, *rows):
        sold = ts("2024-01-01")
        rows = [(n, ts(f"2024-01-{day:02}"), i, 1, 2, revenue, 1.0, sold, "2024-01-01") for n, day, i, revenue in rows]
        spark.createDataFrame(rows, ARRIVAL_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
        return stream_match_corrections(spark, landing + "/*", out, ckpt).orderBy("arrival_no").collect()

    # Sale 1 is corrected twice, 2 is sent again unchanged, 3 is corrected too late.
    assert [r.arrival_no for r in arrive("a", (1, 1, 1, 5.0), (2, 1, 2, 5.0), (3, 1, 3, 5.0), (4, 2, 1, 6.0))] == [4]
    found = arrive("b", (5, 9, 1, 7.0), (6, 9, 2, 5.0), (7, 20, 3, 9.0), (8, 20, None, 1.0))
    assert [(r.arrival_no, r.first_revenue, r.corrected_revenue) for r in found] == [(4, 5.0, 6.0), (5, 5.0, 7.0)]
    assert len(stream_match_corrections(spark, landing + "/*", out, ckpt).collect()) == 2
