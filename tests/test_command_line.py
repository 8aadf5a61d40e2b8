import json
import os

from ledgerline.__main__ import main
from tests.edge_rows import edge_frame


def test_daily_etl_then_reports_from_the_command_line(spark, scratch, capsys):
    source = os.path.join(scratch, "raw")
    edge_frame(spark).write.parquet(source)
    out, pub = os.path.join(scratch, "out"), os.path.join(scratch, "pub")
    assert main(["daily-etl", "--source", source, "--output", out, "--publish", pub, "--run-date", "2024-01-09"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    summary = json.loads(lines[0])
    assert (summary["raw_rows"], summary["daily_rows"], summary["sample_rows"]) == (6, 2, 4)
    assert {json.loads(line)["location"] for line in lines[1:]} == {"remote"}
    assert main(["daily-report", "--metrics", os.path.join(out, "daily-metrics"), "--days", "1"]) == 0
    (only,) = capsys.readouterr().out.strip().splitlines()
    assert json.loads(only)["date"] == "2024-01-03"
    assert main(["product-report", "--source", source, "--top-n", "1"]) == 0
    (top,) = capsys.readouterr().out.strip().splitlines()
    assert json.loads(top)["product_id"] == 1


def test_scheduled_run_from_the_command_line(spark, scratch, capsys):
    import pytest

    source = os.path.join(scratch, "raw")
    edge_frame(spark).write.parquet(source)
    args = ["--output", os.path.join(scratch, "out"), "--publish", os.path.join(scratch, "pub"), "--run-date", "2024-01-09"]
    assert main(["scheduled-run", "--source", source, *args]) == 0
    (row,) = capsys.readouterr().out.strip().splitlines()
    summary = json.loads(row)
    assert (summary["raw_rows"], summary["enriched_rows"], summary["status"]) == (6, 4, "completed")
    with pytest.raises(Exception):
        main(["scheduled-run", "--source", os.path.join(scratch, "missing"), *args])
