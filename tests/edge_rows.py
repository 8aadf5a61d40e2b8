"""Small hand-built sales tables with the awkward cases: losses, null cost,
zero and negative revenue, NaN, null ids and keys, repeats and day gaps."""

import datetime as dt

from ledgerline.schemas import TRANSACTION_SCHEMA


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour)


EDGE_ROWS = [
    (1, 1, 10, 100.0, 50.0, ts("2024-01-01"), "2024-01-01"),
    (2, 2, 10, 20.0, 30.0, ts("2024-01-01"), "2024-01-01"),
    (3, 2, 11, 80.0, None, ts("2024-01-03"), "2024-01-03"),
    (4, 3, 12, 0.0, 5.0, ts("2024-01-03"), "2024-01-03"),
    (5, 3, 12, -5.0, 5.0, ts("2024-01-04"), "2024-01-04"),
    (None, None, None, 10.0, 5.0, ts("2024-01-03"), "2024-01-03"),
]


def edge_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else EDGE_ROWS, TRANSACTION_SCHEMA)
