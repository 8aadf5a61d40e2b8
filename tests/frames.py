"""Comparing result tables: as multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _normal(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "")
        return (1, round(value, 6))
    return (1, value)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_normal(v) for v in r) for r in df.collect()]


def rows_of_duck(relation) -> tuple[list[str], list[tuple]]:
    return relation.columns, [tuple(_normal(v) for v in r) for r in relation.fetchall()]


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), f"columns {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows, expected {len(e_rows)}"
    a_sorted = sorted(a_rows, key=lambda r: tuple(_key(v) for v in r))
    e_sorted = sorted(e_rows, key=lambda r: tuple(_key(v) for v in r))
    for a, e in zip(a_sorted, e_sorted):
        assert all(_same(x, y) for x, y in zip(a, e)), f"row {a} != {e}"
