"""Randomised checks against brute-force Python on small tables that include
nulls, NaN, zero and negative revenue, repeated rows and repeated ids."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import aggregates, cleaning, delta, enrich, ranking
from tests.edge_rows import edge_frame, ts

DAYS = ["2024-01-01", "2024-01-02", "2024-01-03", None]
revenue = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -2.5, 1.25, 3.0, 10.5, 99.0]))
cost = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.75, 50.0]))
row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(1, 5)),
    revenue,
    cost,
    st.sampled_from(DAYS),
)
tables = st.lists(row, max_size=25).map(lambda rows: rows + rows[: len(rows) // 3])
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_rows(raw):
    return [(i, p, c, r, k, ts(d) if d else None, d) for (i, p, c, r, k, d) in raw]


def f32(x):
    import struct

    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def brute_daily(rows):
    groups = defaultdict(list)
    for r in rows:
        rev = r[3]
        if rev is None or math.isnan(rev) or rev <= 0:
            continue
        groups[r[6]].append(r)
    out = {}
    for day, rs in groups.items():
        profits = [f32(f32(r[3]) - f32(r[4])) if r[4] is not None else None for r in rs]
        margins = [p / f32(r[3]) for p, r in zip(profits, rs) if p is not None]
        known = [p for p in profits if p is not None]
        out[day] = (
            sum(f32(r[3]) for r in rs),
            sum(known) if known else None,
            sum(margins) / len(margins) if margins else None,
            sum(1 for r in rs if r[0] is not None),
            len({r[1] for r in rs if r[1] is not None}),
            len({r[2] for r in rs if r[2] is not None}),
        )
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(tables)
def test_daily_metrics_match_brute_force(spark, raw):
    rows = to_rows(raw)
    got = {r["date"]: tuple(r)[1:] for r in aggregates.daily_metrics(enrich.enrich_transactions(edge_frame(spark, rows))).collect()}
    want = brute_daily(rows)
    assert set(got) == set(want)
    for day, values in want.items():
        assert all(close(a, b) for a, b in zip(got[day], values)), (day, got[day], values)


@SETTINGS
@given(tables, tables)
def test_merge_laws(spark, base_raw, delivery_raw):
    base = edge_frame(spark, to_rows(base_raw))
    # A delivery holds one version per id.
    seen = {}
    for r in to_rows(delivery_raw):
        if r[0] is not None:
            seen.setdefault(r[0], r)
    delivery = edge_frame(spark, list(seen.values()))
    merged = delta.merge_transaction_delta(base, delivery)
    kept = [r for r in to_rows(base_raw) if r[0] is None or r[0] not in seen]
    assert merged.count() == len(kept) + len(seen)
    again = delta.merge_transaction_delta(merged, delivery)
    key = lambda r: repr(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r))
    assert sorted(map(key, again.collect())) == sorted(map(key, merged.collect()))


@SETTINGS
@given(tables, st.integers(0, 30))
def test_sample_rows_is_the_sorted_prefix(spark, raw, n):
    rows = to_rows(raw)
    enriched = enrich.enrich_transactions(edge_frame(spark, rows), "2024-02-01")
    got = [r["transaction_id"] for r in ranking.sample_rows(enriched, n).collect()]
    positive = [r for r in rows if r[3] is not None and not math.isnan(r[3]) and r[3] > 0]
    want = sorted((r[0] is not None, r[0] or 0) for r in positive)[:n]
    assert [(i is not None, i or 0) for i in got] == want


@SETTINGS
@given(tables)
def test_conflicts_and_dedup_match_brute_force(spark, raw):
    rows = to_rows(raw)
    df = edge_frame(spark, rows)
    norm = lambda r: tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    distinct = {norm(r) for r in rows}
    assert cleaning.dedup_transactions(df).count() == len(distinct)
    versions = defaultdict(set)
    counts = defaultdict(int)
    for r in rows:
        if r[0] is not None:
            versions[r[0]].add(norm(r))
            counts[r[0]] += 1
    want = {i: (counts[i], len(v)) for i, v in versions.items() if len(v) >= 2}
    got = {r["transaction_id"]: (r["row_count"], r["versions"]) for r in cleaning.transaction_id_conflicts(df).collect()}
    assert got == want
