"""Whitened embeddings against NumPy over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import queries, whitening


@pytest.fixture(scope="module")
def rows():
    """A vector that a third of all rows share, others repeated, and vectors that can't be used."""
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(150, 12)) @ rng.normal(size=(12, 12)) / 9).astype(np.float32).tolist()
    rows = [(k, v) for k, v in enumerate(good)] + [(200 + k, good[0]) for k in range(80)] + [(300, good[5]), (7, good[7]), (None, good[9])]
    odd = [None, [None] + good[0][1:], [math.nan] + good[0][1:], [-math.inf] + good[0][1:], [], [1.0, 2.0]]
    return rows, rows + [(400 + k, v) for k, v in enumerate(odd)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("embeddings"))
    table = spark.createDataFrame(rows[1], "vec_id long, embedding array<float>")
    table.withColumns({c: F.lit(1) for c in ("x", "id", "n", "copies", "salt", "component")}).write.parquet(f"{path}/embeddings.parquet")
    return path


def test_matches_numpy_over_all_rows(spark, rows, folder):
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows[0]])
    n, away = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh((away / n).T @ (away / n) / n)
    white = np.abs((away / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    want = sorted((str(name), k + 1, d, w) for (name, _), d, r in zip(rows[0], (away**2).sum(axis=1), white, strict=True) for k, w in enumerate(r))
    found = queries.whitened_embeddings(spark, folder).collect()
    got = sorted((str(r.vec_id), r.component, r.deviation, abs(r.whitened)) for r in found)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    np.testing.assert_allclose([g[3] for g in got], [w[3] for w in want], atol=1e-9)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    shares = {r.component: r.explained for r in found}
    np.testing.assert_allclose([shares[k] for k in range(1, 9)], values[::-1][:8] / values.sum())


def test_each_distinct_vector_can_count_once(spark):
    rows = spark.createDataFrame([(k, [k % 5, (k % 5) ** 2]) for k in range(50)] + [(99, [0, 0])], "vec_id long, x array<long>")
    found = whitening.whiten(rows, by_copies=False).collect()
    assert len(found) == 2 * 51 and {r.n for r in found} == {5}
    assert max(r.identity_error for r in found) < 1e-9


def test_sums_beyond_64_bits_stay_exact(spark):
    far = 1 << 40
    found = whitening.whiten(spark.createDataFrame([(1, [far, 1]), (2, [-far, 3])], "vec_id long, x array<long>")).collect()
    assert {r.deviation for r in found} == {None} and len(found) == 2
    assert sorted(round(r.whitened, 9) for r in found) == [-1, 1]


def test_nothing_to_whiten(spark, folder):
    table = spark.createDataFrame([(1, [2, 3]), (2, [2, 3]), (3, None)], "vec_id long, x array<long>")
    for rows in (table, table.where("false"), table.where("x is null")):
        found = whitening.whiten(rows)
        assert found.count() == 0
        assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
