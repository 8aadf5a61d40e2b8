"""The join of similar shingle sets against comparing all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import queries, shingle_join


@pytest.mark.parametrize("percent", [60, 80, 90, 97])
@pytest.mark.parametrize("sets", [10, 10**5, 10**12])
def test_similar_sets_always_share_an_entry(percent, sets):
    rng = np.random.default_rng(percent)
    cuts = shingle_join.bands(3000, sets, percent)
    if sets == 10**12 and percent <= 90:  # segments are short here, and many sets make looser, longer ones worth their entries
        assert any(band.loose for band in cuts)
    frequent = np.sort(rng.integers(0, 1 << 63, 50, dtype=np.uint64))
    for size in [*range(2, 60), *rng.integers(60, 2500, 40)]:
        base = np.unique(np.concatenate([frequent[: size // 4], rng.integers(0, 1 << 63, size - size // 4, dtype=np.uint64)]))
        for share in (0, 0.5, 1):
            changes = 0
            while similar(len(base), changes + 1, int((changes + 1) * share), percent):
                changes += 1
            lost = int(changes * share)
            if changes:
                new = rng.integers(0, 1 << 63, changes - lost, dtype=np.uint64)
                own = np.unique(np.concatenate([rng.permutation(base)[lost:], new]))
                entries = [shingle_join.index_entries(s, cuts, frequent, percent) for s in (base, own)]
                assert len(np.intersect1d(*entries)), (size, changes, share)


def similar(size, changes, lost, percent):
    """Whether a set stays similar when it loses some shingles and gains the other changes."""
    return lost < size and (size - lost) * 100 >= (size + changes - lost) * percent


def all_pairs(rows):
    """``id, set size, smallest connected id`` by comparing every pair."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = [min((i for (i, _), g in zip(rows, group, strict=True) if g == own and i is not None), default=None) for own in group]
    return sorted((str(i), len(s), str(c)) for (i, _), s, c in zip(rows, sets, ids, strict=True))


@pytest.fixture(scope="module")
def rows():
    """Chains of near copies, many copies of one text, texts that share one long passage, and odd rows."""
    rng, vocabulary = random.Random(5), [f"w{k}" for k in range(900)]
    passage, rows = rng.choices(vocabulary, k=60), []
    for family in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 12, 40, 150]))
        for _ in range(9):
            rows.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rows += [" ".join(passage + rng.choices(vocabulary, k=rng.choice([2, 5, 20]))) for _ in range(40)]
    rows += ["same text in many rows"] * 90 + ["Same  text\nin MANY rows", None, "", " \t", "one", "ONE", "one two", "a b a b a b a b", "a b a"]
    rows += [" ".join(rng.choices(vocabulary, k=30_000))]
    named = [(1000 - k, text) for k, text in enumerate(rows)]
    return named + [named[3], (None, named[0][1]), (None, "nothing like it anywhere else")]


def test_same_groups_as_comparing_all_pairs(spark, rows, scratch):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    docs.withColumns({c: F.lit(1) for c in ("id", "node", "size", "entry", "root", "rows", "salt")}).write.parquet(f"{scratch}/documents.parquet")
    found = queries.similar_documents(spark, scratch)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((str(i), n, str(c)) for i, n, c in found.collect()) == all_pairs(rows)


def test_no_documents(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string"), percent=0)


def test_pairs_are_not_gathered_in_the_driver(spark):
    """A list that Spark takes for short may hold millions of pairs."""
    shingles = np.arange(40, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sets = [(n, len(s), bytearray(shingle_join.profile(s))) for n, s in enumerate([shingles, shingles[1:], shingles[20:], shingles[::-1] ^ np.uint64(77)])]
    profiles = spark.createDataFrame(sets, "node long, size long, profile binary")
    pairs = spark.range(1, 2).select(F.col("id").alias("a"), F.explode(F.expr("array(0L, 2L, 3L)")).alias("b"))
    found = shingle_join._maybe_similar(pairs, profiles, 90)
    assert [tuple(r) for r in found.collect()] == [(1, 0)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_few_pairs_of_a_large_group_are_compared(spark, monkeypatch):
    """Copies that were edited too much to be similar share many entries."""
    rng, vocabulary, compared, store = random.Random(3), [f"w{k}" for k in range(5000)], [], shingle_join._stored
    base = rng.choices(vocabulary, k=150)
    rows = [(n, " ".join(rng.choice(vocabulary) if k in changed else w for k, w in enumerate(base))) for n in range(300) for changed in [rng.sample(range(150), 3)]]
    rows.append((300, rows[0][1] + " end"))

    def counted(df, label):
        found = store(df, label)
        compared.append(found.count() if label == "likely-pairs" else 0)
        return found

    monkeypatch.setattr(shingle_join, "_stored", counted)
    monkeypatch.setattr(shingle_join, "SETS_PER_PART", 150, raising=False)
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(i), n, str(c)) for i, n, c in found.collect()) == all_pairs(rows)
    assert 0 < sum(compared) < 5 * len(rows)
