"""Ranked search against scoring every pair. The texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import lexical_search, queries

WORDS = [a + b for a in ("ba", "Ke", "lo", "é", "9") for b in ("ra", "ti", "po", "Z", "ñ")]


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def every_pair(docs, items, top):
    """``item, rank, doc, score`` by the formula, term by term."""
    held = [(i, terms(t)) for i, t in docs]
    count, total = sum(1 for _, t in held if t), sum(len(t) for _, t in held)
    found = []
    for item, text in set(items):
        scores = []
        for doc, own in held:
            score = 0
            for term in terms(text):
                if tf := own.count(term):
                    df = sum(term in t for _, t in held)
                    m = 75 + 25 * len(own) * count // total
                    score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return Counter(found)


def text(seed, words):
    rng = random.Random(seed)
    return rng.choice([" ", "-", "\n"]).join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark):
    """Ties, repeated rows, a null id, null and empty texts, one long text, clashing column names."""
    docs = [(k, text(k % 50, 3 + k % 40)) for k in range(120)] + [(7, text(7, 10)), (None, text(3, 6)), (500, None), (501, ""), (502, text(9, 20_000))]
    items = [(k, text(k + 1000, 1 + k)) for k in range(12)] + [(3, text(1003, 4)), (50, None), (51, "--"), (52, "unseen"), (None, "bara ti")]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string").withColumns(
        {c: F.lit(1) for c in ("id", "data", "rank", "score", "number", "query", "item_id")}
    ).repartition(3), spark.createDataFrame(items, "item_id long, text string").withColumn("id", F.lit(2))


@pytest.mark.parametrize("queries_at_once, top", [(500, 5), (4, 20), (500, 1)])
def test_same_as_scoring_every_pair(tables, monkeypatch, queries_at_once, top):
    docs, items, docs_table, items_table = tables
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", queries_at_once)
    found = lexical_search.ranked_search(docs_table, items_table, top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == every_pair(docs, items, top)


def test_bounds_are_never_below_scores(monkeypatch):
    monkeypatch.setattr(lexical_search, "WIDTH", 8)  # nearly all terms share a coordinate
    counts = [Counter(lexical_search.terms(text(k, 30).encode())) for k in range(20)]
    norms = np.arange(75, 95)
    query = lexical_search.Query(0, 0, {t: 1000 + 7 * k for k, t in enumerate(counts[0])})
    lookup = np.zeros(8)
    for term, weight in query.weights.items():
        lookup[lexical_search.crc32(term) % 8] += weight
    bounds = lexical_search.sketches(counts, norms) @ lookup
    assert all(b >= query.score(c, int(m)) for b, c, m in zip(bounds, counts, norms, strict=True))


def test_empty_tables(tables):
    _, _, docs, items = tables
    assert lexical_search.ranked_search(docs.where("false"), items).count() == 0
    assert lexical_search.ranked_search(docs, items.where("false")).count() == 0


def test_query_over_a_folder(spark, tables, scratch):
    docs, items, docs_table, items_table = tables
    docs_table.write.parquet(f"{scratch}/documents.parquet")
    items_table.write.parquet(f"{scratch}/benchmark.parquet")
    found = queries.ranked_documents(spark, scratch).select("item_id", "rank", "doc_id", "score").collect()
    assert Counter(map(tuple, found)) == every_pair(docs, items, 20)
