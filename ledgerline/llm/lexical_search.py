"""Ranked search for words over whole documents, by hashed max-sketches.

Each document's term impacts fold into a short array: a term is hashed to a
coordinate, which keeps the greatest impact among its terms. Looking up a query's
terms there never gives less than the document's score, so one matrix product
bounds a block of documents for all queries. Documents are then scored exactly in
the order of falling bounds, until the next bound is below the lowest score that
still makes the list. The result is the same as that of scoring every pair.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import map_rows, utf8

WIDTH = 4096
DOCS_AT_ONCE = 256
QUERIES_AT_ONCE = 500
ROUNDING = 1.001  # more than a single-precision product can fall short by

#: Letters, digits and everything beyond ASCII stay, A-Z in lower case; other bytes separate terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(data: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return data.translate(TERM_BYTES).split()


def length_norm(size: int, docs: int, total: int) -> int:
    """A document's length against the mean, as a percentage of which a quarter counts."""
    return 75 + 25 * size * docs // total


def impact(count: int, norm: int) -> int:
    """What ``count`` occurrences of a term add per unit of its weight; rises with ``count``."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


@dataclass
class Query:
    """A search: its id, and for each of its terms the weight times its repeats."""

    number: int
    id: object
    weights: dict[bytes, int]

    def score(self, counts: dict[bytes, int], norm: int) -> int:
        return sum(w * impact(counts[t], norm) for t, w in self.weights.items() if t in counts)


def corpus_counts(source: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """The number of documents with a term, of all their terms, and of documents that hold each wanted term."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        docs, total, holding = 0, 0, Counter()
        for row in found:
            held = terms(row["data"])
            docs, total = docs + bool(held), total + len(held)
            holding.update(wanted.intersection(held))
        yield b"", docs, total
        yield from ((term, n, 0) for term, n in holding.items())

    fields = [T.StructField("term", T.BinaryType()), T.StructField("docs", T.LongType()), T.StructField("total", T.LongType())]
    summed = map_rows(source.select("data"), fields, rows).groupBy("term").agg(F.sum("docs"), F.sum("total")).collect()
    holding = {bytes(term): docs for term, docs, _ in summed}
    return holding.pop(b"", 0), sum(total for *_, total in summed), holding


def sketches(counts: list[Counter], norms: np.ndarray) -> np.ndarray:
    """One row of coordinatewise greatest impacts for each document."""
    sizes = [len(c) for c in counts]
    at = np.repeat(np.arange(len(counts)), sizes)
    place = np.fromiter((crc32(t) % WIDTH for c in counts for t in c), np.int64, sum(sizes))
    count = np.fromiter((n for c in counts for n in c.values()), np.int64, sum(sizes))
    found = 1_000_000_000 * count // (1000 * count + 12 * norms[at])
    rising = np.argsort(found)  # of equal coordinates the last one written stays
    folded = np.zeros((len(counts), WIDTH), np.float32)
    folded[at[rising], place[rising]] = found[rising]
    return folded


def best_documents(rows: Iterator[dict], queries: list[Query], docs: int, total: int, top: int) -> Iterator[tuple]:
    """``number, query id, doc id, score`` of each query's best documents among ``rows``."""
    lookup = np.zeros((WIDTH, len(queries)), np.float32)
    for k, query in enumerate(queries):
        for term, weight in query.weights.items():
            lookup[crc32(term) % WIDTH, k] += weight
    best: list[list[tuple]] = [[] for _ in queries]
    least = np.ones(len(queries))
    for block in batched(rows, DOCS_AT_ONCE):
        counts = [Counter(terms(row["data"])) for row in block]
        norms = np.array([length_norm(c.total(), docs, max(1, total)) for c in counts], np.int64)
        bounds = (sketches(counts, norms) @ lookup) * ROUNDING
        for k in np.flatnonzero((bounds >= least).any(axis=0)):
            for d in np.argsort(-bounds[:, k], kind="stable"):
                if bounds[d, k] < least[k]:
                    break
                if score := queries[k].score(counts[d], int(norms[d])):
                    name = block[d]["id"]
                    insort(best[k], (-score, name is None, 0 if name is None else name))
                    if len(best[k]) > top:
                        best[k].pop()
                    if len(best[k]) == top:
                        least[k] = -best[k][-1][0]
    for query, found in zip(queries, best, strict=True):
        yield from ((query.number, query.id, None if unnamed else name, -score) for score, unnamed, name in found)


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """``<query id>, rank, <doc id>, score`` of the ``top`` documents for every query.

    A term weighs more the fewer documents hold it, counts less with each repeat in a
    document, and less in long documents; a query's repeats count each time. Only
    scores above 0 are listed; equal ones go by ascending id, null last.

    Every row of ``docs`` is a document, repeated ones too. Rows of ``queries`` that are
    equal are one query. Null texts have no terms. Queries are searched in blocks, so the
    driver and the tasks hold ``QUERIES_AT_ONCE`` of them or little more; every
    block reads the documents twice. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("data"))
    asked = queries.select(F.col(query_id_col).alias("id"), utf8(query_text_col).alias("data")).distinct()
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    parts = [_search(source, asked.where(F.pmod(F.xxhash64("id", "data"), F.lit(blocks)) == k), top) for k in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def _search(source: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    texts = [(row["id"], Counter(terms(bytes(row["data"])))) for row in asked.collect()]
    docs, total, holding = corpus_counts(source, set().union(*(counts for _, counts in texts)))

    def weight(term: bytes) -> int:
        return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding.get(term, 0) + 1)))

    queries = [Query(k, name, {t: n * weight(t) for t, n in counts.items()}) for k, (name, counts) in enumerate(texts)]
    fields = [
        T.StructField("number", T.IntegerType()),
        T.StructField("query", asked.schema["id"].dataType),
        T.StructField("id", source.schema["id"].dataType),
        T.StructField("score", T.LongType()),
    ]
    found = map_rows(source, fields, lambda rows: best_documents(rows, queries, docs, total, top))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
