"""Near-duplicate documents by SimHash fingerprints in a vantage-point tree.

Each document is reduced to a 64-bit fingerprint of its word shingles.
Fingerprints within a few differing bits are linked. A vantage-point tree
splits the distinct fingerprints by their Hamming distance to a vantage point:
by the triangle inequality, two linked fingerprints differ by at most the
linking distance in their distance to it. So it is enough to send the ones just
outside a boundary to the inside as well, and every linked pair meets in at
least one shard. The top of the tree, built from a bounded sample, deals shards
to tasks; each task goes on splitting its own shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.text import hash_sample, map_rows, utf8, words
from ledgerline.session import scratch_path

SHARD_SIZE = 8_000
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 200_000
LEAF_SIZE = 2000
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included. A
    text with fewer words is one shingle; one without words gives 0."""
    found = words(data)
    if not found:
        return 0
    last = max(1, len(found) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, SHINGLES_AT_ONCE):
        stop = min(last, start + SHINGLES_AT_ONCE)
        if len(found) <= shingle_words:
            shingles = [b" ".join(found)]
        else:
            shingles = map(b" ".join, zip(*(found[start + k : stop + k] for k in range(shingle_words)), strict=True))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, stop - start)
        ones += bit_counts(hashes)
    bits = np.packbits(ones * 2 > last, bitorder="little")
    return int(bits.view(np.int64)[0])


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, summed in bytes 255 at a time."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
    return np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``<id_col>, print`` for every row, null texts as empty ones."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            yield row["id"], fingerprint(row["data"], shingle_words)

    source = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("data"))
    return map_rows(source, [T.StructField(id_col, source.schema["id"].dataType), T.StructField("print", T.LongType())], rows)


@dataclass
class Split:
    """A node of the tree: points within ``radius`` bits of ``vantage`` are inside."""

    vantage: np.uint64
    radius: int
    inner: Split | int = 0
    outer: Split | int = 0


def distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def best_split(points: np.ndarray, reach: int, rng: np.random.Generator) -> Split | None:
    """The split, out of a few vantage points, that sends the fewest points to
    both sides and leaves at least a fifth of them on each. None where every
    split would send most of them to both."""
    seen = points if len(points) <= 4096 else rng.choice(points, 4096, replace=False)
    best, least = None, 0.6
    for vantage in rng.choice(points, min(12, len(points)), replace=False):
        inside = np.cumsum(np.bincount(distances(seen, vantage), minlength=65 + reach)) / len(seen)
        for radius in np.flatnonzero((inside[:64] >= 0.2) & (inside[:64] <= 0.8)):
            twice = inside[radius + reach] - inside[radius]
            if (cost := twice + 0.1 * abs(inside[radius] - 0.5)) < least:
                best, least = Split(vantage, int(radius)), cost
    return best


def build_tree(sample: np.ndarray, shards: int, reach: int, seed: int = 7) -> tuple[Split | int, int]:
    """A tree over a sample with about ``shards`` leaves, numbered from 0."""
    rng, count = np.random.default_rng(seed), 0
    size = max(2 * SAMPLE_PER_SHARD // 3, len(sample) // max(1, shards))

    def grow(points: np.ndarray) -> Split | int:
        nonlocal count
        split = best_split(points, reach, rng) if len(points) > 1.5 * size and shards > 1 else None
        if split is None:
            count += 1
            return count - 1
        far = distances(points, split.vantage)
        split.inner, split.outer = grow(points[far <= split.radius]), grow(points[far > split.radius])
        return split

    tree = grow(sample)
    return tree, count


def route(tree: Split | int, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the positions of the points that it must hold."""
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, at = stack.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            yield node, at
            continue
        far = distances(points[at], node.vantage)
        stack += [(node.inner, at[far <= node.radius + reach]), (node.outer, at[far > node.radius])]


def links(points: np.ndarray, reach: int, seed: int = 7) -> Iterator[tuple[int, int]]:
    """Links that connect all points within ``reach`` bits of one another, directly
    or over other points, without listing all pairs of a group."""
    rng, stack = np.random.default_rng(seed), [points]
    while stack:
        points = stack.pop()
        split = best_split(points, reach, rng) if len(points) > LEAF_SIZE else None
        if split:
            far = distances(points, split.vantage)
            stack += [points[far <= split.radius + reach], points[far > split.radius]]
            continue
        rest = points
        while len(rest):
            root, rest, front = rest[0], rest[1:], [rest[0]]
            while front and len(rest):
                near = distances(rest, front.pop()) <= reach
                if near.any():
                    for point in rest[near]:
                        yield int(point), int(root)
                    front.extend(rest[near])
                    rest = rest[~near]


def link_prints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``a, b`` that connect the distinct fingerprints in column ``print``
    which differ in at most ``max_distance`` bits."""
    total = prints.count()
    shards = max(1, round(total / SHARD_SIZE))
    wanted = min(MAX_SAMPLE, shards * SAMPLE_PER_SHARD)
    sample = hash_sample(prints, ["print"], wanted, total) if shards > 1 else prints.limit(0)
    tree, _ = build_tree(np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64), shards, max_distance)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["print"].to_numpy(np.int64)
            for shard, at in route(tree, values.view(np.uint64), max_distance):
                yield pd.DataFrame({"shard": shard, "print": values[at]})

    def join(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["print"].to_numpy(np.int64).view(np.uint64)
        found = np.array(list(links(points, max_distance)), np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return prints.mapInPandas(deal, "shard int, print long").groupBy("shard").applyInPandas(join, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Each document with its fingerprint (16 hex digits) and ``component_id``, the
    smallest id among all documents reachable over links of at most
    ``max_distance`` differing bits.

    One row per input row, repeated rows included. Null and empty texts have
    fingerprint 0 and are linked like any other. A row with a null id gets its
    group's id, null where the whole group has none. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    groups_path = scratch_path(spark, "distinct-fingerprints")
    marked.groupBy("print").agg(F.min(id_col).alias("first_id")).write.parquet(groups_path)
    prints = spark.read.parquet(groups_path)
    roots = connected_components(link_prints(prints.select("print"), max_distance))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        id_col, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
