"""Benchmark passages in documents, by latent semantic search.

Benchmark items become vectors of their words, weighted by how rare a word is
over all documents; longer items are cut into overlapping pieces, a vector each.
A randomised singular value decomposition, whose products Spark sums over the
pieces, reduces them to a few dimensions. Every stretch of every document is
placed in the same space, and where it is close to a piece the words themselves
are compared: enough of the whole item must occur in order, or with its halves
swapped, in little more than its own length, and the answer with it. So neither
rewording nor its length hides a passage. Items of a few words must occur as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import map_rows, utf8

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
DIMENSIONS = 64
WINDOW, STRIDE = 32, 8
PIECE_STRIDE = WINDOW // 2
WINDOWS_AT_ONCE, PRODUCTS_AT_ONCE = 1 << 14, 1 << 25
ITEMS_AT_ONCE = 20_000
MIN_WORDS = 5


@dataclass
class Item:
    """A benchmark passage; ``needed`` of the words in ``answer`` must occur with it."""

    key: object
    words: list[bytes]
    answer: frozenset[bytes]
    needed: int = 1


@dataclass
class Space:
    """Words and their latent vectors, and the vectors of the items' pieces with
    their lengths and the number of the item that each is from."""

    words: dict[bytes, int]
    latent: np.ndarray
    items: list[Item]
    points: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    answers: frozenset[bytes]


def tokens(data: bytes) -> list[bytes]:
    """The words of a text in lower case, without punctuation."""
    return WORD.findall(data)


def pieces(words: list[bytes]) -> list[list[bytes]]:
    """Overlapping stretches, no longer than a document's, that together hold every word."""
    return [words[k : k + WINDOW] for k in range(0, max(1, len(words) - WINDOW + PIECE_STRIDE), PIECE_STRIDE)]


def document_frequency(docs: DataFrame, words: dict[bytes, int], text_col: str) -> tuple[np.ndarray, int]:
    """In how many documents each word occurs, and how many documents there are."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        counts: Counter = Counter()
        for row in found:
            counts[-1] += 1
            counts.update(words[w] for w in words.keys() & set(tokens(row["data"])))
        yield from counts.items()

    fields = [T.StructField("word", T.IntegerType()), T.StructField("n", T.LongType())]
    sums = map_rows(docs.select(utf8(F.lower(text_col)).alias("data")), fields, rows).groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"]: r["n"] for r in sums.collect()}
    return np.array([found.get(k, 0) for k in range(len(words))], np.float64), found.get(-1, 0)


def _gram_product(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """The pieces' matrix, transposed, times itself, times ``basis``; summed over tasks."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        sums: dict[int, np.ndarray] = {}
        for row in found:
            part = np.array(row["weights"]) @ basis[row["places"]]
            for place, weight in zip(row["places"], row["weights"], strict=True):
                sums[place] = sums.get(place, 0) + weight * part
        yield from ((place, *map(float, values)) for place, values in sums.items())

    columns = [f"c{k}" for k in range(basis.shape[1])]
    fields = [T.StructField("place", T.IntegerType()), *(T.StructField(c, T.DoubleType()) for c in columns)]
    out = np.zeros_like(basis)
    for place, *values in map_rows(vectors, fields, rows).groupBy("place").agg(*(F.sum(c).alias(c) for c in columns)).collect():
        out[place] = values
    return out


def latent_words(vectors: DataFrame, n_words: int, dimensions: int = DIMENSIONS, rounds: int = 2, seed: int = 7) -> np.ndarray:
    """The leading right singular vectors of ``places, weights`` rows, one row per word."""
    width = min(n_words, dimensions + 8)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_words, width)))[0]
    for _ in range(rounds):
        basis = np.linalg.qr(_gram_product(vectors, basis))[0]
    _, turn = np.linalg.eigh(basis.T @ _gram_product(vectors, basis))
    return basis @ turn[:, ::-1][:, :dimensions]


def build_space(docs: DataFrame, items: list[Item], text_col: str) -> Space:
    words = {w: k for k, w in enumerate(sorted({w for item in items for w in item.words}))}
    seen, total = document_frequency(docs, words, text_col)
    weights = (np.log((total + 2) / (seen + 1))) ** 2
    parts = [(number, piece) for number, item in enumerate(items) for piece in pieces(item.words)]
    rows = []
    for _, piece in parts:
        counts = Counter(words[w] for w in piece)
        length = sum((n * weights[k]) ** 2 for k, n in counts.items()) ** 0.5 or 1
        rows.append((list(counts), [float(n * weights[k] / length) for k, n in counts.items()]))
    for item in items:
        item.needed = (len(item.answer) + 1) // 2
        if not item.answer:
            rare = sorted(set(item.words), key=lambda w: (-weights[words[w]], w))
            item.answer = frozenset(rare[: max(5, len(rare) // 4)])
            item.needed = (len(item.answer) + 2) // 3
    vectors = docs.sparkSession.createDataFrame(rows, "places array<int>, weights array<double>")
    latent = latent_words(vectors, len(words))
    latent = (latent * weights[:, None]).astype(np.float32)
    points = np.array([latent[[words[w] for w in piece]].sum(axis=0) for _, piece in parts])
    owners = np.array([number for number, _ in parts])
    answers = frozenset().union(*(item.answer for item in items))
    return Space(words, latent, items, points, np.linalg.norm(points, axis=1), owners, answers)


def common_in_order(a: list[bytes], b: list[bytes]) -> int:
    """The length of the longest common subsequence, all of ``a`` at once in the bits of a number."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        if at := places.get(word, 0) & free:
            free = ((free + at) | (free - at)) & full
    return len(a) - free.bit_count()


def shared_part(item: list[bytes], region: list[bytes], least: float) -> float:
    """The largest share of an item's words that any stretch of the region holds in
    order, or with the item's halves swapped; 0 if it is surely below ``least``.

    A stretch is a quarter longer than the item, so chance puts few of the words in
    order, even where texts use a small vocabulary."""
    size = len(item)
    first, second, spare = item[: size // 2], item[size // 2 :], size // 8
    if common_in_order(first, region) + common_in_order(second, region) < least * size:
        return 0.0
    best, width = 0, size + 2 * spare
    for start in range(0, max(1, len(region) - width + 1), max(1, spare)):
        part = region[start : start + width]
        turned = common_in_order(second, part[: len(second) + spare]) + common_in_order(first, part[len(second) + spare :])
        best = max(best, common_in_order(item, part), turned)
    return best / size


def find_short_items(data: bytes, items: dict[bytes, list[Item]]) -> Iterator[tuple[Item, float]]:
    """The items, given by their first word, that occur in a text word for word."""
    found, done = tokens(data), set()
    have = set(found) if items else frozenset()
    for k in [k for k, w in enumerate(found) if w in items] if items.keys() & have else ():
        for item in items[found[k]]:
            if id(item) not in done and found[k : k + len(item.words)] == item.words and len(item.answer & have) >= item.needed:
                done.add(id(item))
                yield item, 1.0


def find_items(data: bytes, space: Space, needed: int, longest: int, closeness: float, overlap: float) -> Iterator[tuple[Item, float]]:
    """The items that occur in a text, each once, with the share of their words found
    in order. Only stretches around answer words are placed in the space, and none
    around a lone one if every item needs more, since they would fail the comparison."""
    found = tokens(data)
    marks = np.flatnonzero(np.fromiter(map(space.answers.__contains__, found), bool, len(found)))
    if needed > 1:
        close = np.diff(marks) <= WINDOW + 2 * longest
        marks = marks[np.append(close, False) | np.append(False, close)] if len(marks) else marks
    if not len(marks):
        return
    starts = np.arange(0, max(1, len(found) - WINDOW + STRIDE), STRIDE)
    near = np.flatnonzero(np.searchsorted(marks, starts) < np.searchsorted(marks, starts + WINDOW))
    least = 0.4 * space.lengths
    done: set[int] = set()
    at_once = max(1, min(WINDOWS_AT_ONCE, PRODUCTS_AT_ONCE // len(space.points)))
    for first in range(0, len(near), at_once):
        at = near[first : first + at_once]
        parts = ([space.words[w] for w in found[k : k + WINDOW] if w in space.words] for k in starts[at])
        sums = np.array([space.latent[part].sum(axis=0) for part in parts])
        along = sums @ space.points.T / np.maximum(space.lengths, 1e-9)
        close = (along >= least) & (along >= closeness * np.linalg.norm(sums, axis=1)[:, None])
        hits = np.argwhere(close)
        compared: set[tuple[int, int]] = set()
        for k, point in hits[np.argsort(-along[close], kind="stable")]:
            number = int(space.owners[point])
            item = space.items[number]
            if number in done or (k, number) in compared:
                continue
            compared.add((k, number))
            start, size = int(starts[at[k]]), len(item.words)
            region = found[max(0, start - size) : start + WINDOW + size]
            if len(item.answer.intersection(region)) < item.needed:
                continue
            share = shared_part(item.words, region, overlap)
            if share >= overlap:
                done.add(number)
                yield item, share


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", answer_col: str | None = None, closeness: float = 0.4, overlap: float = 0.55,
) -> DataFrame:
    """``<id_col>, <item_col>, overlap`` for every benchmark item in every document.

    An item counts when at least ``overlap`` of its words occur together in order, its
    halves swapped or not, and near them half of its answer's words (``answer_col``)
    or, without one, a third of its rarest words. Items with under five words count
    where they occur word for word, with half of their answer's words anywhere in
    the text; items without a word, null ones among them, are left out. The items
    are a stated set of queries: they go to all tasks, twenty thousand at a time.
    Repeated rows are reported each; null texts hold nothing. Other columns are
    ignored.
    """
    answer = F.lit(None) if answer_col is None else F.col(answer_col)
    queries = benchmark.select(F.col(item_col).alias("key"), utf8(F.lower(item_text_col)).alias("data"), utf8(F.lower(answer)).alias("answer"))
    items = [Item(r["key"], tokens(bytes(r["data"])), frozenset(tokens(bytes(r["answer"])))) for r in queries.toLocalIterator()]
    short: dict[bytes, list[Item]] = {}
    for item in items:
        if 0 < len(item.words) < MIN_WORDS:
            item.needed = (len(item.answer) + 1) // 2
            short.setdefault(item.words[0], []).append(item)
    items = [item for item in items if len(item.words) >= MIN_WORDS]
    source = docs.select(F.col(id_col).alias("id"), utf8(F.lower(text_col)).alias("data"))
    fields = [T.StructField(id_col, source.schema["id"].dataType), T.StructField(item_col, queries.schema["key"].dataType)]
    fields.append(T.StructField("overlap", T.DoubleType()))

    def short_rows(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            for item, share in find_short_items(row["data"], short):
                yield row["id"], item.key, share

    def search(space: Space) -> DataFrame:
        needed = min(item.needed for item in space.items)
        longest = max(len(item.words) for item in space.items)

        def rows(found: Iterator[dict]) -> Iterator[tuple]:
            for row in found:
                for item, share in find_items(row["data"], space, needed, longest, closeness, overlap) if row["data"] else ():
                    yield row["id"], item.key, share

        return map_rows(source, fields, rows)

    blocks = [items[k : k + ITEMS_AT_ONCE] for k in range(0, len(items), ITEMS_AT_ONCE)]
    found = [search(build_space(docs, block, text_col)) for block in blocks]
    found += [map_rows(source, fields, short_rows)] if short else []
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], T.StructType(fields))
