"""A quality classifier on learned subword vectors.

A text is the average of the vectors of its words and of its character n-grams,
both hashed into a fixed number of buckets; a softmax layer turns the average
into the probability of each label. Vectors and layer are learned together by
stochastic gradient descent on a bounded sample of labelled documents. As the
average and the layer are linear, each bucket comes down to one number once
training is over, and that small table is all that scoring needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import hash_sample, map_rows, utf8

BUCKETS = 1 << 17
GRAMS = (2, 4)
WORDS_AT_ONCE = 100_000
MIX = np.uint32(2654435761)
POWERS = np.cumprod(np.full(256, 16777619, np.uint32), dtype=np.uint32)


def features(data: bytes) -> Iterator[np.ndarray]:
    """Bucket numbers of the words and character n-grams of a text, a block of
    words at a time. A word equal to the one before it counts as the repeat mark,
    bucket 0, besides itself."""
    found = data.split()
    shift = np.uint32(32 - (BUCKETS.bit_length() - 1))
    for start in range(0, len(found), WORDS_AT_ONCE):
        block = found[start : start + WORDS_AT_ONCE]
        chars = np.frombuffer(b" " + b" ".join(block) + b" ", np.uint8).astype(np.uint32)
        starts = np.flatnonzero(chars[:-1] == 32)
        place = np.arange(len(chars)) - np.repeat(starts, np.diff(starts, append=len(chars)))
        hashed = np.add.reduceat((chars + np.uint32(7)) * POWERS[place & 255], starts, dtype=np.uint32)
        yield np.maximum(1, hashed * MIX >> shift)
        yield np.zeros(np.count_nonzero(hashed[1:] == hashed[:-1]), np.uint32)
        for size in GRAMS:
            gram = np.zeros(len(chars) - size + 1, np.uint32)
            for k in range(size):
                gram = gram * np.uint32(263) + chars[k : k + len(gram)]
            yield np.maximum(1, (gram + np.uint32(size)) * MIX >> shift)


@dataclass
class QualityModel:
    """The weight of each bucket in the log-odds of label 1, and the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, data: bytes) -> float:
        total, count = 0.0, 0
        for ids in features(data):
            total, count = total + float(self.weights[ids].sum(dtype=np.float64)), count + len(ids)
        odds = self.bias + total / max(1, count)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 12, rate: float = 40.0, seed: int = 7) -> QualityModel:
    """Learn from ``(buckets, their share of the text, label 0 or 1)``. With no
    samples every text scores one half."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(samples), 0
    for _ in range(epochs):
        for at in rng.permutation(len(samples)):
            ids, share, label = samples[at]
            now = 1 - step / steps
            hidden = share @ vectors[ids] if len(ids) else np.zeros(size, np.float32)
            out = hidden @ layer + bias
            out = np.exp(out - out.max())
            error = out / out.sum()
            error[label] -= 1
            back = layer @ error
            layer -= 0.2 * now * np.outer(hidden, error)
            bias -= 0.02 * now * error
            if len(ids):
                vectors[ids] -= rate * now * np.outer(share, back)
            step += 1
    edge = layer[:, 1] - layer[:, 0]
    return QualityModel(vectors @ edge, float(bias[1] - bias[0]))


def train(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
    where: Column | None = None, max_rows: int = 4000,
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, chosen by the
    hash of their id among the labels that meet ``where``. Null labels and ids
    are left out; of an id's repeated labels one counts, and of its texts one."""
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = (chosen if where is None else chosen.where(where)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    chosen = hash_sample(chosen, ["id"], max_rows, chosen.count())
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("data")).join(F.broadcast(chosen), "id")
    texts = texts.groupBy("id", "label").agg(F.max("data").alias("data"))

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            ids, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *features(row["data"])]), return_counts=True)
            share = (counts / max(1, counts.sum())).astype(np.float32)
            yield row["id"], row["label"], ids.astype(np.int32).tobytes(), share.tobytes()

    fields = [texts.schema["id"], texts.schema["label"], T.StructField("ids", T.BinaryType()), T.StructField("share", T.BinaryType())]
    found = sorted(map_rows(texts, fields, rows).toLocalIterator(), key=lambda r: (r["id"], r["ids"]))
    return fit([(np.frombuffer(r["ids"], np.int32), np.frombuffer(r["share"], np.float32), r["label"]) for r in found])


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score`` for every row: the probability of label 1. Null counts as
    empty, and a text without words has the score of the bias alone."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            yield row["id"], model.score(row["data"])

    source = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("data"))
    return map_rows(source, [T.StructField(id_col, source.schema["id"].dataType), T.StructField("score", T.DoubleType())], rows)
