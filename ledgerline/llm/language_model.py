"""A hidden Markov language model over words.

Frequent words are symbols of their own; all others share symbols by their last
letters. Hidden states emit symbols, and a shared symbol is divided among its
words by their counts, so every word has an exact probability. The counts cover
the whole training corpus. Baum-Welch starts on a bounded sample of passages and
then runs over the whole corpus: each task sums its expected counts, and Spark
adds them up. A text's probability comes from the scaled forward recursion over
all of its words and its end.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import hash_sample, map_rows, utf8, words
from ledgerline.session import scratch_path

END = b""
OWN_SYMBOLS = 4096
SHARED_SYMBOLS = 1024
SYMBOLS = OWN_SYMBOLS + SHARED_SYMBOLS
SUFFIX_BYTES = 3
KNOWN_WORDS = 200_000
STATES = 8
SEGMENT = 256
SEGMENTS_AT_ONCE = 2048
DOCS_AT_ONCE = 4096
WORDS_AT_ONCE = 2_000_000
FLUSH_WORDS = 500_000


@dataclass
class Lexicon:
    """The most frequent words with their symbols and log10 of count + 0.5, the
    log10 of what each shared symbol's words sum up to, and corpus totals."""

    places: dict[bytes, int]
    symbols: np.ndarray
    log_counts: np.ndarray
    log_shared: np.ndarray
    unigram: np.ndarray
    tokens: int
    distinct: int


@dataclass
class Chain:
    """Start, transition and emission probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` over all texts; each text adds one end, the empty word."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        counts: Counter = Counter()
        for row in found:
            counts.update(words(row["data"]))
            counts[END] += 1
            if len(counts) > FLUSH_WORDS:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    source = docs.select(utf8(text_col).alias("data"))
    fields = [T.StructField("word", T.BinaryType()), T.StructField("n", T.LongType())]
    return map_rows(source, fields, rows).groupBy("word").agg(F.sum("n").alias("n"))


def shared_symbol(word: bytes) -> int:
    return OWN_SYMBOLS + zlib.crc32(word[-SUFFIX_BYTES:]) % SHARED_SYMBOLS


def build_lexicon(counts: DataFrame) -> Lexicon:
    """The lexicon of a ``word, n`` table. At most ``KNOWN_WORDS`` words come to the
    driver: those above the lowest frequency class that keeps to the bound."""
    rank = F.floor(F.log2("n") * 16).alias("rank")
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    lowest, held = None, 0
    for row in sorted(counts.groupBy(rank).count().collect(), reverse=True):
        held += row["count"]
        if held > KNOWN_WORDS:
            break
        lowest = row["rank"]
    known = [] if lowest is None else counts.where(rank >= lowest).select("word", "n").collect()
    known = sorted(((bytes(r["word"]), r["n"]) for r in known), key=lambda r: (-r[1], r[0]))
    mass = np.full(SYMBOLS, 0.5)
    shared = (F.crc32(F.substring("word", -SUFFIX_BYTES, SUFFIX_BYTES)) % SHARED_SYMBOLS + OWN_SYMBOLS).alias("symbol")
    for row in counts.groupBy(shared).agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        mass[row["symbol"]] += row["mass"]
    symbols = np.array([shared_symbol(w) if at >= OWN_SYMBOLS else at for at, (w, _) in enumerate(known)], np.uint16)
    for at, (word, n) in enumerate(known[:OWN_SYMBOLS]):
        mass[at] = n + 0.5
        mass[shared_symbol(word)] -= n + 0.5
    mass = np.maximum(mass, 0.5)
    log_shared = np.where(np.arange(SYMBOLS) >= OWN_SYMBOLS, np.log10(mass), 0)
    log_counts = np.log10(np.array([n for _, n in known], np.float64) + 0.5)
    return Lexicon({w: at for at, (w, _) in enumerate(known)}, symbols, log_counts, log_shared, mass / mass.sum(), int(totals[0] or 0), totals[1])


ENCODED = [
    T.StructField("row", T.LongType()),
    T.StructField("codes", T.BinaryType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("log_counts", T.DoubleType()),
    T.StructField("log_shares", T.DoubleType()),
    T.StructField("rare", T.ArrayType(T.BinaryType())),
    T.StructField("times", T.ArrayType(T.LongType())),
]


def encode(data: bytes, lexicon: Lexicon) -> tuple:
    """A text's symbols, its sums over words in the lexicon, and its other words with their counts."""
    found = [*words(data), END]
    at = np.fromiter(map(lexicon.places.get, found, repeat(-1)), np.int64, len(found))
    codes = np.empty(len(found), np.uint16)
    known = at >= 0
    codes[known] = lexicon.symbols[at[known]]
    rare = [found[k] for k in np.flatnonzero(~known)]
    codes[~known] = [shared_symbol(w) for w in rare]
    logs = lexicon.log_counts[at[known]]
    shares = logs[codes[known] >= OWN_SYMBOLS].sum() - lexicon.log_shared[codes].sum()
    counts = Counter(rare)
    return codes.tobytes(), len(found), int(known.sum()), float(logs.sum()), float(shares), list(counts), list(counts.values())


def _by_length(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order from longest to shortest, all symbols, each text's start, and how many texts reach each place."""
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    starts = np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
    reach = len(texts) - np.cumsum(np.bincount(lengths))[:-1]
    return order, np.concatenate([texts[k] for k in order]), starts, reach


def log_likelihoods(texts: list[np.ndarray], chain: Chain) -> np.ndarray:
    """log10 of the probability of each symbol sequence, all texts moving on together."""
    order, flat, starts, reach = _by_length(texts)
    total, state = np.zeros(len(texts)), None
    for place, n in enumerate(reach):
        state = chain.emits[flat[starts[:n] + place]] * (chain.start if state is None else state[:n] @ chain.moves)
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(texts: list[np.ndarray], chain: Chain) -> np.ndarray:
    """Baum-Welch counts of starts, moves and emissions over the sequences, in one row."""
    _, flat, starts, reach = _by_length(texts)
    seen, states, scales = [], [], []
    for place, n in enumerate(reach):
        symbols = flat[starts[:n] + place]
        state = chain.emits[symbols] * (states[-1][:n] @ chain.moves if states else chain.start)
        scale = state.sum(axis=1, keepdims=True)
        seen.append(symbols)
        states.append(state / scale)
        scales.append(scale)
    moves, after = np.zeros_like(chain.moves), np.ones_like(states[-1])
    weights = [states[-1]]
    for place in range(len(reach) - 2, -1, -1):
        ahead = after * chain.emits[seen[place + 1]] / scales[place + 1]
        n = len(ahead)
        moves += states[place][:n].T @ ahead * chain.moves
        after = np.ones_like(states[place])
        after[:n] = ahead @ chain.moves.T
        weights.append(states[place] * after)
    start, symbols, weight = weights[-1].sum(axis=0), np.concatenate(seen), np.concatenate(weights[::-1])
    emits = [np.bincount(symbols, weight[:, k], SYMBOLS) for k in range(weight.shape[1])]
    return np.concatenate([start, moves.ravel(), *emits])


def chain_from(counts: np.ndarray, unigram: np.ndarray, prior: float = 50.0) -> Chain:
    """Probabilities from expected counts, smoothed towards the corpus frequencies."""
    start = counts[:STATES] + 1
    moves = counts[STATES : STATES + STATES**2].reshape(STATES, STATES) + 1
    emits = counts[STATES + STATES**2 :].reshape(STATES, SYMBOLS) + prior * unigram
    return Chain(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), np.ascontiguousarray((emits / emits.sum(axis=1, keepdims=True)).T))


def segments(codes: bytes) -> list[np.ndarray]:
    whole = np.frombuffer(codes, np.uint16)
    return [whole[k : k + SEGMENT] for k in range(0, len(whole), SEGMENT)]


def first_chain(sample: list[np.ndarray], unigram: np.ndarray, rounds: int, seed: int = 7) -> Chain:
    """A chain trained on the sample alone, from random state weights per passage."""
    rng = np.random.default_rng(seed)
    counts = np.ones(STATES + STATES**2 + STATES * SYMBOLS)
    counts[STATES : STATES + STATES**2] += (np.eye(STATES) * 50).ravel()
    emits = np.zeros((STATES, SYMBOLS))
    for passage in sample:
        np.add.at(emits[rng.integers(STATES)], passage, 1)
    counts[STATES + STATES**2 :] = emits.ravel()
    chain = chain_from(counts, unigram)
    for _ in range(rounds if sample else 0):
        chain = chain_from(expected_counts(sample, chain), unigram)
    return chain


def train_chain(
    encoded: DataFrame, unigram: np.ndarray, tokens: int, sample_size: int = 1500, sample_rounds: int = 25, corpus_rounds: int = 2
) -> Chain:
    """Baum-Welch: first on ``sample_size`` passages, then over all of them."""

    def passages(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            for part in segments(row["codes"]):
                yield (part.tobytes(),)

    codes = encoded.select("codes")
    parts = map_rows(codes, [T.StructField("part", T.BinaryType())], passages)
    sample = hash_sample(parts, ["part"], sample_size, tokens // SEGMENT)
    sample = [np.frombuffer(r["part"], np.uint16) for r in sample.collect()]
    chain = first_chain(sample, unigram, sample_rounds)
    for _ in range(corpus_rounds):

        def expected(found: Iterator[dict], chain: Chain = chain) -> Iterator[tuple]:
            total, held = 0, []
            for row in found:
                held += segments(row["codes"])
                while len(held) >= SEGMENTS_AT_ONCE:
                    total = total + expected_counts(held[:SEGMENTS_AT_ONCE], chain)
                    del held[:SEGMENTS_AT_ONCE]
            if held:
                total = total + expected_counts(held, chain)
            if np.ndim(total):
                yield from ((int(k), float(total[k])) for k in np.flatnonzero(total))

        sums = map_rows(codes, [T.StructField("place", T.IntegerType()), T.StructField("weight", T.DoubleType())], expected)
        counts = np.zeros(STATES + STATES**2 + STATES * SYMBOLS)
        for row in sums.groupBy("place").agg(F.sum("weight").alias("weight")).collect():
            counts[row["place"]] = row["weight"]
        chain = chain_from(counts, unigram)
    return chain


def language_model_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learned from the rows that meet ``learn``.

    Returns ``<id_col>``, ``held_out`` (not learned from), ``n_tokens``, ``n_known``
    (tokens that training saw), ``train_tokens``, ``base_score`` (log10 under the
    smoothed word frequencies) and ``score`` (log10 under the hidden Markov
    model). One row per input row; null texts are empty ones, a single end.
    Without any training rows all words are unknown. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "word-counts")
    word_counts(docs.where("learn")).write.parquet(path)
    counts = spark.read.parquet(path)
    lexicon = build_lexicon(counts)

    def coded(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            yield row["id"], row["learn"], row["row"], *encode(row["data"], lexicon)

    source = docs.select("id", "learn", F.monotonically_increasing_id().alias("row"), utf8("text").alias("data"))
    path = scratch_path(spark, "encoded-texts")
    map_rows(source, [source.schema["id"], source.schema["learn"], *ENCODED], coded).write.parquet(path)
    encoded = spark.read.parquet(path)
    chain = train_chain(encoded.where("learn"), lexicon.unigram, lexicon.tokens)

    def scored(found: Iterator[dict]) -> Iterator[tuple]:
        def out(held: list[dict]) -> Iterator[tuple]:
            likely = log_likelihoods([np.frombuffer(r["codes"], np.uint16) for r in held], chain)
            for row, value in zip(held, likely, strict=True):
                yield *(row[c] for c in kept), float(value) + row["log_shares"]

        held: list[dict] = []
        n_words = 0
        for row in found:
            held.append(row)
            n_words += row["n_tokens"]
            if len(held) >= DOCS_AT_ONCE or n_words >= WORDS_AT_ONCE:
                yield from out(held)
                held, n_words = [], 0
        if held:
            yield from out(held)

    kept = ["id", "learn", "row", "n_tokens", "n_known", "log_counts"]
    model = map_rows(encoded.drop("rare", "times"), [*(encoded.schema[c] for c in kept), T.StructField("log_model", T.DoubleType())], scored)
    rare = encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), "x.times")
    found = F.coalesce(F.col("n"), F.lit(0))
    rare = (
        rare.join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(found + 0.5) * F.col("times")).alias("rare_logs"), F.sum(F.when(found > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    )
    whole = float(np.log10(lexicon.tokens + 0.5 * (lexicon.distinct + 1)))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return model.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + logs - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("log_model") + logs).alias("score"),
    )
