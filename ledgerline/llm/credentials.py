"""Secrets in texts: known patterns, and automata that learn what credentials look like.

Known patterns label credentials in the corpus. From a bounded sample of them a
prefix tree of character classes is built, and states whose futures don't differ
by more than chance are merged, which leaves a small probabilistic automaton. A
second one is learned from ordinary long words. Every other long run of
credential characters is then scored by how much better the first explains it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.personal_data import SPANS
from ledgerline.llm.text import hash_sample, map_rows
from ledgerline.session import scratch_path

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
END = "$"
CLASSES = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0" * 10 + "a" * 6 + "g" * 20 + "A" * 6 + "G" * 20
)


def known_secrets(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and credential of each known pattern; those of one kind don't overlap."""
    if "=" in text or ":" in text:
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= 12:
                yield "assign", *match.span(), match[2]
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for match in pattern.finditer(text):
            yield kind, *match.span(), match[0]


def free_runs(text: str, spans: list[tuple[str, int, int, str]]) -> Iterator[tuple[int, str]]:
    """Start and text of each long run of credential characters that no known span touches."""
    taken = sorted((start, end) for _, start, end, _ in spans)
    at, reach = 0, 0
    for match in RUN.finditer(text):
        while at < len(taken) and taken[at][0] < match.end():
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= match.start():
            yield match.start(), match[0]


@dataclass
class State:
    """How often each symbol was seen here, and the state that follows it."""

    counts: dict[str, int] = field(default_factory=dict)
    after: dict[str, State] = field(default_factory=dict)

    def add(self, symbols: str) -> None:
        state = self
        for symbol in symbols:
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            state = state.after.setdefault(symbol, State())


def alike(a: State, b: State, chance: float) -> bool:
    """Whether two states' futures differ by no more than sampling explains."""
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        n, m = sum(a.counts.values()), sum(b.counts.values())
        if not n or not m:
            continue
        limit = math.sqrt(0.5 * math.log(2 / chance)) * (n**-0.5 + m**-0.5)
        if limit >= 1:
            continue
        if any(abs(a.counts.get(s, 0) / n - b.counts.get(s, 0) / m) > limit for s in a.counts.keys() | b.counts.keys()):
            return False
        stack += [(a.after[s], b.after[s]) for s in a.after.keys() & b.after.keys()]
    return True


def fold(into: State, state: State) -> None:
    """Add a state's counts and everything after it to another."""
    stack = [(into, state)]
    while stack:
        into, state = stack.pop()
        for symbol, n in state.counts.items():
            into.counts[symbol] = into.counts.get(symbol, 0) + n
        for symbol, after in state.after.items():
            if symbol in into.after:
                stack.append((into.after[symbol], after))
            else:
                into.after[symbol] = after


def infer(samples: list[str], chance: float = 0.05) -> State:
    """The merged automaton of the samples' character classes.

    States settle one by one, the most often reached first: each is merged with
    the first settled state that it is alike, or settles itself."""
    root = State()
    for sample in samples:
        root.add(sample.translate(CLASSES) + END)
    settled = [root]
    while True:
        known = set(map(id, settled))
        edge = [(sum(t.counts.values()), s, state) for state in settled for s, t in state.after.items() if id(t) not in known]
        if not edge:
            return root
        _, symbol, parent = max(edge, key=lambda e: e[0])
        state = parent.after[symbol]
        twin = next((s for s in settled if alike(s, state, chance)), None)
        if twin is None:
            settled.append(state)
        else:
            parent.after[symbol] = twin
            fold(twin, state)


def bits(root: State, text: str) -> float:
    """log2 of the text's probability per symbol; 16 symbols are possible anywhere."""
    total, state = 0.0, root
    symbols = text.translate(CLASSES) + END
    for symbol in symbols:
        total += math.log2((state.counts.get(symbol, 0) + 0.05) / (sum(state.counts.values()) + 0.05 * 16))
        state = state.after.get(symbol, root)
    return total / len(symbols)


@dataclass
class Grammar:
    """Automata of credentials and of ordinary words, and how far apart their scores must be."""

    secret: list[State]
    ordinary: State
    margin: float = 0.5

    def score(self, text: str) -> float:
        return max((bits(s, text) for s in self.secret), default=-math.inf) - bits(self.ordinary, text)


def learn_grammar(labelled: dict[str, list[str]], ordinary: list[str]) -> Grammar:
    """Learn from credentials by kind and ordinary runs. The margin lies above the
    score of every ordinary run of the sample."""
    grammar = Grammar([infer(v) for v in labelled.values() if v], infer(ordinary))
    grammar.margin = max([grammar.margin, *map(grammar.score, ordinary)]) if grammar.secret else math.inf
    return grammar


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = 400) -> DataFrame:
    """``<id_col>, spans`` for every row; ``spans`` lists ``kind, start, end`` by place.

    The grammar is learned from ``samples`` credentials of each known kind and as
    many ordinary runs, chosen by hash from the whole corpus; runs with digits
    don't count as ordinary. Where no credential is known, nothing is added to
    the known patterns. Null and empty texts have no spans."""
    spark = docs.sparkSession

    def known(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            text = row["text"] or ""
            spans = list(known_secrets(text))
            yield row["id"], spans, list(free_runs(text, spans))

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    value = T.StructField("value", T.StringType())
    runs = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), value]))
    spans = T.ArrayType(T.StructType([*SPANS.elementType, value]))
    path = scratch_path(spark, "secret-candidates")
    map_rows(source, [source.schema["id"], T.StructField("known", spans), T.StructField("runs", runs)], known).write.parquet(path)
    stored = spark.read.parquet(path)

    def sample(column: str, kind: str | None = None) -> list[str]:
        values = stored.select(F.explode(column).alias("x")).where(F.lit(True) if kind is None else F.col("x.kind") == kind)
        values = values.select("x.value").where(F.lit(kind is not None) | ~F.col("value").rlike("[0-9]")).distinct()
        return [r["value"] for r in hash_sample(values, ["value"], samples, values.count()).collect()]

    grammar = learn_grammar({kind: sample("known", kind) for kind in KINDS[:3]}, sample("runs"))

    def scored(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            spans = [(s["kind"], s["start"], s["end"]) for s in row["known"]]
            spans += [("learned", r["start"], r["start"] + len(r["value"])) for r in row["runs"] if grammar.score(r["value"]) > grammar.margin]
            yield row["id"], sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))

    return map_rows(stored, [T.StructField(id_col, source.schema["id"].dataType), T.StructField("spans", SPANS)], scored)
