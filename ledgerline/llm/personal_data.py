"""Personal data by anchors: one automaton pass over a text finds at-signs, plus
signs, digits, URL schemes and identifier cues, and a small parser for each kind
of data expands the anchor to both sides and validates what it finds."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import map_rows

KINDS = ("email", "ip", "card", "phone", "login", "iban")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/?#:@]+:[^\s/?#@]+)@")
IBAN = re.compile(r"[ \t:=#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")

Found = tuple[int, tuple[int, int] | None]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def email(text: str, at: int, free: int) -> Found:
    start = at
    while start > free and text[start - 1] in MAIL_NAME:
        start -= 1
    host = HOST.match(text, at + 1)
    return (host.end(), (start, host.end())) if host and start < at else (free, None)


def ip(text: str, at: int, free: int) -> Found:
    match = ADDRESS.match(text, at)
    if not match:
        return NUMBER.match(text, at).end(), None
    parts = (p.lstrip("0") for p in match[0].split("."))
    return match.end(), match.span() if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts) else None


def card(text: str, at: int, free: int) -> Found:
    match = CARD.match(text, at)
    if not match:
        return at + 1, None
    digits = match[0].replace(" ", "").replace("-", "")
    return match.end(), match.span() if 13 <= len(digits) <= 19 and luhn(digits) else None


def phone(text: str, at: int, free: int) -> Found:
    match = PHONE.match(text, at)
    if not match:
        return at + 1, None
    return match.end(), match.span() if 9 <= sum(map(str.isdigit, match[0])) <= 15 else None


def login(text: str, at: int, free: int) -> Found:
    """The name and password before the host of a URL."""
    match = LOGIN.match(text, at)
    return (match.end(), match.span(1)) if match else (at + 1, None)


def iban(text: str, at: int, free: int) -> Found:
    """The account number that follows its cue, up to where its check digits fit."""
    match = IBAN.match(text, at + 4)
    if not match:
        return at + 1, None
    end = match.end(1)
    while end - match.start(1) >= 15:
        number = text[match.start(1) : end].replace(" ", "")
        if text[end - 1] != " " and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return end, (match.start(1), end)
        end -= 1
    return at + 1, None


PARSERS: dict[str, Callable[[str, int, int], Found]] = {
    "email": email, "ip": ip, "card": card, "phone": phone, "login": login, "iban": iban,
}


def anchors() -> ahocorasick.Automaton:
    """Anchor texts, each with its length and the kinds of data it may belong to."""
    found = {"@": ("email",), "+": ("phone",), "://": ("login",), "IBAN": ("iban",), "Iban": ("iban",), "iban": ("iban",)}
    automaton = ahocorasick.Automaton()
    for text, kinds in (found | dict.fromkeys("0123456789", ("ip", "card"))).items():
        automaton.add_word(text, (len(text), kinds))
    automaton.make_automaton()
    return automaton


def find_personal_data(text: str, automaton: ahocorasick.Automaton) -> dict[str, list[tuple[int, int]]]:
    """Start and end of each find from the anchors, in code points, by kind. Finds of a kind don't
    overlap; text that fails validation is passed over as a whole."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)
    for last, (length, kinds) in automaton.iter(text):
        at = last - length + 1
        for kind in kinds:
            if at >= free[kind]:
                free[kind], span = PARSERS[kind](text, at, free[kind])
                if span:
                    found[kind].append(span)
    return found


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, spans`` for every row; ``spans`` lists ``kind, start, end`` by kind
    and place. Null and empty texts have none. Other columns are ignored."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        automaton = anchors()
        for row in found:
            spans = find_personal_data(row["text"], automaton) if row["text"] else {}
            yield row["id"], [(kind, *span) for kind, at in spans.items() for span in at]

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_rows(source, [T.StructField(id_col, source.schema["id"].dataType), T.StructField("spans", SPANS)], rows)


SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
