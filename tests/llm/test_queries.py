"""Every corpus query over whole tables, against what plain Python makes of its definition."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from ledgerline.llm import queries
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = re.compile(r"[\x20\x09-\x0D]")
UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def fold(doc_id) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def rows(df, *columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(UPPER))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicates(spark, folder, docs):
    prints = np.array([fingerprint(text) for _, text, _ in docs], np.uint64)
    groups = np.array([i for i, _, _ in docs])
    before = None
    while before is None or (groups != before).any():
        before = groups.copy()
        for k, own in enumerate(prints):
            near = np.bitwise_count(prints ^ own) <= 3
            groups[near] = groups[near].min()
    want = Counter((i, f"{int(p):016x}", int(g)) for (i, _, _), p, g in zip(docs, prints, groups, strict=True))
    assert rows(queries.near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == want


def test_quality_scores(spark, folder, docs):
    found = queries.quality_scores(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in found) == Counter((i, fold(i) == 0) for i, _, _ in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


def test_language_model_base_scores(spark, folder, docs):
    tokens = [[*WORD.findall(text.translate(UPPER)), ""] for _, text, _ in docs]
    counts = Counter(t for (i, _, _), found in zip(docs, tokens, strict=True) if fold(i) != 1 for t in found)
    total = counts.total()
    whole = math.log10(total + 0.5 * (len(counts) + 1))
    want = sorted(
        (i, fold(i) == 1, len(found), sum(t in counts for t in found), total, sum(math.log10(counts[t] + 0.5) - whole for t in found))
        for (i, _, _), found in zip(docs, tokens, strict=True)
    )
    got = sorted(queries.language_model_scores(spark, folder).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score").collect())
    assert [tuple(r)[:5] for r in got] == [w[:5] for w in want]
    assert np.allclose([r.base_score for r in got], [w[5] for w in want])


def digest(spans: list[tuple[str, int, int]]) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_secrets(spark, folder, docs):
    assign = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = Counter()
    for i, text, _ in docs:
        found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 12]
        found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = Counter(k for k, _, _ in found)
        found.sort(key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))
        want[i, kinds["assign"], kinds["access"], kinds["hex"], digest(found)] += 1
    assert rows(queries.secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_source_mix(spark, folder, docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(WORD.findall(text))
    found = queries.source_mix(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.source_size) for r in found) == Counter((i, len(WORD.findall(t)), sizes[s]) for i, t, s in docs)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    assert abs(sum(r.taken for r in found) - 1.5 * sizes.total()) <= 2 * len(sizes)


def test_exact_duplicates(spark, folder, docs):
    groups: dict[str, list] = {}
    for i, text, _ in docs:
        groups.setdefault(SPACE.sub("", text), []).append((-len(text), i))
    want = Counter((i, min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g)
    found = queries.exact_duplicates(spark, folder)
    assert rows(found, "doc_id", "keep_id", "group_size", "text_sha256") == want
    assert found.where("kept").count() == len(groups)


def test_web_archive_round_trip(spark):
    folder = data_dir("sf0.001")
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {body: page for page, body in sorted(pages.items())}
    want = Counter()
    for page, body in pages.items():
        refers = last[body] if len(body) >= 1000 and last[body] != page else None
        want[page, len(body), hashlib.sha1(body).hexdigest(), "response" if refers is None else "revisit", refers] += 1
    found = queries.web_archive_round_trip(spark, folder)
    assert rows(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_filtered_urls(spark, folder):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    want = Counter()
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        _, found, rest = (r.url or "").partition("://")
        host = re.match(r"[^/?#]*", rest, re.S)[0]
        path = re.match(r"[^?#]*", rest[len(host) :], re.S)[0]
        host = host.translate(UPPER)
        parts = [(name, *name.partition("/")[::2]) for name in rules]
        fits = [name for name, at, start in parts if f".{host}".endswith(f".{at}") and path.startswith(f"/{start}")]
        want[r.page_id, host, path, max(fits, key=len, default=None)] += 1
    found = queries.filtered_urls(spark, folder)
    assert rows(found, "page_id", "host", "path", "rule") == want
    assert all(r.verdict == rules.get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in found.collect())
