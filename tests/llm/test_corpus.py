"""Corpus operations against brute force, on small tables with odd rows. All texts,
credentials and personal data here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import benchmark_leaks as leaks
from ledgerline.llm import credentials, exact_duplicates, language_model, mixing, near_duplicates, quality, url_filter, web_archive
from ledgerline.llm import personal_data as private

WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu", "so") for b in ("ra", "ti", "po", "den", "gul", "fex", "Ä")]


def text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, copies, a repeated row, a null id and clashing column names."""
    rows = [(k, text(k), f"s{k % 3}") for k in range(30)]
    rows += [(40, text(1) + "  \n", "s0"), (41, None, None), (42, "", "s1"), (43, " \t", None), (44, text(2), "s2"), (44, text(2), "s2")]
    rows += [(None, text(2), "s1"), (45, "one", "s0"), (46, text(99, 30_000), "s0")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.withColumns({c: F.lit(1) for c in ("id", "key", "row", "data", "size", "print", "n", "bucket")}).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("key_bits,capacity", [(64, 1000), (64, 1), (1, 1000), (1, 4)])
def test_exact_duplicates_match_brute_force(docs, key_bits, capacity):
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row.text or ""), []).append((-len(row.text or ""), row.doc_id is None, row.doc_id))
    want = sorted(
        (str(i), str(min(g)[2]), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, _, i in g
    )
    found = exact_duplicates.exact_duplicates(docs, key_bits=key_bits, capacity=capacity).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_exact_duplicates_of_an_empty_table(empty):
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_overfull_buckets_split():
    assert exact_duplicates.directory(np.array([9, 1, 1, 1]), 5) == [(0, 1, 2), (1, 1, 1), (2, 2, 1)]


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    near = seeds[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)) ^ np.uint64(5)
    points = np.unique(np.concatenate([seeds, near]))
    limit, near_duplicates.LEAF_SIZE = near_duplicates.LEAF_SIZE, 50
    try:
        found = list(near_duplicates.links(points, 3))
    finally:
        near_duplicates.LEAF_SIZE = limit
    assert _components(points, found) == _components(
        points, [(int(p), int(q)) for p in points for q in points[np.bitwise_count(points ^ p) <= 3]]
    )


def _components(points, links):
    root = {int(p): int(p) for p in points}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {p: find(p) for p in root}


def test_near_duplicate_groups_on_odd_rows(docs, empty):
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    group = {r.doc_id: r.component_id for r in found}
    assert group[40] == 1 and group[44] == 2 and group[None] == 2
    assert {group[41], group[42], group[43]} == {41}
    assert {r.fingerprint for r in found if r.doc_id == 41} == {"0" * 16}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_language_model_counts_and_probabilities(docs, empty):
    found = language_model.language_model_scores(docs, F.col("doc_id") < 20).collect()
    assert len(found) == docs.count()
    bare = next(r for r in found if r.doc_id == 42)
    assert bare.held_out and bare.n_tokens == 1 and bare.n_known == 1
    assert bare.train_tokens == 20 * 61
    assert all(r.score < 0 and r.base_score < 0 for r in found)
    assert language_model.language_model_scores(empty, F.lit(True)).count() == 0


def test_forward_recursion_matches_sum_over_all_state_paths():
    rng = np.random.default_rng(0)
    chain = language_model.Chain(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), rng.random((5, 2)))
    texts = [np.array([0, 3, 1]), np.array([2]), np.array([4, 4, 0, 1, 2])]
    for words, value in zip(texts, language_model.log_likelihoods(texts, chain), strict=True):
        total = 0.0
        for path in np.ndindex(*[2] * len(words)):
            p = chain.start[path[0]] * chain.emits[words[0], path[0]]
            for k in range(1, len(words)):
                p *= chain.moves[path[k - 1], path[k]] * chain.emits[words[k], path[k]]
            total += p
        assert np.isclose(value, np.log10(total))


def test_classifier_tells_held_out_noise_from_prose(spark):
    rows = [(k, text(k) if k % 2 else text(k).replace(" ", "### "), k % 2) for k in range(200)] + [(500, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.drop("quality"), docs.drop("text"), "quality", where=F.col("doc_id") < 120)
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, model).collect()}
    assert all((scores[k] > 0.5) == bool(k % 2) for k in range(120, 200))
    assert 0 <= scores[500] <= 1


def test_classifier_learns_from_one_text_of_a_repeated_id(spark, monkeypatch):
    docs = spark.createDataFrame([(k % 3, text(k)) for k in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(3)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "fit", lambda samples: [label for _, _, label in samples])
    assert quality.train(docs, labels, "quality") == [0, 1, 0]


def test_known_and_learned_credentials(spark):
    rng = random.Random(3)

    def secret():
        return "".join(rng.choice("ghjkmnpq") + rng.choice("0123456789") for _ in range(12))

    rows = [(k, f'{text(k, 20)} {"verylongordinaryword" + rng.choice(WORDS).lower()} token = "{secret()}" end') for k in range(80)]
    rows += [(100, f"é {secret()} rest"), (101, None), (102, "")]
    found = {r.doc_id: r.spans for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([s.kind for s in found[k]] == ["assign"] for k in range(80))
    assert [tuple(s) for s in found[100]] == [("learned", 2, 26)]
    assert found[101] == found[102] == []


def test_only_runs_clear_of_known_credentials_are_candidates():
    rng = random.Random(5)
    for _ in range(2000):
        sample = "".join(rng.choice(["token=", "abcdef012345", "AKIA", "QWERTY1234", " ", "/", ": ", "xyz"]) for _ in range(25))
        spans = list(credentials.known_secrets(sample))
        clear = [m for m in credentials.RUN.finditer(sample) if all(m.end() <= start or end <= m.start() for _, start, end, _ in spans)]
        assert list(credentials.free_runs(sample, spans)) == [(m.start(), m[0]) for m in clear]


def test_personal_data_matches_plain_patterns():
    rng, automaton = random.Random(1), private.anchors()
    for _ in range(3000):
        sample = "".join(rng.choice(["1", "25", "9", " ", "-", ".", "@", "a", "b.c", "+", "(", "::", "é"]) for _ in range(30))
        found = private.find_personal_data(sample, automaton)
        assert found["email"] == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", sample)]
        phones = [m for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", sample) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert found["phone"] == [m.span() for m in phones]
        hosts = [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", sample) if max(map(int, m[0].split("."))) <= 255]
        assert found["ip"] == [m.span() for m in hosts]
        cards = [(m, re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"[0-9]([ -]?[0-9])+", sample)]
        assert found["card"] == [m.span() for m, digits in cards if 13 <= len(digits) <= 19 and private.luhn(digits)]
    found = private.find_personal_data("ftp://me:pass@host.example IBAN: GB82 WEST 1234 5698 7654 32 x", automaton)
    assert found["login"] == [(6, 13)] and found["iban"] == [(33, 60)]


def test_mix_reaches_targets(docs, empty):
    plan = [mixing.Schedule(4, 2), mixing.Schedule(0.5, 1.5)]
    found = mixing.mix_sources(docs, plan, total_share=1.5).collect()
    assert len(found) == docs.count()
    taken = {}
    for r in found:
        taken[r.target] = taken.get(r.target, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size and (r.position is None) == (r.taken == 0)
    assert all(abs(target - words) <= 2 for target, words in taken.items())
    assert mixing.mix_sources(empty, plan).count() == 0


def targets(sizes, shares, total, most=2.0):
    """Divide by share, cap, and share out again what the capped ones leave."""
    found, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        rest, weight = total - sum(f for k, f in enumerate(found) if k not in open_), sum(shares[k] for k in open_)
        full = {k for k in open_ if rest * shares[k] / weight >= most * sizes[k]}
        for k in full or open_:
            found[k] = most * sizes[k] if full else rest * shares[k] / weight
        if not full:
            break
        open_ -= full
    return found


def test_mix_targets_of_many_sources_match_brute_force(spark):
    rng = random.Random(8)
    sizes = [int(10 ** rng.uniform(0, 3)) for _ in range(300)]
    names = sorted(f"é{k}" if k % 7 else f"Z{k}" for k in range(299)) + [None]
    docs = spark.createDataFrame([(k, "w " * n, name) for k, (n, name) in enumerate(zip(sizes, names))], "doc_id long, text string, source string")
    plan = [mixing.Schedule(4, 2), mixing.Schedule(0.5, 1.5), mixing.Schedule(2, 2)]
    want = targets(sizes, [(3, 1, 2)[k % 3] for k in range(300)], 1.5 * sum(sizes))
    found = {r.doc_id: r for r in mixing.mix_sources(docs, plan, total_share=1.5).collect()}
    assert all(np.isclose(found[k].target, want[k]) and found[k].source_size == sizes[k] for k in range(300))
    assert all(abs(found[k].taken - want[k]) <= 1 for k in range(300))


def test_reworded_benchmark_passage_is_found(spark):
    items = spark.createDataFrame([(k, text(1000 + k, 25)) for k in range(20)] + [(90, None), (91, "too short")], "item_id long, text string")
    words = text(1003, 25).split()
    words[4] = words[11] = "other"
    rows = [(1, f"{text(5)} {' '.join(words).upper()} {text(6)}"), (2, text(7, 200)), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = leaks.benchmark_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 3)]
    assert leaks.benchmark_leaks(docs, items.where("false")).count() == 0


def test_rewritten_and_turned_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    items = {k: text(3000 + k, rng.randint(15, 60)).split() for k in range(60)}

    def reworded(words: list[str], part: float) -> str:
        at = set(rng.sample(range(len(words)), int(part * len(words))))
        return " ".join("other" if k in at else w for k, w in enumerate(words))

    changes = {
        "a tenth reworded": lambda w: reworded(w, 0.1),
        "a fifth reworded": lambda w: reworded(w, 0.2),
        "three tenths reworded": lambda w: reworded(w, 0.3),
        "halves swapped": lambda w: " ".join(w[len(w) // 2 :] + w[: len(w) // 2]),
    }
    rows = [(k, name, f"{text(k, 70)} {change(words)} {text(k + 99)}") for name, change in changes.items() for k, words in items.items()]
    rows += [(1000 + k, "clean", text(5000 + k, 200)) for k in range(100)]
    docs = spark.createDataFrame([(f"{name}:{k}", t) for k, name, t in rows], "doc_id string, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(docs, benchmark).collect()}
    assert found <= {(f"{name}:{k}", k) for name in changes for k in items}
    for name in changes:
        assert sum((f"{name}:{k}", k) in found for k in items) >= 0.9 * len(items), name


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = [(1, "Who was Ada?", "Lovelace"), (2, "was", None), (3, "", None), (4, None, None)]
    rows = [(1, "x who, was ADA lovelace"), (2, "who was ada"), (3, "who ada"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = leaks.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string, answer string"), answer_col="answer")
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (1, 2), (2, 2)]


def test_long_benchmark_passages_are_found(spark):
    items = {k: text(2000 + k, size) for k, size in enumerate([33, 59, 120, 300, 2000])}
    reworded = " ".join("other" if k % 5 == 2 else w for k, w in enumerate(items[3].split()))
    rows = [(k, f"{text(k, 101)} {item} {text(k + 50)}") for k, item in items.items()]
    rows += [(5, f"{text(8)} {reworded} {text(9)}"), (6, " ".join(items[3].split()[:150])), (7, text(10, 400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = leaks.benchmark_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 3)]


def test_archives_round_trip_with_segments(spark, scratch):
    html = {1: "é" * 900, 2: "é" * 900, 3: None, 4: "", 5: "x\r\n\r\nWARC/1.1\r\n" * 300, 6: text(1, 5000)}
    pages = spark.createDataFrame(list(html.items()), "page_id long, html string")
    web_archive.write_archives(pages, scratch + "/warc", "page_id", "html", segment_bytes=777)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(scratch + "/warc")
    found = {int(r.page): r for r in web_archive.read_archives(files).collect()}
    assert found.keys() == html.keys()
    assert found[1].record_type == "revisit" and found[1].refers_to == "2" and found[1].payload_bytes == 1800
    assert all(bytes(found[k].payload) == (html[k] or "").encode() for k in range(2, 7))


def test_cut_off_archives_give_the_records_before_the_cut(spark, scratch):
    """The archive is cut on purpose."""
    pages = spark.createDataFrame([(k, random.Random(k).randbytes(3000).hex()) for k in range(20)], "page_id long, html string").coalesce(1)
    web_archive.write_archives(pages, scratch + "/warc", "page_id", "html")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(scratch + "/warc")
    cut = files.withColumn("content", F.expr("substring(content, 1, length(content) div 2)"))
    html = {str(r.page_id): r.html.encode() for r in pages.collect()}
    found = web_archive.read_archives(cut).collect()
    whole = [r for r in found if r.payload is not None]
    assert 5 <= len(whole) < 20 and len(found) <= len(whole) + files.count()
    assert all(bytes(r.payload) == html[r.page] for r in whole)
    assert web_archive.read_archives(files.withColumn("content", F.lit(b"no archive"))).count() == 0


def test_cut_off_bodies_have_no_payload():
    whole = web_archive.chunked(b"abc" * 9000)
    assert web_archive.unchunked(whole) == b"abc" * 9000
    assert web_archive.unchunked(whole[:-5]) is None and web_archive.unchunked(b"zz\r\n") is None


def test_url_rules_and_model(spark):
    rules = [url_filter.Rule("block", "net/"), url_filter.Rule("allow", "good.net/en/")]
    rows = [(k, f"http://casino{k}.net/bet") for k in range(20)] + [(100 + k, f"https://WWW.good.net/en/{k}?a#b") for k in range(20)]
    rows += [(200, "http://casino.org/bet"), (201, "http://www.good.org/en/7"), (202, None), (203, "no scheme"), (204, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("x"))
    found = {r.page_id: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert found[0].rule == "net/" and found[0].verdict == "block"
    assert (found[100].host, found[100].path, found[100].rule, found[100].verdict) == ("www.good.net", "/en/0", "good.net/en/", "allow")
    assert found[200].verdict == "block" and found[201].verdict == "allow" and found[200].rule is None
    assert all((found[k].host, found[k].path, found[k].verdict) == ("", "", "allow") for k in (202, 203, 204))
    assert url_filter.filter_urls(pages.where("false"), rules).count() == 0
