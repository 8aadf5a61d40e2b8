"""The corpus pipeline over small tables with planted copies and passages. All texts are
made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import text

PASSAGE = text(5000, 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose, marked junk, copies, a passage, odd rows and a column that clashes with the mix's."""
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(k, text(k, 80), f"s{k % 2}") for k in range(60)]
    docs += [(100 + k, text(k + 500, 80).replace(" ", "### "), "s0") for k in range(40)]
    docs += [(200, text(1, 80) + " \n", "s0"), (201, text(2, 300), "s1"), (202, text(2, 300) + " end", None)]
    docs += [(203, f"{text(9001, 60)} {PASSAGE} {text(9002, 60)}", "s1"), (3, text(3, 80), "s1"), (None, text(7000, 80), "s0"), (204, None, "s0")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("size", F.lit("as given"))
    table.write.parquet(f"{root}/documents.parquet")
    labels = [(k, int(k < 100), 0) for k in [*range(40), *range(100, 130)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_drops_what_it_should_and_no_more(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def ids(stage, given=docs):
        kept = dict(corpus_pipeline.STAGES)[stage](spark, given, folder)
        assert kept.columns[: len(given.columns)] == given.columns
        return sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect())

    known = sorted(r["doc_id"] for r in docs.where("doc_id is not null").collect())
    assert not set(ids("quality classifier")) & set(range(100, 140)) and set(range(60)) <= set(ids("quality classifier"))
    assert ids("exact duplicates") == sorted(set(known) - {1})
    assert {201, 202} - set(ids("near duplicates")) == {202}
    assert ids("benchmark passages") == [k for k in known if k != 203]
    assert len(ids("source mix")) == len(set(ids("source mix"))) + 1, "the repeated row stays repeated, not multiplied"
    for stage, _ in corpus_pipeline.STAGES:
        assert ids(stage, docs.where("false")) == []


def test_rows_without_an_id_or_sharing_one_are_judged_alone(spark, folder):
    texts = [text(k + 300, 80) for k in range(4)]
    rows = [(None, texts[0], "s0"), (None, texts[1], "s0"), (5, texts[2], "s0"), (5, f"{texts[3]} {PASSAGE}", "s0"), (None, PASSAGE, "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name, stage in corpus_pipeline.STAGES:
        kept = sorted(r["text"] for r in stage(spark, docs, folder).collect())
        assert kept == sorted(texts[:3] if name == "benchmark passages" else [r[1] for r in rows]), name


def test_pipeline_returns_each_document_once_in_training_order(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    found = [r["doc_id"] for r in rows]
    assert len(found) == len(set(found)) and None in found, "a good text without an id stays"
    assert not set(found) & {1, 202, 203, 204, *range(100, 140)}
    assert {r["size"] for r in rows} == {"as given"} and all(r["taken"] > 0 for r in rows)


def test_columns_named_like_internal_ones_change_nothing(spark, folder):
    docs = spark.createDataFrame([(k, text(k + 900, 50), f"s{k % 2}") for k in range(30)], "doc_id long, text string, source string")
    names = ("position", "Taken", "corpus_row", "kept_row", "leak_row", "mixed_row", "mixed_place")
    clashing = docs.withColumns({name: -F.col("doc_id") for name in names})
    for name in ("exact duplicates", "benchmark passages", "source mix"):
        stage = dict(corpus_pipeline.STAGES)[name]
        plain, odd = ([r["doc_id"] for r in stage(spark, d, folder).collect()] for d in (docs, clashing))
        assert (odd == plain) if name == "source mix" else (sorted(odd) == sorted(plain)), name
