"""From raw documents to a training corpus: keep good texts, drop copies and
benchmark passages, and mix the sources.

Each stage takes the documents that the one before it kept, and its result is
stored in the shared folder before the next begins, so a lost executor repeats
one stage at most.

Every row is a document of its own, told apart by a key that the first stage adds and
the last one drops. So rows without a ``doc_id`` and rows that share one are judged each
by its own text. Of equal texts, the one with the longest original stays, and of near
copies the one with the smallest ``doc_id``. A null text counts as empty. Documents
may have any other columns, except one named like that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.benchmark_leaks import benchmark_leaks
from ledgerline.llm.exact_duplicates import exact_duplicates
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.quality import quality_scores, train
from ledgerline.llm.queries import QUALITY_THRESHOLD, SCHEDULES
from ledgerline.session import scratch_path
from ledgerline.tables import load


ROW = "__corpus_row__"


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique key each, in the order of ``doc_id``, null last. New
    keys are stored with their rows, since computing them again could deal them anew."""
    if ROW in docs.columns:
        return docs
    path = scratch_path(spark, "keyed-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    docs.withColumn(ROW, key).write.parquet(path)
    return spark.read.parquet(path)


def _number(key: str) -> Column:
    """The part of a key that is unique by itself."""
    return F.col(key)["number"]


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have, in any case of letters."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key is in ``kept``."""
    name = _unused(docs, "kept_row")
    return docs.join(kept.select(_number(ROW).alias(name)), _number(ROW) == F.col(name), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from all labels, accepts."""
    docs = _keyed(spark, docs)
    model = train(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"), "quality")
    return _only(docs, quality_scores(docs, model, ROW).where(F.col("score") >= QUALITY_THRESHOLD))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    docs = _keyed(spark, docs)
    return _only(docs, exact_duplicates(docs, ROW).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    docs = _keyed(spark, docs)
    return _only(docs, near_duplicate_groups(docs, ROW).where(_number(ROW) == _number("component_id")))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    docs = _keyed(spark, docs)
    name = _unused(docs, "leak_row")
    leaks = benchmark_leaks(docs, load(spark, data_dir, "benchmark"), ROW).select(_number(ROW).alias(name))
    return docs.join(leaks, _number(ROW) == F.col(name), "left_anti")


def in_training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix reads, with the words taken of each and its position. Columns
    of the mix that the documents have too keep the documents' values."""
    docs = _keyed(spark, docs)
    mix = mix_sources(docs, SCHEDULES, total_share=1.5, id_col=ROW, order_cols=("doc_id", "text")).where("taken > 0")
    row, place, own = _unused(docs, "mixed_row"), _unused(docs, "mixed_place"), {c.lower() for c in docs.columns}
    mix = mix.select(_number(ROW).alias(row), F.col("position").alias(place), *(c for c in mix.columns if c.lower() not in own))
    return docs.join(mix, _number(ROW) == F.col(row)).orderBy(place, ROW).drop(row, place, ROW)


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", in_training_order),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
