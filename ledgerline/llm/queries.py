"""Each corpus operation over the tables of a data folder, as ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import benchmark_leaks as leaks
from ledgerline.llm import exact_duplicates as exact
from ledgerline.llm import credentials, language_model, lexical_search, mixing, quality, shingle_join, url_filter, web_archive, whitening
from ledgerline.llm import near_duplicates as near
from ledgerline.llm import personal_data as private
from ledgerline.session import scratch_path
from ledgerline.tables import load

QUALITY_THRESHOLD = 0.3


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ by at most three bits."""
    return near.near_duplicate_groups(load(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each set of equal texts stays."""
    return exact.exact_duplicates(load(spark, data_dir, "documents"))


def _fold(parts: int = 5) -> Column:
    """Which of five folds a document is in, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is marked as good, learned from four fifths of the labels."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = quality.train(docs, labels, "quality", where=_fold() != 0)
    scores = quality.quality_scores(docs, model)
    return scores.select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document under a model learned from four fifths of them."""
    return language_model.language_model_scores(load(spark, data_dir, "documents"), _fold() != 1)


def _joined(spans: Column) -> Column:
    """``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digest(spans: Column) -> Column:
    return F.sha2(_joined(spans).cast("binary"), 256)


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with a digest of those found by known patterns."""
    base = F.filter("spans", lambda s: s["kind"] != "learned")
    found = credentials.find_credentials(load(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *map(_count, credentials.KINDS), _digest(base).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the four common kinds."""
    base = F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    found = private.personal_data(load(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *map(_count, private.KINDS), _digest(base).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )


SCHEDULES = [mixing.Schedule(4, 2), mixing.Schedule(0.5, 1.5), mixing.Schedule(2, 2)]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half as many words again as there are, sources weighing 3, 1 and 2 in turn over training."""
    return mixing.mix_sources(load(spark, data_dir, "documents"), SCHEDULES, total_share=1.5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and how much of it they hold."""
    return leaks.benchmark_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and report what reading them back gives."""
    pages, path = load(spark, data_dir, "pages"), scratch_path(spark, "web-archives")
    web_archive.write_archives(pages, path, "page_id", "html")
    kind = pages.schema["page_id"].dataType
    found = web_archive.read_archives(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path))
    return found.select(
        F.col("page").cast(kind).alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


URL_RULES = [
    url_filter.Rule("block", "net/"),
    url_filter.Rule("allow", "example.net/en/"),
    url_filter.Rule("block", "example.com/de/"),
    url_filter.Rule("allow", "org/fr/"),
]


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page URLs to crawl: by rule, or by a model of accepted and rejected URLs."""
    return url_filter.filter_urls(load(spark, data_dir, "pages"), URL_RULES)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return lexical_search.ranked_search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, in steps of 1/1024."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", whitening.quantised("embedding").alias("x"))
    return whitening.whiten(vectors)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return shingle_join.similar_documents(load(spark, data_dir, "documents"))
