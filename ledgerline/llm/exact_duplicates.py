"""Exact duplicates by an extendible-hash index on shared files.

Every text, white space removed, gets a 64-bit hash key. Those whose key repeats are
put into the index. Its directory starts as one bucket and doubles, splitting overfull
buckets, each a range of keys. An owner task reads each bucket in key order and
compares texts byte by byte with the chain of different texts seen under the same
key, so it holds one chain at a time. A bucket that one hot text overfills can't be
split by key; several owners share it, and the heads of their chains are compared
once more. Owners write their entries to the shared folder, part by part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import join_copies, map_rows, utf8
from ledgerline.session import scratch_path

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BUCKET_RECORDS = 20_000
MAX_DEPTH = 20


def _records(docs: DataFrame, id_col: str, text_col: str, key_bits: int, body: bool) -> DataFrame:
    """``id, n_chars, key, digest`` of every text and, if asked for, its ``body``:
    the bytes without white space."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            data = row["data"].translate(None, WHITE_SPACE)
            key = (xxhash.xxh64_intdigest(data) >> (64 - key_bits) << (64 - key_bits)) - (1 << 63)
            known = row["id"], row["n_chars"], key, hashlib.sha256(data).hexdigest()
            yield (*known, data) if body else known

    source = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"), utf8(text_col).alias("data")
    )
    fields = [source.schema["id"], source.schema["n_chars"], T.StructField("key", T.LongType()), T.StructField("digest", T.StringType())]
    return map_rows(source, fields + [T.StructField("body", T.BinaryType())] * body, rows)


def directory(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int]]:
    """The buckets as ``first prefix, number of prefixes, owners``, given the records of
    each key prefix, as many as a power of two. One bucket holds all at first; the
    directory doubles as long as a bucket is overfull, which splits it by the next
    bit. One that is still overfull at the full depth gets several owners."""
    buckets, size = [(0, len(counts))], len(counts)
    while size > 1:
        size //= 2
        buckets = [
            part
            for first, width in buckets
            for part in (
                [(first, size), (first + size, size)] if width == 2 * size and counts[first : first + width].sum() > capacity else [(first, width)]
            )
        ]
    return [(first, width, max(1, -(-int(counts[first : first + width].sum()) // capacity))) for first, width in buckets]


def _prefix(depth: int) -> Column:
    """The first ``depth`` bits of the key as a number from 0."""
    return (F.shiftright("key", 64 - depth) + (1 << (depth - 1))).cast("int")


def _owned(repeated: DataFrame, capacity: int) -> DataFrame:
    """``key, bucket, owners`` of the repeated keys.

    The directory is as deep as the number of records asks for, at most a million prefixes."""
    total = repeated.agg(F.sum("rows")).first()[0] or 0
    depth = min(MAX_DEPTH, max(1, (4 * total // capacity).bit_length()))
    counts = np.zeros(1 << depth, np.int64)
    for row in repeated.groupBy(_prefix(depth).alias("prefix")).agg(F.sum("rows").alias("n")).toLocalIterator():
        counts[row["prefix"]] = row["n"]
    rows = [(first + k, first, owners) for first, width, owners in directory(counts, capacity) for k in range(width)]
    table = repeated.sparkSession.createDataFrame(rows, "prefix int, bucket int, owners int")
    return repeated.select("key", _prefix(depth).alias("prefix")).join(F.broadcast(table), "prefix").drop("prefix")


def _chained(records: DataFrame) -> DataFrame:
    """The records with the ``chain`` link under their key that their text is, the
    ``head_id`` of it, and whether they are its ``head``. Only heads of shared buckets keep their ``body``.

    Every owner gets its records by key, the one to keep of equal texts first."""
    order = [F.col("key"), F.col("n_chars").desc(), F.col("id").isNull(), F.col("id")]
    dealt = records.repartition("bucket", "owner").sortWithinPartitions("bucket", "owner", *order)

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        at, chain = None, {}
        for row in found:
            if at != (row["owner"], row["key"]):
                at, chain = (row["owner"], row["key"]), {}
            body = row["body"]
            head = body not in chain
            link, head_id = chain.setdefault(body, (len(chain), row["id"]))
            yield *(row[c] for c in kept), link, head_id, head, body if head and row["owners"] > 1 else None

    kept = [c for c in records.columns if c not in ("body", "chain", "head_id", "head")]
    schema = records.schema
    fields = [*(schema[c] for c in kept), T.StructField("chain", T.IntegerType()), T.StructField("head_id", schema["id"].dataType)]
    return map_rows(dealt, [*fields, T.StructField("head", T.BooleanType()), T.StructField("body", T.BinaryType())], rows)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bits: int = 64, capacity: int = BUCKET_RECORDS
) -> DataFrame:
    """One row per document: ``keep_id`` (of the longest original text among the
    equal ones, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.

    Texts are equal when their bytes are, white space (space, tab, line feed,
    vertical tab, form feed, carriage return) left out; null counts as empty.
    Repeated rows each count; the copies of a repeated keeping row are told
    apart, so one row of a group stays. Rows with a null id are kept last.
    Other columns are ignored.
    """
    entries = _stored(_records(docs, id_col, text_col, key_bits, body=False), "text-keys")
    repeated = _stored(entries.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1"), "repeated-keys")
    single = entries.join(repeated, "key", "left_anti").select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"),
    )
    records = _records(docs, id_col, text_col, key_bits, body=True).join(_owned(repeated, capacity), "key")
    owner = F.pmod(F.xxhash64("id", "n_chars"), F.col("owners")).cast("int")
    index = _stored(_chained(records.withColumn("owner", owner)), "text-index")

    # The heads that the owners of a shared bucket found meet under one owner.
    heads = index.where("body is not null").withColumns({"part": F.col("owner"), "link": F.col("chain"), "owner": F.lit(0)})
    merged = _chained(heads).select(
        "key", F.col("part").alias("owner"), F.col("link").alias("chain"), F.col("chain").alias("whole"),
        F.col("head_id").alias("first_id"), F.col("head").alias("first"),
    )
    merged = _stored(merged, "shared-heads")
    shared = index.where("owners > 1").drop("body").join(merged, ["key", "owner", "chain"])
    shared = shared.withColumns({"chain": F.col("whole"), "head_id": F.col("first_id"), "head": F.col("head") & F.col("first")})
    copies = index.where("owners = 1").drop("body").unionByName(shared.drop("whole", "first_id", "first"))
    copies = copies.withColumn("text", F.struct("key", "chain"))
    sizes = copies.groupBy("text").agg(F.count("*").alias("rows")).withColumn("group_size", F.col("rows"))
    return single.unionByName(
        join_copies(copies, sizes, "text", entries.count()).select(
            F.col("id").alias(id_col), F.col("head_id").alias("keep_id"), "group_size", F.col("head").alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def _stored(df: DataFrame, label: str) -> DataFrame:
    """The table written to the shared folder and read again."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
