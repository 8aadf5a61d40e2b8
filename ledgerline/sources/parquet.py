"""Parquet tables: reading under a declared schema and replacing writes."""

from __future__ import annotations

from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import TRANSACTION_SCHEMA


#: By type, SQL for a value beyond any that a sale holds; it stands in for a column that a file lacks.
ABSENT = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "float": "CAST('-3.4028235E38' AS FLOAT)",
    "double": "-1.7976931348623157E308D",
    "timestamp": "TIMESTAMP '0001-01-01 00:00:00'",
    "string": "'~absent~'",
}


class SchemaMismatchError(ValueError):
    """A stored table's columns differ in name or type from the declared schema."""


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet folder or file. A missing path raises at once."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatchError unless names and types match exactly, in any order."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    for name in have:
        if name not in want:
            problems.append(f"unexpected column {name}")
    if problems:
        raise SchemaMismatchError("; ".join(problems))


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise SchemaMismatchError if a file under ``path`` lacks a column of ``schema``.

    Spark fills a column that a file lacks with the column's default. With a default
    that no sale holds, looking for it finds those files; in all others the filter
    is answered by the footers' statistics, so no data is read. Timestamps in the old
    96-bit format have no statistics, and that column is read. Types without an
    entry in ``ABSENT`` are not looked at.
    """

    def absent(fields: list[T.StructField]) -> DataFrame:
        marked = [T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": ABSENT[f.dataType.simpleString()]}) for f in fields]
        found = reduce(or_, [F.col(f.name) == F.expr(ABSENT[f.dataType.simpleString()]) for f in fields])
        return spark.read.schema(T.StructType(marked)).parquet(path).where(found).select("_metadata.file_path")

    known = [f for f in schema.fields if f.dataType.simpleString() in ABSENT]
    times = [f for f in known if isinstance(f.dataType, T.TimestampType)]
    others = [f for f in known if f not in times]
    parts = [absent(fields) for fields in (others, times) if fields]
    if not parts:
        return
    for row in reduce(DataFrame.union, parts).distinct().toLocalIterator():
        file = unquote(row["file_path"])
        stored = spark.read.parquet(file).columns
        if missing := [f.name for f in known if f.name not in stored]:
            raise SchemaMismatchError(f"{file}: missing column {', '.join(missing)}")


def read_transactions(spark: SparkSession, path: str, schema: T.StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """Read the raw transactions folder and verify it against its declared schema.

    Footers of all files are merged (a distributed job on large folders), and a
    column that is unknown, of another type or missing from any file raises. So do
    a missing folder and an unreadable footer; an unreadable data page raises when
    the scan runs, because corrupt files are never skipped. Rows pass through
    unchanged.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    check_schema(stored.schema, schema)
    check_files(spark, path, schema)
    return stored.select(*[f.name for f in schema.fields])


def write_table(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing the folder's contents, and
    return the table read back from it.

    The write goes through Spark's commit protocol: files appear only when the
    job commits, and a failed job raises.
    """
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)
