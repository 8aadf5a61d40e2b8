"""Helpers for reading whole texts inside tasks, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BLOCK = 512


def utf8(column: str | Column) -> Column:
    """A text column as its UTF-8 bytes; null counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def words(data: bytes) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case."""
    return data.lower().split()


def map_rows(df: DataFrame, fields: list[T.StructField], rows: Callable[[Iterator[dict]], Iterator[tuple]]) -> DataFrame:
    """Run ``rows`` over each partition: it takes the rows as dicts and yields
    tuples in the order of ``fields``. Rows cross into Python as Arrow batches
    and are turned into objects a block at a time."""
    schema = T.StructType(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        block: list[tuple] = []
        for row in rows(_dicts(batches)):
            block.append(row)
            if len(block) >= ROWS_PER_BLOCK:
                yield _batch(block, arrow)
                block = []
        if block:
            yield _batch(block, arrow)

    return df.mapInArrow(run, schema)


def _dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
            yield from batch.slice(start, ROWS_PER_BLOCK).to_pylist()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def hash_sample(df: DataFrame, by: list[str], size: int, total: int) -> DataFrame:
    """Up to ``size`` of about ``total`` rows, those with the smallest hash of ``by``.

    Only around four times as many rows pass the first cut, so what the tasks hand
    over doesn't grow with their number."""
    part = min(1.0, 4 * size / max(1, total))
    place = F.shiftrightunsigned(F.xxhash64(*by), 24)
    return df.where(place <= int(part * (1 << 40))).orderBy(place, *by).limit(size)


HOT_GROUPS = 1000
SALTS = 64


def join_copies(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Every row with its group's columns, by ``key``; ``groups`` has one row per key, with
    its number of ``rows`` out of ``total``.

    Rows of large groups are dealt to several tasks by their ``id``. At most ``HOT_GROUPS``
    groups can be that large, so their list can be broadcast."""
    hot = groups.where(F.col("rows") > max(total // HOT_GROUPS, SALTS)).select(key, F.lit(SALTS).alias("salts"))
    salted = rows.join(F.broadcast(hot), key, "left").withColumn(
        "salt", F.coalesce(F.pmod(F.xxhash64("id"), "salts"), F.lit(0)).cast("int")
    )
    copied = groups.join(F.broadcast(hot), key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))
    )
    return salted.drop("salts").join(copied.drop("salts", "rows"), [key, "salt"])
