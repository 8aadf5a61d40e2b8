"""Whitening embeddings: rotated and scaled so that their components are uncorrelated
and have variance 1.

Equal vectors are grouped first. The covariance is fitted to the distinct vectors,
each weighted by its number of copies, as one centred matrix product per block; each
distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import join_copies
from ledgerline.session import scratch_path

LARGEST = 1 << 40
NO_VARIANCE = 1e-12


def quantised(vector: str | Column, steps: int = 1024, shift: int = 100_000) -> Column:
    """A vector in whole steps of ``1 / steps``, moved by ``shift``; null if the vector or an
    entry of it is null or not finite. Entries are held within 2**40 steps."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    entry_ok = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(
        vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + shift
    )
    return F.when(entry_ok, whole)


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each batch as a matrix, and how often each occurs."""
    for batch in batches:
        if batch.num_rows:
            flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
            yield flat.reshape(batch.num_rows, -1), batch.column("copies").to_numpy(zero_copy_only=False)


def _exact(values: np.ndarray, times: int) -> np.ndarray:
    """The values as they are if ``times`` of them fit 64 bits together, else as Python's integers."""
    return values if int(np.abs(values).max()) * times < 1 << 62 else values.astype(object)


def weighted_sums(groups: DataFrame) -> list[int]:
    """The exact sum of each dimension of column ``x``, copies included."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for x, copies in _blocks(batches, "x"):
            x = _exact(x, int(copies.sum()))
            total = total + (x * copies.astype(x.dtype)[:, None]).sum(axis=0).astype(object)
        if not isinstance(total, int):
            sums = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), sums], ["place", "total"])

    parts = groups.select("x", "copies").mapInArrow(add, "place int, total decimal(38,0)")
    return [int(r["total"]) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]


def centred(x: np.ndarray, sums: list[int], n: int) -> np.ndarray:
    """``n`` times the vectors less their ``sums``, exact."""
    x = _exact(x, 2 * n)
    return x * n - np.array(sums, x.dtype)


def covariance(groups: DataFrame, column: str, sums: list, n: int) -> np.ndarray:
    """The weighted covariance of a vector column, with divisor ``n``. One square matrix for
    each task is added up, whatever the number of rows."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x, copies in _blocks(batches, column):
            away = (centred(x, sums, n) / n if x.dtype.kind == "i" else x - np.array(sums) / n).astype(float)
            part = (away * (copies / n)[:, None]).T @ away
            total = part if total is None else total + part
        if total is not None:
            cells = pa.array(range(total.size), pa.int32())
            yield pa.RecordBatch.from_arrays([cells, pa.array(total.ravel())], ["cell", "value"])

    parts = groups.select(column, "copies").mapInArrow(multiply, "cell int, value double")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    return np.array([c["value"] for c in cells]).reshape(len(sums), len(sums))


def principal_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues and their unit eigenvectors as columns, each with
    its largest entry positive."""
    values, axes = np.linalg.eigh((matrix + matrix.T) / 2)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    largest = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    return values, axes * np.where(largest < 0, -1, 1)


def _project(groups: DataFrame, sums: list[int], n: int, values: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Each distinct vector with its exact squared distance from the mean, times n squared, and its whitened form."""
    scaled = axes / np.sqrt(values)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, _ in _blocks([batch], "x"):
                away = centred(x, sums, n)
                whole = _exact(away, int(np.abs(away).max()) * x.shape[1])
                far = [int(v) if v < 1 << 63 else None for v in (whole * whole).sum(axis=1)]
                flat = pa.array(((away / n).astype(float) @ scaled).ravel())
                white = pa.ListArray.from_arrays(pa.array(range(0, len(flat) + 1, len(values)), pa.int32()), flat)
                arrays = [*(batch.column(c) for c in ("x", "rows", "copies")), pa.array(far, pa.int64()), white]
                yield pa.RecordBatch.from_arrays(arrays, ["x", "rows", "copies", "deviation", "white"])

    return groups.select("x", "rows", "copies").mapInArrow(
        whiten, "x array<long>, rows long, copies long, deviation long, white array<double>"
    )


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = 8, by_copies: bool = True) -> DataFrame:
    """One row for each vector and principal component, up to ``components``:
    ``<id>, component, n, deviation, whitened, explained, identity_error``.

    ``vector_col`` holds arrays of whole numbers. With ``by_copies`` the fit counts
    every row, else each distinct vector once; ``n`` is the number of vectors
    fitted. ``deviation`` is the squared distance from the mean times n squared, exact,
    or null beyond 64 bits. ``explained`` is the component's share of all variance, and
    ``identity_error`` how far the fitted vectors' covariance is from the identity.

    Rows with a null or empty vector are left out, and so are those whose length isn't the most
    common one. Components without variance are left out; with no variance at all
    the result is empty. Repeated rows and null ids are rows like any other.

    The driver holds square matrices of the vectors' length, whatever the number of rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(F.size("x") > 0)
    path = scratch_path(spark, "distinct-vectors")
    rows.groupBy("x").agg(F.count("*").alias("rows")).write.parquet(path)
    groups = spark.read.parquet(path).withColumn("copies", F.col("rows") if by_copies else F.lit(1).cast("long"))
    lengths = groups.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("n"), F.sum("rows").alias("rows"))
    common = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    nothing = spark.createDataFrame(
        [], "component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    empty = rows.where("false").select(F.col("id").alias(id_col)).join(nothing, F.lit(True))
    if common is None:
        return empty
    n, groups = common["n"], groups.where(F.size("x") == common["length"])
    sums = weighted_sums(groups)
    matrix = covariance(groups, "x", sums, n)
    values, axes = principal_axes(matrix, components)
    used = int((values > NO_VARIANCE * max(1.0, np.trace(matrix))).sum())
    if not used:
        return empty
    values, axes = values[:used], axes[:, :used]
    path = scratch_path(spark, "whitened-vectors")
    _project(groups, sums, n, values, axes).write.parquet(path)
    white = spark.read.parquet(path)
    means = list(white.agg(*(F.sum(F.col("white")[k] * F.col("copies")) for k in range(used))).first())
    error = float(np.abs(covariance(white, "white", means, n) - np.eye(used)).max())
    found = join_copies(rows, white, "x", common["rows"])
    shares = F.array(*(F.lit(float(v)) for v in values / np.trace(matrix)))
    return found.select(F.col("id").alias(id_col), "deviation", F.posexplode("white").alias("place", "whitened")).select(
        id_col,
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
