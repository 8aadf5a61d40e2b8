"""Mixing sources to target weights by a curriculum that changes over training time.

Each source has a weight that moves in a straight line from the start of training
to its end. Its integral is the source's share of all words; the part of the
integral up to a moment is what training has read of the source by then. So a
document's place in its source's word stream gives its training position by
inverting that function, and sorting by position puts all sources in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import with_position
from ledgerline.session import scratch_path

BLOCK_ROWS = 10_000


@dataclass
class Schedule:
    """A source's weight at the start and at the end of training."""

    start: float
    end: float

    @property
    def share(self) -> float:
        return (self.start + self.end) / 2


def word_count(text: str | Column) -> Column:
    """How many words, split at ASCII white space, a text has; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _with_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """The sources with the ``target`` of each: ``total`` divided by share, none above
    ``most`` times its size; what the full ones leave is divided again among the others.

    Each round adds up what the full ones take, so only sums come to the driver."""
    limit, rest, full = F.col("source_size") * most, total, 0
    weight = sources.agg(F.sum("share")).first()[0] or 0.0
    while weight > 0:
        is_full = F.col("share") * rest / weight >= limit
        found = sources.where("share > 0").agg(F.count_if(is_full), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("share")))).first()
        if found[0] <= full:
            break
        full, rest, weight = found[0], total - found[1], found[2] or 0.0
    part = F.least(F.col("share") * rest / weight, limit) if weight > 0 else limit
    return sources.withColumn("target", F.when(F.col("share") > 0, part).otherwise(0.0).cast("double"))


def mix_sources(
    docs: DataFrame, schedules: list[Schedule], total_share: float = 1.0, most: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    order_cols: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document in training order: ``size`` in words, ``source_size``, the
    source's ``target``, the words ``taken`` of the document (repeats counted), and
    its ``position`` from 0 to 1, with ``repeat_position`` where it is read again.

    Sources, by code point and null last, take the schedules in turn and share
    ``total_share`` of all words; none is read more than ``most`` (at most 2) times.
    A source is read in an order set by the hash of the ids, or of ``order_cols`` if
    given, so reruns agree; the
    last document may be taken in part. Documents not reached and empty ones have
    nothing taken and no position. Running totals are summed in blocks, so a source
    of any size is dealt to many tasks, and there may be any number of sources.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "document-sizes")
    docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        F.xxhash64(*(order_cols or (id_col,))).alias("place"),
    ).write.parquet(path)
    sized = spark.read.parquet(path)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = with_position(sources, [F.asc_nulls_last("source")], "number")
    plan = F.array(*(F.struct(*(F.lit(float(getattr(s, c))).alias(c) for c in ("start", "end", "share"))) for s in schedules))
    turn = F.get(plan, ((F.col("number") - 1) % len(schedules)).cast("int"))
    sources = sources.withColumn("turn", turn).select(F.col("source").alias("name"), "source_size", "n", "turn.*")
    words, largest = sources.agg(F.sum("source_size"), F.max("n")).first()
    sources = _with_targets(sources, total_share * (words or 0), min(most, 2.0)).drop("n", "share")

    blocks = -(-(largest or 1) // BLOCK_ROWS)
    blocked = sized.withColumn("block", F.pmod(F.shiftrightunsigned("place", 20), F.lit(blocks)))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy("source", "block").agg(F.sum("size").alias("words"))
    starts = starts.select("source", F.col("block").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("first"))
    starts = starts.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("source")
    within = Window.partitionBy("source", "block").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocked.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("at")))
    placed = placed.withColumn("offset", F.col("first") + F.col("ahead"))

    goal = F.round("target").cast("long")
    again = F.col("offset") + F.col("source_size")

    def read(start: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("size"), goal - start))

    return placed.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (read(F.col("offset")) + read(again)).alias("taken"),
        F.when(read(F.col("offset")) > 0, _moment(F.col("offset") / goal)).alias("position"),
        F.when(read(again) > 0, _moment(again / goal)).alias("repeat_position"),
    ).orderBy(F.asc_nulls_last("position"), id_col)


def _moment(part: Column) -> Column:
    """When a source has been read up to ``part`` of its target: the inverse of the
    integral of a weight that moves from ``start`` to ``end``."""
    start, end = F.col("start"), F.col("end")
    root = F.sqrt(start * start + (end * end - start * start) * part)
    return F.when(start == end, part).otherwise((root - start) / (end - start))
