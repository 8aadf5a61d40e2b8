"""Documents with nearly the same word shingles: an exact join by Jaccard similarity.

Sets that are similar enough differ in a limited number of shingles. All possible
shingles are hashed into segments, and by the pigeonhole principle two such sets agree
on some segment, or differ there in one shingle only. Each set is therefore indexed by
its part of each segment, and for some segments also by that part less one shingle.
How many segments there are of each kind is chosen for each band of set sizes by what
it costs. Sets that share an index entry are compared shingle by shingle, unless short profiles
of them already show too many differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.text import hash_sample, join_copies, map_rows, utf8, words
from ledgerline.session import dealt_by, scratch_path

SHINGLES_AT_ONCE = 1 << 16
BAND_GROWTH = 1.5
SAMPLE_SETS = 4000
FREQUENT_SHINGLES = 50_000
REMEMBERED_SETS = 100_000
SETS_PER_PART = 1024
PROFILE_BITS = 1024
MARKS = 1 << 25  # bits, 4 MB
LARGEST_SET = 1 << 31  # more shingles than a text column can hold
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio


def shingle_set(data: bytes, shingle_words: int = 3) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct word shingles. A text with fewer
    words is one shingle; one without words has none."""
    found = words(data)
    last = max(1, len(found) - shingle_words + 1) if found else 0
    parts = [np.zeros(0, np.uint64)]
    for start in range(0, last, SHINGLES_AT_ONCE):
        stop = min(last, start + SHINGLES_AT_ONCE)
        if len(found) <= shingle_words:
            shingles = [b" ".join(found)]
        else:
            shingles = map(b" ".join, zip(*(found[start + k : stop + k] for k in range(shingle_words)), strict=True))
        parts.append(np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, stop - start)))
    return np.unique(np.concatenate(parts))


@dataclass(frozen=True)
class Band:
    """How sets of more than ``lower`` and up to ``upper`` shingles are cut: ``loose`` segments are indexed with all
    parts that lack one shingle, and of ``strict`` others all but ``spare`` as they are.

    Let similar sets of this band differ in at most H shingles. If they differ in two or more
    in every loose segment, at most H - 2 * loose differences are left for the strict ones,
    of which at least 1 + spare then agree. Both sets leave out their weakest ``spare``,
    judged by content alone, so the strongest of those that agree is indexed for both.
    """

    lower: int
    upper: int
    loose: int
    strict: int
    spare: int


def most_differences(size: int, percent: int) -> int:
    """In how many shingles two similar sets of at most ``size`` can differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def bands(largest: int, sets: int, percent: int) -> list[Band]:
    """The bands for sets of up to ``largest`` shingles. Sets too small to differ at all need none.

    A cut costs the entries that it makes for a set and the unlike sets expected to share one.
    For the latter each further shingle in a segment is taken to make a chance match eight times rarer.
    """
    if percent == 100:
        return []
    growth, found = max(BAND_GROWTH, 100 / percent), []
    upper = next(size for size in count(1) if most_differences(size + 1, percent))
    while upper < largest:
        lower, upper = upper, max(upper + 1, int(upper * growth))
        most = most_differences(upper, percent)

        def cut(loose: int) -> Band:
            needed = most + 1 - 2 * loose
            spare = needed // 4
            return Band(lower, upper, loose, needed + spare, spare)

        def cost(band: Band) -> float:
            segments = band.loose + band.strict
            entries = band.strict - band.spare + band.loose * (1 + upper / segments)
            return entries + sets * 8.0 ** -(lower * percent / 100 / segments)

        found.append(min(map(cut, sorted({(most + 1) // 2 * k // 16 for k in range(17)})), key=cost))
    return found


def index_entries(shingles: np.ndarray, cuts: list[Band], frequent: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of a set, given the sorted ``frequent`` shingles: for its own band and, where a similar set can be in the next one, for that too."""
    size, entries = len(shingles), [np.zeros(0, np.uint64)]
    known = frequent[np.searchsorted(frequent[:-1], shingles)] == shingles if len(frequent) else np.zeros(size, bool)
    for band in cuts:
        if size > band.upper or size * 100 < percent * (band.lower + 1):
            continue  # no similar set is in this band, or it finds this set in a higher one
        segments = band.loose + band.strict
        at = (shingles % np.uint64(segments)).astype(np.int64)
        sums, rare = np.zeros(segments, np.uint64), np.zeros(segments, np.int64)
        np.add.at(sums, at, shingles)
        np.add.at(rare, at[~known], 1)
        names = (np.arange(segments, dtype=np.uint64) + (np.uint64(band.upper) << np.uint64(32))) * MIX
        strongest = np.lexsort((sums[band.loose :], rare[band.loose :]))[band.spare :] + band.loose
        near = at < band.loose
        entries += [(sums + names)[strongest], (sums + names)[: band.loose], (sums + names)[at[near]] - shingles[near]]
    return np.unique(np.concatenate(entries)).view(np.int64)


def profile(shingles: np.ndarray) -> bytes:
    """1024 bits, of which each shingle flips one. Two sets differ in at least as many shingles as their profiles in bits."""
    flipped = ((shingles * MIX) >> np.uint64(54)).astype(np.int64)
    return np.packbits(np.bincount(flipped, minlength=PROFILE_BITS) & 1).tobytes()


def _sets(source: DataFrame, shingle_words: int, cuts: list[Band], frequent: np.ndarray, percent: int) -> DataFrame:
    """``id, node, size, shingles, profile, entries`` of every row, where ``node`` is the same for
    equal sets only. Of sets that repeat within a task, mostly the first one only has the last three."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        seen: set[int] = set()
        for row in found:
            shingles = shingle_set(row["data"], shingle_words)
            node = xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)
            new = len(shingles) and node not in seen
            if new:
                if len(seen) >= REMEMBERED_SETS:
                    seen.clear()
                seen.add(node)
            index = (shingles.view(np.int64), profile(shingles), index_entries(shingles, cuts, frequent, percent)) if new else (None,) * 3
            yield row["id"], node, len(shingles), *index

    longs = T.ArrayType(T.LongType())
    kinds = {"node": T.LongType(), "size": T.LongType(), "shingles": longs, "profile": T.BinaryType(), "entries": longs}
    return map_rows(source, [T.StructField("id", source.schema["id"].dataType), *(T.StructField(n, t) for n, t in kinds.items())], rows)


def _frequent(source: DataFrame, total: int, shingle_words: int) -> np.ndarray:
    """Shingles in at least one of 500 sampled texts. They only decide which segments are left out first."""

    def rows(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            yield from ((int(shingle),) for shingle in shingle_set(row["data"], shingle_words).view(np.int64))

    sample = hash_sample(source, ["id", "data"], SAMPLE_SETS, total)
    counted = map_rows(sample.select("data"), [T.StructField("shingle", T.LongType())], rows).groupBy("shingle").count()
    often = counted.where(F.col("count") > max(2, min(total, SAMPLE_SETS) // 500)).orderBy(F.desc("count"), "shingle")
    return np.sort(np.array([r["shingle"] for r in often.limit(FREQUENT_SHINGLES).collect()], np.int64).view(np.uint64))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _maybe_similar(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` without those that are too far apart by their sizes or profiles.

    Spark takes the pairs for fewer than they are, since they come from exploded lists, and would
    gather them in the driver to broadcast them. So merge joins are asked for."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, PROFILE_BITS // 64) for c in ("left", "right")
            )
            sizes = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("left_size", "right_size")]
            apart = np.maximum(np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64), np.abs(sizes[0] - sizes[1]))
            yield batch.select(["a", "b"]).filter(pa.array(apart * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent)))

    one = profiles.select(F.col("node").alias("a"), F.col("size").alias("left_size"), F.col("profile").alias("left"))
    other = profiles.select(F.col("node").alias("b"), F.col("size").alias("right_size"), F.col("profile").alias("right"))
    return pairs.join(one.hint("merge"), "a").join(other.hint("merge"), "b").mapInArrow(keep, "a long, b long")


def _marked(index: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``index`` whose node is in ``nodes``, and a few others. Nodes are marked in a
    bitmap of fixed size that every task gets, so the other sets' shingles needn't be shuffled."""
    mark = F.pmod("node", F.lit(MARKS)) + 1
    marks = nodes.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("marks"))
    place = F.bitmap_bit_position(mark).cast("int")
    byte = F.conv(F.hex(F.substring("marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = index.withColumn("bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(marks), "bucket")
    return placed.where(F.getbit(byte, place % 8) == 1).select(*index.columns)


def _similar(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar, compared shingle by shingle."""
    pairs = _stored(pairs, "likely-pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # An inner join, as a semi join would be moved to before the marks are looked up.
    bodies = _marked(index.select("node", "shingles"), nodes).join(nodes, "node").groupBy("node").agg(F.first("shingles").alias("shingles"))
    one = bodies.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    other = bodies.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right")).cast("long")
    compared = pairs.join(one, "a").join(other, "b").select("a", "b", both.alias("both"), (F.size("left") + F.size("right")).alias("all"))
    similar = compared.where(F.col("both") * 100 >= (F.col("all") - F.col("both")) * percent)
    return _stored(similar.select("a", "b"), "similar-sets")


def _groups(links: list[DataFrame]) -> DataFrame:
    return _stored(connected_components(reduce(DataFrame.unionByName, links)), "set-groups")


def _likely(rows: pa.Table, ends: np.ndarray, percent: int, nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the rows, and of those they may be similar to, within each block that stops at one of ``ends``."""
    size, root, part, one, other = (rows[c].to_numpy() for c in ("size", "root", "part", "one", "other"))
    bits = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.uint64).reshape(-1, PROFILE_BITS // 64)
    start = 0
    for end in ends:
        within = one[start] == other[start]
        split = end if within else start + int(np.searchsorted(part[start:end], other[start]))
        for at in range(start, split):
            rest = slice(at + 1 if within else split, end)
            apart = np.maximum(np.bitwise_count(bits[rest] ^ bits[at]).sum(axis=1, dtype=np.int64), np.abs(size[rest] - size[at]))
            fits = np.flatnonzero((apart * (100 + percent) <= (size[rest] + size[at]) * (100 - percent)) & (root[rest] != root[at]))
            if len(fits):
                found = fits[[np.argmin(apart[fits])]] if nearest else fits
                yield np.full(len(found), at), found + rest.start
        start = end


def _likely_pairs(members: DataFrame, roots: DataFrame, profiles: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """The pairs ``a, b`` of sets that share an entry, are in different groups and may be similar
    by their sizes and profiles; with ``nearest`` only the closest one for each set that has any.

    An entry's sets are cut into parts of limited size, and every two parts meet in a block of
    their own. Pairs are formed inside the tasks, so those that are too far apart never become rows."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last block, which may go on in the next batch
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None else []
            if not held:
                continue
            rows = pa.Table.from_batches(held)
            keys = (rows[c].to_numpy() for c in ("entry", "one", "other"))
            ends = np.flatnonzero(reduce(np.logical_or, (k[1:] != k[:-1] for k in keys))) + 1
            if batch is None and rows.num_rows:
                ends = np.append(ends, rows.num_rows)
            whole = int(ends[-1]) if len(ends) else 0
            node, none = rows["node"].to_numpy(), np.zeros(0, np.int64)
            found = list(_likely(rows.slice(0, whole), ends, percent, nearest)) if whole else []
            ones, others = (node[np.concatenate([none, *(pair[k] for pair in found)])] for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(ones, others)), pa.array(np.minimum(ones, others))], ["a", "b"])
            held = rows.slice(whole).to_batches()

    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("sets")).where("low < high")
    parts = F.ceil(F.col("sets") / SETS_PER_PART).cast("int")
    parted = placed.join(mixed.select("entry", parts.alias("parts")), "entry").join(profiles.hint("merge"), "node")
    parted = parted.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    met = parted.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = met.select("entry", F.least("part", "met").alias("one"), F.greatest("part", "met").alias("other"), "part", "node", "root", "size", "profile")
    blocks = dealt_by(blocks, "entry", "one", "other").sortWithinPartitions("entry", "one", "other", "part")
    return blocks.mapInArrow(compare, "a long, b long").distinct()


def link_sets(members: DataFrame, profiles: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """``node, root`` of all sets that are connected by similar pairs, from ``members``: the
    ``entry, node`` of shared index entries.

    First each set is compared with one other that shares an entry, then with the closest one
    outside its group, which connects most copies. At last all pairs that share an entry and
    are still in different groups are compared, unless their profiles are too far apart. So
    every similar pair ends up connected, and pairs within a connected group aren't listed.
    """
    least = members.groupBy("entry").agg(F.min("node").alias("least"))
    pairs = members.join(least, "entry").where("node > least").groupBy(F.col("node").alias("a")).agg(F.min("least").alias("b"))
    links = [_similar(_maybe_similar(pairs, profiles, percent), index, percent)]
    for nearest in (True, False):
        links.append(_similar(_likely_pairs(members, _groups(links), profiles, percent, nearest), index, percent))
    return _groups(links)


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """``<id>, n_shingles, component_id`` of every row: the number of its distinct word shingles
    and the smallest id among all documents reachable over links. Two documents are linked when
    their shared shingles are at least ``percent`` of all that either has.

    One row per input row, repeated rows included. A text with fewer words than a shingle is
    one shingle. Null texts and texts without words have none and are linked with nothing. A row
    with a null id gets its group's id, null where the whole group has none. Other columns are
    ignored. Shingles are compared by their 64-bit hashes.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, got {percent}")
    source, total = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("data")), docs.count()
    frequent = _frequent(source, total, shingle_words)
    sets = _stored(_sets(source, shingle_words, bands(LARGEST_SET, total, percent), frequent, percent), "shingle-sets")
    index = sets.where("entries is not null")
    entries = dealt_by(index.select(F.explode("entries").alias("entry"), "node"), "entry")
    shared = entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = _stored(entries.join(shared.select("entry"), "entry").distinct(), "shared-entries")
    profiles = index.join(members.select("node").distinct(), "node", "left_semi").groupBy("node")
    profiles = _stored(profiles.agg(F.first("size").alias("size"), F.first("profile").alias("profile")), "set-profiles")
    roots = link_sets(members, profiles, index, percent)
    named = sets.where("size > 0").groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("rows"))
    rooted = named.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = _stored(rooted.join(least, "root").select("node", "rows", "component_id"), "named-sets")
    linked = join_copies(sets.where("size > 0").select("id", "node", "size"), groups, "node", total)
    alone = sets.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    found = linked.select("id", "size", "component_id").unionByName(alone)
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")
