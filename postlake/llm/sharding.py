"""Shards of nearly equal size that keep equal texts together.

Texts are put in a fixed order (that of a hash), in which all copies of a text are one
group that can't be cut.  The order is then cut into contiguous shards so that the
largest shard is as small as possible: the smallest capacity for which filling shards
greedily needs no more shards than asked for, found by binary search.

Groups are never gathered in one place.  The search sees the order as segments, first
coarse ones; where a cut could fall inside a segment, Spark sums up that stretch again in
finer segments, until every cut is certain.
"""

from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from postlake.llm.words import read_table, written

N_SHARDS = 16
#: Segments that the search holds for each stretch it looks at, at most.
SEGMENTS = 1 << 15
#: Rows that are numbered together, about.
ROWS_PER_CHUNK = 1 << 12
_PLACES = 1 << 63


@dataclass
class Segments:
    """Stretches of the order: first and last place, bytes, and whether it is one group."""

    first: np.ndarray
    last: np.ndarray
    size: np.ndarray
    whole: np.ndarray

    def fill(self, capacity: int, n_shards: int, divisible: bool) -> tuple[np.ndarray, bool]:
        """Sizes of the order up to each shard's end, filled greedily, and whether all fits.

        With `divisible`, a segment of several groups can be cut anywhere, else nowhere.
        """
        ends, at, cuts = np.cumsum(self.size), 0, []
        for _ in range(n_shards):
            i = int(np.searchsorted(ends, at + capacity, "right"))
            if i == len(ends):
                at = int(ends[-1]) if i else 0
            elif divisible and not self.whole[i]:
                at += capacity
            elif i:
                at = max(at, int(ends[i - 1]))
            cuts.append(at)
        return np.array(cuts), not len(ends) or at >= ends[-1]

    def capacity(self, n_shards: int, divisible: bool) -> int:
        """The smallest capacity with which `n_shards` shards hold everything."""
        low, high = 0, int(self.size.sum())
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, n_shards, divisible)[1]:
                high = middle
            else:
                low = middle + 1
        return high


    def even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """First places of the shards after the first, as even as `capacity` allows.

        A cut lies no earlier than the shards after it can hold and no later than the shard
        before it can; between the two it takes the border nearest below an even share.
        """
        if not len(self.size):
            return [_PLACES] * (n_shards - 1)
        backwards = Segments(self.last[::-1], self.first[::-1], self.size[::-1], self.whole[::-1])
        total = int(self.size.sum())
        earliest = total - backwards.fill(capacity, n_shards, False)[0][::-1][1:]
        borders = np.concatenate(([0], np.cumsum(self.size)))
        at, cuts = 0, []
        for k, least in enumerate(earliest, 1):
            wanted = max(int(least), min(total * k // n_shards, at + capacity), at)
            i = int(np.searchsorted(borders, wanted, "right")) - 1
            at = int(borders[i])
            cuts.append(int(self.first[i]) if i < len(self.first) else _PLACES)
        return cuts


def _summed(groups: DataFrame, stretches: list[tuple[int, int, int]]) -> Segments:
    """The groups within stretches of the order, summed up in about `SEGMENTS` segments.

    A stretch is its first and last place and the width that its segments stay below.
    """
    per_stretch = max(2, SEGMENTS // len(stretches))
    stretch, segment, inside = F.lit(0), F.lit(0).cast("long"), F.lit(False)
    for k, (first, last, below) in enumerate(stretches):
        within = F.col("place").between(first, last)
        width = min(-(-(last - first + 1) // per_stretch), max(1, below // 2))
        stretch = F.when(within, k).otherwise(stretch)
        segment = F.when(within, F.expr(f"(place - {first}) div {width}")).otherwise(segment)
        inside = inside | within
    rows = (
        groups.where(inside)
        .groupBy(stretch.alias("stretch"), segment.alias("segment"))
        .agg(F.min("place"), F.max("place"), F.sum("size"))
        .collect()
    )
    table = np.array(sorted(tuple(r)[2:] for r in rows), np.int64).reshape(-1, 3)
    return Segments(table[:, 0], table[:, 1], table[:, 2], table[:, 0] == table[:, 1])


def minimax_cuts(groups: DataFrame, n_shards: int) -> list[int]:
    """First places of the shards after the first; `groups` has (place, size) of every group."""
    segments = _summed(groups, [(0, _PLACES - 1, _PLACES)])
    while True:
        low, high = segments.capacity(n_shards, True), segments.capacity(n_shards, False)
        earliest, latest = segments.fill(low, n_shards, False)[0], segments.fill(high, n_shards, True)[0]
        ends = np.cumsum(segments.size)
        starts = ends - segments.size
        unsure = np.zeros(len(ends), bool)
        for a, b in zip(earliest, latest, strict=True):
            unsure |= (starts <= b) & (ends > a)
        if low == high or not (unsure & ~segments.whole).any():
            break
        edges = np.flatnonzero(np.diff(np.concatenate(([0], unsure, [0]))))
        # The widest segment of each stretch is halved at least, so the search ends.
        widths = segments.last - segments.first + 1
        stretches = [(int(segments.first[a]), int(segments.last[b - 1]), int(widths[a:b].max())) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        finer = _summed(groups, stretches)
        kept = ~unsure
        columns = [np.concatenate((getattr(segments, c)[kept], getattr(finer, c))) for c in ("first", "last", "size", "whole")]
        order = np.argsort(columns[0])
        segments = Segments(*(c[order] for c in columns))
    return segments.even_cuts(high, n_shards)


def in_shards(documents: DataFrame, n_shards: int = N_SHARDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: size, checksum of the text, shard and place within the shard.

    The size is the text's bytes and one more.  A null text counts as empty, and equal
    texts share a shard.  Repeated rows get a place each.  Shards stay empty if there are
    fewer groups than shards.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(content), 1).alias("place"),
    )
    rows = written(rows, "shard-rows")
    groups = written(rows.groupBy("place").agg(F.sum("size").alias("size")), "shard-groups")
    shard: Column = F.lit(0)
    for cut in minimax_cuts(groups, n_shards):
        shard = shard + (F.lit(cut) <= F.col("place")).cast("int") if cut < _PLACES else shard
    n_chunks = 1 + rows.count() // (n_shards * ROWS_PER_CHUNK)
    placed = rows.withColumn("shard", shard).withColumn("chunk", F.pmod(F.xxhash64(key, "place"), F.lit(n_chunks)))
    chunks = placed.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy(key, "place"))
    return placed.withColumn("number", number).join(chunks, ["shard", "chunk"]).select(
        key, "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of `documents` in `N_SHARDS` shards of nearly equal bytes."""
    placed = in_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
