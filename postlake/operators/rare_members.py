"""Splitting candidate groups for a set-similarity join by the rarest members of each set.

Two sets that are alike by `min_similarity` or more differ in few members.  However the
members are ordered, the first one that both have is therefore among the first few of each.
With the rarest members first, sets that merely share common ones (boilerplate, say) fall
apart, so only sets that may be alike are left to compare, and no similar pair is lost.

How common a member is comes from a table of `COUNTERS` counters over all sets, the same size
for any input.  Members that share a counter only make the split coarser, never wrong.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import checkpoint_root

COUNTERS = 1 << 20


def shared_places(places: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all nodes of each place; `places` has (node, place)."""
    pivots = places.groupBy("place").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where(F.col("pivot") != F.col("last"))
    return places.join(pivots, "place").select(F.col("node").alias("a"), F.col("pivot").alias("b"))


def _flat(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All members end to end, and the number of members of each set."""
    return sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy())


def _counter(members: np.ndarray) -> np.ndarray:
    return (members ^ (members >> 32)) & (COUNTERS - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        total += np.bincount(_counter(_flat(batch.column(0))[0]), minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])


def rare_links(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Edges (a, b) that connect, within each group, all sets that may be similar.

    `sets` has (group bigint, node, members array<bigint>), each node once and with no member
    twice.  It is read twice, so it should be stored.  Sets without members have no edges.
    """
    spark = sets.sparkSession
    checkpoint_root(spark)
    counted = sets.select("members").mapInArrow(_count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(COUNTERS, np.int64)
    table[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    common = spark.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, sizes = _flat(batch.column(2))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            count = common.value[_counter(members)]
            order = np.lexsort((members, count, owner))
            rank = np.arange(len(members)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # A little less than the limit, so that rounding never shortens the list.
            needed = np.ceil((min_similarity - 1e-5) * sizes).astype(np.int64)
            # A member counted once is in no other set, so it links nothing.
            first = order[(rank <= (sizes - needed)[owner]) & (count[order] > 1)]
            columns = [batch.column(0).take(pa.array(owner[first])), batch.column(1).take(pa.array(owner[first])), pa.array(members[first])]
            yield pa.RecordBatch.from_arrays(columns, ["group", "node", "member"])

    node = sets.schema["node"].dataType.simpleString()
    rare = sets.select("group", "node", "members").mapInArrow(place, f"`group` bigint, node {node}, member bigint")
    return shared_places(rare.select("node", F.xxhash64("group", "member").alias("place")).checkpoint(eager=True))
