"""A trie of conversations: which of them begin alike, how far, and what sharing that would save.

A node of the trie is a beginning, the first so many turns, of one or more conversations.
To find the nodes, conversations are first compared in blocks of several turns: each block
gets a digest of fixed length, and conversations whose blocks up to there have equal digests
are taken together.  Only where they part within a block, its single turns are compared.
Copies therefore cost one row a block, however many there are.

The digest of a beginning is the exclusive or of one 128-bit hash for each place, role and
text.  So it can be added up from pieces, and no conversation has to be in one task as a
whole: rows are numbered and added up in stretches of bounded length.
"""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.words import written

#: Turns that are compared at once.
BLOCK_TURNS = 4
#: Rows of a conversation that one task orders, about, and ids that are joined to one text.
STRETCH = 1 << 12

_EVERY_ROW_BEFORE = (Window.unboundedPreceding, -1)
_ADD = (F.sum, lambda a, b: a + b)
_XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def _so_far(rows: DataFrame, stretch: Column, order: list, names: list[str], how: tuple[Callable, Callable]) -> DataFrame:
    """Replace columns by their totals over a conversation's rows up to each row.

    Rows of later stretches come later.  Each stretch is added up by itself, and then gets
    the total of those before it.
    """
    total, combine = how
    rows = rows.withColumn("stretch", stretch)
    inside = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(*_EVERY_ROW_BEFORE)
    stretches = rows.groupBy("conv_id", "stretch").agg(*[total(name).alias(name) for name in names])
    before = stretches.select("conv_id", "stretch", *[F.coalesce(total(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in names])
    found = rows.withColumns({name: total(name).over(inside) for name in names}).join(before, ["conv_id", "stretch"])
    found = found.withColumns({name: combine(F.col(name), F.col(f"{name}_before")) for name in names})
    return found.drop("stretch", *[f"{name}_before" for name in names])


def in_order(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, place, role, text) numbered from 1: null turns first, then by turn, role and text.

    A null role or text counts as empty.  Rows without a conversation are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.lit(1).cast("long").alias("place")
    )
    stretch = F.coalesce(F.expr(f"turn div {STRETCH}"), F.lit(-(1 << 62)))
    return _so_far(rows, stretch, [F.asc_nulls_first("turn"), "role", "text"], ["place"], _ADD).drop("turn")


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of each conversation: digests of its beginning up to before and after each, and the turns."""
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))]
    hashed = in_order(turns).select("conv_id", "place", *hashes, F.char_length("text").cast("long").alias("n_chars"))
    blocks = hashed.groupBy("conv_id", F.expr(f"(place - 1) div {BLOCK_TURNS}").alias("block")).agg(
        *[F.bit_xor(c).alias(c) for c in "ab"],
        *[F.bit_xor(c).alias(f"own_{c}") for c in "ab"],
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "n_chars"))).alias("turns"),  # BLOCK_TURNS at most
    )
    blocks = _so_far(blocks, F.expr(f"block div {STRETCH}"), ["block"], ["a", "b"], _XOR)
    return blocks.select("conv_id", "block", *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"from_{c}") for c in "ab"], "a", "b", "turns")


def _turn_nodes(blocks: DataFrame) -> DataFrame:
    """All nodes but the root: digest, digest of the parent, depth, members and their least id."""
    alike = blocks.groupBy("from_a", "from_b", "a", "b").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("turns").alias("turns")
    )
    next_blocks = alike.groupBy("from_a", "from_b").agg((F.count(F.lit(1)) > 1).alias("parts"))

    def digest(name: str, n_turns: Column) -> Column:
        first = F.slice("turns", F.lit(1), n_turns)
        return F.aggregate(first, F.col(f"from_{name}"), lambda total, turn: total.bitwiseXOR(turn.getField(name)))

    def node(turn: Column, i: Column) -> Column:
        digests = [digest(c, i + 1).alias(c) for c in "ab"] + [digest(c, i).alias(f"parent_{c}") for c in "ab"]
        return F.struct(turn.getField("place").alias("depth"), turn.getField("n_chars").alias("n_chars"), *digests)

    steps = alike.join(next_blocks, ["from_a", "from_b"]).select("parts", "n_convs", "conv_id", F.inline(F.transform("turns", node)))
    columns = ["a", "b", "parent_a", "parent_b", "depth", "n_chars", "n_convs", "conv_id"]
    # Where all go on alike, each turn of the block is a node with the same members.
    together = steps.where(~F.col("parts")).select(*columns)
    apart = steps.where("parts").groupBy("a", "b").agg(
        *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "n_chars")], F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    return together.unionByName(apart)


def _ends(conversations: DataFrame, blocks: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order.

    Ids are joined to longer texts by all tasks; a node's texts then pass through the hash one
    after the other, so also a node where very many copies end takes no more memory.
    """
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "block").alias("last"))
    ended = conversations.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in "ab"])
    pieces = ended.groupBy("a", "b", F.shiftright("conv_id", 12).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")  # 4096 at most
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            rows = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if node == (a, b):
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    rows.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
            yield _digest_rows(rows)
        if node:
            yield _digest_rows([(*node, running.hexdigest())])

    ordered = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids")
    return ordered.mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)], ["a", "b", "ends_sha256"])


def _with_branches(chains: DataFrame) -> DataFrame:
    """Add to the numbers of each chain of nodes those of all chains that branch off it, or off those.

    `above` is the chain that a chain branches off.  In each round it moves twice as far up,
    so there are only as many rounds as the longest way up has binary digits.
    """
    numbers = ["saved_tokens", "n_leaves"]
    chains = written(chains.withColumn("next", F.col("above")), "trie-chains")
    while not chains.where(F.col("next").isNotNull()).isEmpty():
        passed = chains.where(F.col("next").isNotNull()).groupBy(F.col("next").alias("conv_id")).agg(*[F.sum(c).alias(f"{c}_below") for c in numbers])
        further = chains.where(F.col("next").isNotNull()).select(F.col("conv_id").alias("next"), F.col("next").alias("further"))
        moved = chains.join(passed, "conv_id", "left").join(further, "next", "left")
        totals = [(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in numbers]
        chains = written(moved.select("conv_id", "above", "top", F.col("further").alias("next"), *totals), "trie-chains")
    return chains


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    `conversations` names them all (conv_id), so that those without turns count too; they end
    at the root.  `turns` are ordered as by `in_order`.  Per node: the least conversation that
    begins so, its depth, the least one of its parent, its members, children and leaves, the
    characters saved if what its members share were kept once, its subtree included, and a
    digest of the conversations that end there.  Without conversations there is no node.
    """
    named = turns if conversations is None else conversations
    conversations = named.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    blocks = written(_blocks(turns), "trie-blocks")
    root = conversations.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select(
        zero.alias("a"), zero.alias("b"), *[F.lit(None).cast("long").alias(f"parent_{c}") for c in "ab"], zero.alias("depth"), zero.alias("n_chars"), "n_convs", "conv_id"
    )
    nodes = written(root.unionByName(_turn_nodes(blocks)), "trie-nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    related = nodes.join(parents, ["parent_a", "parent_b"], "left").join(children, ["a", "b"], "left").join(_ends(conversations, blocks), ["a", "b"], "left")
    related = written(
        related.select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", zero).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        ),
        "trie-related",
    )

    # Nodes with the same least conversation lie one below the other: a chain.
    chains = related.groupBy("conv_id").agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"), F.min("depth").alias("top"), F.min_by("parent_conv_id", "depth").alias("above")
    )
    branches = _with_branches(chains).where(F.col("above").isNotNull())
    joined = branches.groupBy(F.col("above").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(
        F.sum("saved_tokens").alias("branch_tokens"), F.sum("n_leaves").alias("branch_leaves")
    )
    own = related.join(joined, ["conv_id", "depth"], "left").withColumns(
        {
            "saved_tokens": F.col("saved_tokens") + F.coalesce("branch_tokens", zero),
            "n_leaves": F.col("n_leaves") + F.coalesce("branch_leaves", zero),
        }
    )
    found = _so_far(own, F.expr(f"-(depth div {STRETCH})"), [F.desc("depth")], ["saved_tokens", "n_leaves"], _ADD)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
