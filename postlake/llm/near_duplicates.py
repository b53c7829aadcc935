"""Near-duplicate documents: an exact Jaccard join of word 5-grams behind an LSH forest.

Every text gets `N_TREES` labels of MinHash values, each a path in one prefix trie.  Texts
that share a prefix are candidates.  The join starts with long prefixes, which few
unrelated texts share, and shortens them by one value at a time until the expected recall
reaches `TARGET_RECALL`; that expectation comes from the verified links themselves, by how
likely each was to be found.

Equal texts are joined once, so a text with a thousand copies costs as much as one.
Candidate groups are first split by the rarest 5-grams of their texts, so texts that only
share boilerplate aren't compared.  What is left is compared in blocks, each pair of blocks in
a task of its own, and only sums and a spanning forest of the links leave the task.  So no
link between different texts is dropped, and none is written out one by one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from postlake.llm.words import BLANK_SEPARATED, chunks, frugal, read_table, unused_name, window_hashes, written
from postlake.operators.rare_members import rare_links, shared_places

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
N_TREES = 20
#: MinHash values of a label, and those that candidates must share at first.
LABEL_VALUES = 6
TARGET_RECALL = 0.999
#: Texts of a candidate group that are compared in one task, at most twice as many.
BLOCK_TEXTS = 512
#: Bits of the fixed-size filter that keeps texts without candidates out of the comparison.
FILTER_BITS = 1 << 24

_FACTORS = np.random.default_rng(7).integers(1, 1 << 31, N_TREES * LABEL_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_LINKS = "node binary, peer binary, n_links bigint, found double, expected double"


def _shingles(chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word 5-grams of a chunk and their documents; a shorter text is one shingle."""
    words = chunk.words(BLANK_SEPARATED)
    hashes, first = window_hashes(words, SHINGLE_WORDS)
    document = words.document[first]
    counts = np.bincount(words.document, minlength=chunk.count)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        starts, sums = np.searchsorted(words.document, short), np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            inside = k < counts[short]
            sums[inside] += words.hashes[starts[inside] + k] * np.uint64(2 * k + 1)
        hashes, document = np.concatenate((hashes, sums)), np.concatenate((document, short))
        order = np.argsort(document, kind="stable")
        hashes, document = hashes[order], document[order]
    return hashes, document


def _labels(texts: pa.Array) -> pa.Array:
    """For each text one label per tree; none for a text without words."""
    out = []
    for chunk in chunks(texts):
        hashes, document = _shingles(chunk)
        short = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
        labels = [None] * chunk.count
        if len(short):
            present, starts = np.unique(document, return_index=True)
            values = np.empty((len(present), len(_FACTORS)), ">u2")
            for k, factor in enumerate(_FACTORS):
                values[:, k] = np.minimum.reduceat(_scrambled(short, factor), starts) & 0xFFFF
            width = 2 * LABEL_VALUES
            for i, row in zip(present.tolist(), values, strict=True):
                data = row.tobytes()
                labels[i] = [data[t : t + width] for t in range(0, len(data), width)]
        out += labels
    return pa.array(out, pa.list_(pa.binary()))


def _scrambled(values: np.ndarray, factor: np.uint32) -> np.ndarray:
    values = values * factor
    return (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


def tree_labels(text: Column) -> Column:
    """The text's labels in the tries of the forest."""

    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_labels, batches)

    return F.arrow_udf(frugal(label), "array<binary>")(text)


def connected(edges: DataFrame, name: str) -> DataFrame:
    """(node, root): the least node of each node's component; `edges` has (a, b).

    Labels spread along the edges and jump to their label's label, and are written each
    round, until none changes.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where(F.col("a") != F.col("b")).distinct()
    both = written(both, f"{name}-edges")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")), f"{name}-roots")
    while True:
        sent = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        jumped = roots.select(F.col("node").alias("root"), F.col("root").alias("far"))
        new = roots.join(sent, "node").join(jumped, "root", "left")
        new = written(new.select("node", F.least("root", "near", "far").alias("root"), F.col("root").alias("old")), f"{name}-roots")
        if new.where(F.col("root") != F.col("old")).isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")


def _compared(members: list[tuple[bytes, int, int, np.ndarray]], one_block: bool, depth: int) -> list[tuple]:
    """Links within a block or between two: (node, copies, block, shingles) of each member."""
    n = len(members)
    sizes = np.array([len(m[3]) for m in members])
    owner = np.repeat(np.arange(n), sizes)
    _, shingle, times = np.unique(np.concatenate([m[3] for m in members]), return_inverse=True, return_counts=True)
    shared = times[shingle] > 1
    _, shingle = np.unique(shingle[shared], return_inverse=True)
    owner = owner[shared]
    common = np.zeros((n, n), np.float32)
    n_columns = max(1, (1 << 22) // n)
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, n_columns):
        a, b = np.searchsorted(shingle, (low, low + n_columns))
        has = np.zeros((n, n_columns if b < len(shingle) else int(shingle[-1]) - low + 1), np.float32)
        has[owner[a:b], shingle[a:b] - low] = 1
        common += has @ has.T
    similarity = common / (sizes[:, None] + sizes[None, :] - common)
    block = np.array([m[2] for m in members])
    # Members of one block meet again beside each other block; their links count where it stands alone.
    linked = (similarity >= MIN_SIMILARITY - 1e-6) & (one_block | (block[:, None] != block[None, :]))
    np.fill_diagonal(linked, False)
    if not linked.any():
        return []
    likely = 1 - (1 - similarity.astype(np.float64) ** depth) ** N_TREES
    expected = np.where(linked, 1 / np.maximum(likely, 1e-9), 0).sum(1)
    copies = np.array([m[1] for m in members])
    root = np.arange(n)
    while True:  # the least member of each component
        least = np.where(linked, root[None, :], n).min(1)
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    found = linked.sum(1)
    return [(members[i][0], members[root[i]][0], int(linked[i] @ copies), float(found[i]), float(expected[i])) for i in np.flatnonzero(found)]


def _verified(candidates: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Exact links of each candidate: (node, peer, n_links, found, expected)."""
    kept = _node_filter(candidates)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.unpackbits(np.frombuffer(kept.value, np.uint8), bitorder="little")
        for batch in batches:
            batch = batch.filter(pa.array(present[batch.column(0).to_numpy()] == 1))
            for chunk in chunks(batch.column(2)):
                hashes, document = _shingles(chunk)
                cuts = np.searchsorted(document, np.arange(chunk.count + 1))
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(cuts, cuts[1:], strict=False)]
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                rows = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(chunk.first, chunk.count), rows], ["node", "members"])

    sets = texts.select(_filter_bit(F.col("node")), "node", "text").mapInArrow(frugal(shingle), "node binary, members array<bigint>")
    sets = sets.groupBy("node").agg(F.any_value("members").alias("members"))  # one for all copies
    sets = candidates.join(sets, "node").select(F.xxhash64("root").alias("group"), "node", "copies", "members")
    sets = written(sets, "forest-sets")
    groups = connected(rare_links(sets, MIN_SIMILARITY), "forest-rare")
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("n_blocks"))
    blocks = groups.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    pairs = blocks.join(sets, "node").select("root", "node", "copies", "block", "members", other.alias("other"))
    pairs = pairs.select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "block", "members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, group, members = [], None, []
        for batch in batches:
            *known, sets = batch.columns
            for root, low, high, node, copies, block, shingles in zip(*(c.to_pylist() for c in known), sets, strict=True):
                if (root, low, high) != group:
                    if len(members) > 1:
                        links += _compared(members, group[1] == group[2], depth)
                    group, members = (root, low, high), []
                members.append((node, copies, block, shingles.values.to_numpy()))
            if links:
                yield _link_batch(links)
                links = []
        if len(members) > 1:
            links += _compared(members, group[1] == group[2], depth)
        yield _link_batch(links)

    group = ["root", "low", "high"]
    return pairs.repartition(*group).sortWithinPartitions(*group).mapInArrow(frugal(compare), _LINKS)


def _link_batch(links: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*links, strict=True)) or [()] * 5
    kinds = (pa.binary(), pa.binary(), pa.int64(), pa.float64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["node", "peer", "n_links", "found", "expected"])


def _filter_bit(node: Column) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(FILTER_BITS)).cast("int").alias("bit")


def _node_filter(candidates: DataFrame):
    """A broadcast bit array of `FILTER_BITS` bits, set where a candidate's hash falls."""
    words = candidates.select(_filter_bit(F.col("node"))).groupBy(F.floor(F.col("bit") / 32768).alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits"))
    data = bytearray(FILTER_BITS // 8)
    for row in words.collect():  # FILTER_BITS / 32768 rows of 4 KB
        data[row["part"] * 4096 : (row["part"] + 1) * 4096] = row["bits"]
    return candidates.sparkSession.sparkContext.broadcast(bytes(data))


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Groups of documents linked by a similarity of `MIN_SIMILARITY` or more.

    Returns (node, copies, least_key, root, n_links) for every distinct text, and the
    documents as (key, node).  A node is the MD5 digest of a text.  Null texts count as
    empty ones; texts without words are linked to equal texts only.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(F.col(key), F.unhex(F.md5(content)).alias("node"), content.alias("text"))
    labelled = written(texts.select(key, "node", tree_labels(F.col("text")).alias("labels")), "forest-labels")
    distinct = written(labelled.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min(key).alias("least_key")), "forest-texts")
    depth = LABEL_VALUES
    while True:
        places = labelled.select("node", F.posexplode("labels").alias("tree", "label"))
        places = places.select("node", F.xxhash64("tree", F.substring("label", 1, 2 * depth)).alias("place"))
        candidates = connected(shared_places(places), "forest-candidates").join(distinct.select("node", "copies"), "node")
        links = written(_verified(candidates, texts, depth), "forest-links")
        found, expected = links.agg(F.sum("found"), F.sum("expected")).first()
        if depth == 1 or not found or found >= TARGET_RECALL * expected:
            break
        depth -= 1
    roots = connected(links.select(F.col("node").alias("a"), F.col("peer").alias("b")), "forest-groups")
    n_links = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct.join(roots.join(n_links, "node"), "node", "left")
    nodes = nodes.select("node", "copies", "least_key", F.coalesce("root", "node").alias("root"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return nodes, labelled.select(key, "node")


def without_near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group, that with the least key; columns stay as they are."""
    nodes, _ = near_duplicates(documents, text, key)
    node, number = unused_name(documents, "node"), unused_name(documents, "number")
    kept = nodes.groupBy("root").agg(F.min_by("node", F.struct(F.col("least_key").isNull(), "least_key", "node")).alias(node))
    first = Window.partitionBy(node).orderBy(F.col(key).asc_nulls_last())
    one = documents.withColumn(node, F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))).withColumn(number, F.row_number().over(first))
    return one.where(F.col(number) == 1).join(kept.select(node), node, "left_semi").select(*documents.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the least doc_id of its group and its number of near and exact copies."""
    nodes, documents = near_duplicates(read_table(spark, data_dir, "documents"))
    nodes = written(nodes, "forest-nodes")
    groups = nodes.groupBy("root").agg(F.min("least_key").alias("class_id"))
    return documents.join(nodes.join(groups, "root").select("node", "class_id", "n_links"), "node").select("doc_id", "class_id", "n_links")
