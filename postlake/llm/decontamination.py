"""Removal of benchmark passages from training texts with an FM-index.

Each shard of the corpus (the documents of one Arrow batch) gets its own full-text index:
the Burrows-Wheeler transform of its words in a wavelet tree, and every few positions of
the suffix array.  Phrases of the benchmark are found by backward search, all of them
side by side, and located by walking to the next sampled position.  The places found are
merged into spans.

A phrase can only occur where all words are words of the benchmark, so the index holds
just those runs of the texts that are long enough for the shortest phrase.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.words import ALPHANUMERIC, chunks, frugal, read_table

PHRASE_WORDS = 10
#: One in so many positions of the suffix array is kept.
SAMPLE_EVERY = 8
#: Benchmark text that is searched for at once; more is searched block by block.
BLOCK_BYTES = 16 << 20

_HITS = "struct<n_words:bigint,spans:array<int>,items:array<string>>"


class WaveletTree:
    """Ranks of symbols in a sequence, one bit array for each binary digit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.depth = max(1, int(n_symbols - 1).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.depth)):
            bits = (symbols >> level) & 1
            ranks = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(bits, out=ranks[1:])
            self.ones.append(ranks)
            self.zeros.append(len(symbols) - int(ranks[-1]))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        low = np.zeros_like(ends)
        for i, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            bit = (symbols >> (self.depth - 1 - i)) & 1 == 1
            ones_low, ones_end = ones[low], ones[ends]
            low = np.where(bit, zeros + ones_low, low - ones_low)
            ends = np.where(bit, zeros + ones_end, ends - ones_end)
        return ends - low

    def step(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each row and how often it occurs before."""
        symbols, low, at = np.zeros_like(rows), np.zeros_like(rows), rows
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            bit = ones[at + 1] - ones[at]
            symbols = symbols * 2 + bit
            low = np.where(bit == 1, zeros + ones[low], low - ones[low])
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return symbols, at - low


class FmIndex:
    """Full-text index of a sequence of runs, each closed by a symbol 0."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        n = len(symbols)
        suffixes = self._sorted_suffixes(symbols)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=n_symbols))))[:-1]
        self.tree = WaveletTree(symbols[suffixes - 1], n_symbols)
        starts = np.ones(n, bool)
        starts[1:] = symbols[:-1] == 0
        sampled = starts | (np.arange(n) % SAMPLE_EVERY == 0)
        self.is_sampled = sampled[suffixes]
        self.sample_rank = np.cumsum(self.is_sampled) - 1
        self.samples = suffixes[self.is_sampled]
        self.size = n

    @staticmethod
    def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling; closing symbols differ from each other, in text order."""
        n = len(symbols)
        closing = symbols == 0
        rank = np.where(closing, np.cumsum(closing) - 1, symbols.astype(np.int64) + int(closing.sum()))
        width = 1
        while True:
            following = np.zeros(n, np.int64)
            following[: n - width] = rank[width:] + 1 if width < n else 0
            keys = rank * (int(rank.max()) + 2 + n) + following
            order = np.argsort(keys, kind="stable")
            new = np.zeros(n, np.int64)
            new[order[1:]] = np.cumsum(keys[order[1:]] != keys[order[:-1]])
            if new[order[-1]] == n - 1:
                return order
            rank, width = new, width * 2

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of phrases, which are the rows of a matrix of symbols."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        alive = np.arange(len(phrases))
        for k in reversed(range(phrases.shape[1])):
            symbols = phrases[alive, k]
            low[alive] = self.before[symbols] + self.tree.rank(symbols, low[alive])
            high[alive] = self.before[symbols] + self.tree.rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
            if not len(alive):
                break
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: back word by word to the next sampled one."""
        positions, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.is_sampled[rows]
            positions[open_[known]] = self.samples[self.sample_rank[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            symbols, count = self.tree.step(rows)
            rows, steps = self.before[symbols] + count, steps + 1
        return positions


@dataclass
class Phrases:
    """Distinct phrases of a block of benchmark items, by length, and the items of each."""

    words: np.ndarray
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]

    @classmethod
    def of(cls, items: list[tuple[str, str]]) -> "Phrases":
        texts, found = pa.array([text for _, text in items], pa.string()), {}
        hashes = []
        for chunk in chunks(texts):
            words = chunk.words(ALPHANUMERIC)
            hashes.append(words.hashes)
            counts = np.bincount(words.document, minlength=chunk.count)
            starts = np.concatenate(([0], np.cumsum(counts)))
            for i in np.flatnonzero(counts):
                own = words.hashes[starts[i] : starts[i + 1]]
                size = min(PHRASE_WORDS, len(own))
                for k in range(len(own) - size + 1):
                    found.setdefault(size, {}).setdefault(own[k : k + size].tobytes(), set()).add(items[chunk.first + i][0])
        vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        by_length = {
            size: (
                np.searchsorted(vocabulary, np.frombuffer(b"".join(phrases), np.uint64).reshape(-1, size)) + 1,
                [sorted(ids) for ids in phrases.values()],
            )
            for size, phrases in found.items()
        }
        return cls(vocabulary, by_length)


def _shard_hits(texts: pa.Array, phrases: Phrases) -> list[tuple[int, list[int], list[str]]]:
    """Per document: its number of words, hit word spans (start, end, start, ...) and items."""
    shortest = min(phrases.by_length, default=0)
    counts, symbols, places, documents = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for chunk in chunks(texts):
        words = chunk.words(ALPHANUMERIC)
        count = np.bincount(words.document, minlength=chunk.count)
        counts.append(count)
        if not shortest or not len(words.hashes):
            continue
        at = np.minimum(np.searchsorted(phrases.words, words.hashes), len(phrases.words) - 1)
        known = phrases.words[at] == words.hashes
        # Runs of known words within a document.
        new_run = np.ones(len(known), bool)
        new_run[1:] = (words.document[1:] != words.document[:-1]) | ~known[:-1]
        run = np.cumsum(new_run & known) - 1
        lengths = np.bincount(run[known], minlength=1)
        kept = known.copy()
        kept[known] = lengths[run[known]] >= shortest
        index = np.flatnonzero(kept)
        if not len(index):
            continue
        closes = np.flatnonzero(np.append(run[index][1:] != run[index][:-1], True)) + 1
        first_word = np.concatenate(([0], np.cumsum(count)))[words.document[index]]
        symbols.append(np.insert(at[index] + 1, closes, 0))
        places.append(np.insert(index - first_word, closes, -1))
        documents.append(np.insert(words.document[index] + chunk.first, closes, -1))
    counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    sequence, place, document = map(np.concatenate, (symbols, places, documents))
    spans: list[list[int]] = [[] for _ in counts]
    items: list[set[str]] = [set() for _ in counts]
    if len(sequence):
        index = FmIndex(sequence, len(phrases.words) + 1)
        marks = np.zeros(len(sequence) + 1, np.int64)
        for size, (matrix, owners) in phrases.by_length.items():
            low, high = index.find(matrix)
            occurring = np.flatnonzero(high > low)
            times = high[occurring] - low[occurring]
            phrase = np.repeat(occurring, times)
            rows = np.repeat(low[occurring] - np.cumsum(times) + times, times) + np.arange(times.sum())
            start = index.locate(rows)
            np.add.at(marks, start, 1)
            np.add.at(marks, start + size, -1)
            pairs = np.unique(np.stack((document[start], phrase)), axis=1)
            for i, p in zip(*pairs.tolist(), strict=True):
                items[i].update(owners[p])
        hit = np.flatnonzero(np.cumsum(marks)[:-1] > 0)
        for i, k in zip(document[hit].tolist(), place[hit].tolist(), strict=True):
            if spans[i] and spans[i][-1] == k:
                spans[i][-1] = k + 1
            else:
                spans[i] += [k, k + 1]
    return [(int(n), s, sorted(found)) for n, s, found in zip(counts, spans, items, strict=True)]


def _merged(spans: list[int], more: list[int]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(zip(spans[::2] + more[::2], spans[1::2] + more[1::2], strict=True)):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _search(text: Column, earlier: Column, phrases) -> Column:
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            rows = _shard_hits(texts, phrases.value)
            rows = [(n, _merged(spans, e["spans"]), sorted({*items, *e["items"]})) if e else (n, spans, items) for (n, spans, items), e in zip(rows, found.to_pylist(), strict=True)]
            n, spans, items = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(n, pa.int64()), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
            yield pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])

    return F.arrow_udf(frugal(search), _HITS)(text, earlier)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", into: str = "hits") -> DataFrame:
    """`documents` with a column `into`: number of words, hit word spans and benchmark items of each text.

    Words are runs of lower-cased ASCII letters, digits and characters beyond ASCII.  A
    phrase is `PHRASE_WORDS` words in a row of one item, or all of a shorter item.  Null
    and empty texts have no words, items without words no phrases; an item without id
    counts under an empty id.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + n_bytes // BLOCK_BYTES
    found = F.lit(None).cast(_HITS)
    out = documents.withColumn(into, found)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).collect()  # about BLOCK_BYTES
        phrases = documents.sparkSession.sparkContext.broadcast(Phrases.of([tuple(r) for r in rows]))
        out = out.withColumn(into, _search(F.col(text), F.col(into), phrases))
    return out


def without_spans(text: Column, spans: Column) -> Column:
    """Texts without the words of their spans and the signs between those words."""

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            out = texts.to_pylist()
            for i, spans in enumerate(lists.to_pylist()):
                if spans and out[i] is not None:
                    data = out[i].encode()
                    words = next(chunks(pa.array([out[i]]))).words(ALPHANUMERIC)
                    kept, at = [], 0
                    for first, end in zip(spans[::2], spans[1::2], strict=True):
                        kept.append(data[at : words.starts[first]])
                        at = int(words.ends[end - 1])
                    out[i] = b"".join([*kept, data[at:]]).decode()
            yield pa.array(out, pa.string())

    return F.arrow_udf(frugal(cut), "string")(text, spans)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each text of `documents` repeat passages of `benchmark`."""
    found = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("sign")), lambda s, x: F.struct((s["n"] + s["sign"] * x).alias("n"), (-s["sign"]).alias("sign")), lambda s: s["n"])
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )
