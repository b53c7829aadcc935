"""Vectorised word splitting and hashing of text columns inside Spark tasks.

A batch of texts arrives as one Arrow string array, whose UTF-8 bytes lie end to end
in a single buffer.  Words are found and hashed there with numpy, many documents at a
time, so no Python object is made per word.  Work proceeds in chunks of whole documents
of about `CHUNK_BYTES`; only a longer document makes a longer chunk.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession

from postlake.session import new_work_dir
from postlake.sources.tables import table_path

CHUNK_BYTES = 1 << 18
#: Bytes of text that Spark hands to a worker at once; only a longer text makes more.
BATCH_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, read by Spark, so any path that Spark understands will do.

    Spark's own limit on what a worker gets at once counts rows, however long their texts.
    Unless the session has set a limit in bytes, it gets one here.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))
    return spark.read.parquet(table_path(data_dir, name))


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, or that with underscores after it if the table has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written under the shared checkpoint folder and read back.

    What is used more than once is computed once, and a lost executor costs no more than
    reading it again.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frugal(read: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task's function over Arrow batches, made to give back the memory that each batch took.

    Workers are kept for later tasks, and Arrow would keep the memory of the largest batch.
    """

    @functools.wraps(read)
    def run(batches: Iterator) -> Iterator:
        pool = pa.default_memory_pool()
        for found in read(batches):
            yield found
            del found
            pool.release_unused()
        pool.release_unused()

    return run


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes end a word, and which byte each byte counts as."""

    separator: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, separators: bytes, fold_case: bool = False) -> "Alphabet":
        is_separator = np.zeros(256, bool)
        is_separator[list(separators)] = True
        folded = np.arange(256)
        if fold_case:
            folded[65:91] += 32
            is_separator[65:91] = False
        return cls(is_separator, _BYTE_VALUES[folded])


#: Words between blanks: everything but space, tab, line feed, vertical tab, form feed, return.
BLANK_SEPARATED = Alphabet.of(b" \t\n\v\f\r")
#: Lines between line feeds.
LINES = Alphabet.of(b"\n")
#: Lower-cased ASCII letters, digits and every character beyond ASCII.
ALPHANUMERIC = Alphabet.of(bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True)


def _powers(base: np.uint64, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


@functools.cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, 2 * CHUNK_BYTES), _powers(_BASE_INVERSE, 2 * CHUNK_BYTES)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; those for a longer document aren't kept."""
    return _usual_powers() if n < 2 * CHUNK_BYTES else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))


@dataclass
class Words:
    """The words of one chunk: byte ranges, hashes and the document of each."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    document: np.ndarray


@dataclass
class Chunk:
    """Whole documents end to end: their bytes and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """How many set flags (one per byte) each document has."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def words(self, alphabet: Alphabet) -> Words:
        inside = ~alphabet.separator[self.data]
        n = len(inside)
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        starts[edges] |= inside[edges]
        ends[edges - 1] |= inside[edges - 1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        powers, inverses = _power_tables(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(alphabet.values[self.data] * powers[:n], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * inverses[start])
        return Words(start, end, hashes, np.searchsorted(self.bounds, start, "right") - 1)


def chunks(texts: pa.Array) -> Iterator[Chunk]:
    """The documents of a string array in order, null ones as empty texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1)
        high = min(high, len(texts))
        yield Chunk(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a document, and the index of each one's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = np.flatnonzero(words.document[:n] == words.document[size - 1 :])
    found = np.zeros(len(whole), np.uint64)
    for k in range(size):
        found = (found + words.hashes[whole + k]) * _BASE
    return mix(found), whole


def rarest_window(texts: pa.Array, size: int) -> pa.Array:
    """The least hash of all runs of `size` words in each text: near copies mostly share it."""
    found = []
    for chunk in chunks(texts):
        words = chunk.words(BLANK_SEPARATED)
        windows, first = window_hashes(words, size)
        least = np.full(chunk.count, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, words.document[first], windows)
        short = np.flatnonzero(np.bincount(words.document[first], minlength=chunk.count) == 0)
        least[short] = mix(short.astype(np.uint64) + np.uint64(chunk.first))
        found.append(least.view(np.int64))
    return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
