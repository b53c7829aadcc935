"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on whole numbers, so every machine and every split of the rows gives the
same codes.  The dot products behind the distances are still computed by BLAS in float64:
numbers are cut into limbs so short that no product of limbs leaves the range in which
float64 is exact, and the products are put together again in int64.  Of entries at the same
distance, the first counts.

Codebooks are learned over all rows: each round assigns every part, and only sums and counts
per entry leave the tasks.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.words import frugal, read_table, written

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Rows whose distances are in memory at once.
BLOCK_ROWS = 1 << 11
_EXACT_BITS = 53


def _limbs(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Float64 arrays that, shifted by `width` bits each, add up to the integers."""
    found = []
    while values.size and np.abs(values).max() >= 1 << width:
        found.append((values & ((1 << width) - 1)).astype(np.float64))
        values = values >> width
    return [*found, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """`left @ right` of int64 matrices, or stacks of them, without a rounding error.

    The products must fit int64; what is added up on the way need not.
    """
    width = (_EXACT_BITS - max(1, left.shape[-1]).bit_length()) // 2
    total = np.zeros(np.broadcast_shapes(left.shape[:-2], right.shape[:-2]) + (left.shape[-2], right.shape[-1]), np.int64)
    rights = _limbs(right, width)
    for i, a in enumerate(_limbs(left, width)):
        for j, b in enumerate(rights):
            if (i + j) * width < 64:
                total += (a @ b).astype(np.int64) << np.int64((i + j) * width)
    return total


def nearest(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and its squared distance, for (part, row, component) integers."""
    products = exact_products(parts, codebooks.transpose(0, 2, 1))
    distances = (codebooks**2).sum(2)[:, None, :] - 2 * products
    index = distances.argmin(2)  # the first of equal ones
    least = np.take_along_axis(distances, index[:, :, None], 2)[:, :, 0]
    return index, least + (parts**2).sum(2)


def whole_numbers(vector: Column) -> Column:
    """Components times `SCALE`, rounded down; null for a vector that is null or has a null or non-finite one."""
    number = lambda x: x.cast("double")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) != float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(number(x) * SCALE).cast("bigint")))


def _blocks(column: pa.Array, n_parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a list column as (part, row, component), `BLOCK_ROWS` at a time."""
    width = len(column[0]) if len(column) else 0
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
    for start in range(0, len(column), BLOCK_ROWS):
        block = rows[start : start + BLOCK_ROWS]
        yield start, block.reshape(len(block), n_parts, width // n_parts).transpose(1, 0, 2)


def _moved(numbers: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean, rounded down, of the parts nearest to it."""
    n_parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            for _, parts in _blocks(batch.column(0), n_parts):
                index, _ = nearest(parts, codebooks)
                for p in range(n_parts):
                    np.add.at(sums[p], index[p], parts[p])
                    counts[p] += np.bincount(index[p], minlength=n_entries)
        place = np.arange(n_parts * n_entries)
        columns = {"place": pa.array(place), "n": pa.array(counts.ravel()), "sums": pa.array(list(sums.reshape(len(place), width)), pa.list_(pa.int64()))}
        yield pa.RecordBatch.from_pydict(columns)

    per_task = numbers.select("numbers").mapInArrow(frugal(add_up), "place bigint, n bigint, sums array<bigint>")
    totals = [F.sum(F.get("sums", i)) for i in range(width)]
    moved = codebooks.reshape(-1, width).copy()
    for place, n, *sums in per_task.groupBy("place").agg(F.sum("n"), *totals).collect():  # one row an entry
        if n:
            moved[place] = [total // n for total in sums]
    return moved.reshape(codebooks.shape)


def learn_codebooks(numbers: DataFrame, key: str, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for the integer vectors in the column `numbers`.

    Entries begin as the parts of the vectors with the least keys; with fewer vectors than
    `n_entries` there are as many entries as vectors.
    """
    first = numbers.orderBy(key, "numbers").limit(n_entries).select("numbers").collect()
    vectors = np.array([row[0] for row in first], np.int64)
    if not vectors.size:
        return np.zeros((n_parts, 0, 0), np.int64)
    if vectors.shape[1] % n_parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components can't be cut into {n_parts} equal parts")
    codebooks = np.ascontiguousarray(vectors.reshape(len(vectors), n_parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = _moved(numbers, codebooks)
    return codebooks


def compressed(numbers: Column, codebooks: np.ndarray) -> Column:
    """Code (two hex digits a part) and squared distance of each vector to what its code stands for."""
    n_parts = len(codebooks)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            codes, errors = [], []
            for _, parts in _blocks(column, n_parts):
                index, error = nearest(parts, codebooks)
                digits = index.T.astype(np.uint8).tobytes().hex()
                codes += [digits[i : i + 2 * n_parts] for i in range(0, len(digits), 2 * n_parts)]
                errors.append(error.sum(0))
            errors = np.concatenate(errors) if errors else np.zeros(0, np.int64)
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors)], ["code", "error"])

    return F.arrow_udf(frugal(encode), "struct<code:string,error:bigint>")(numbers)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, with their codebooks.

    Rows whose vector is null, or holds a null, infinite or undefined component, are left
    out; repeated rows are coded each.  All vectors must have the same length.  Scaled
    components must stay below 2**27 for vectors of 64, so that errors fit a bigint.
    `label_error` adds up the errors of all vectors with the same label, null ones together.
    """
    numbers = vectors.select(F.col(key), F.col(label), whole_numbers(F.col(vector)).alias("numbers"))
    numbers = written(numbers.where(F.col("numbers").isNotNull()), "vector-numbers")
    codebooks = learn_codebooks(numbers, key)
    found = numbers.select(key, F.col(label).alias("group"), compressed(F.col("numbers"), codebooks).alias("found"))
    coded = written(found.select(key, "group", "found.code", "found.error"), "vector-codes")
    per_label = coded.groupBy("group").agg(F.sum("error").alias("label_error"))
    same = coded["group"].eqNullSafe(per_label["group"])
    return coded.join(per_label, same, "left").select(key, "code", "error", "label_error"), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all of `embeddings`, with a digest of the codebooks."""
    coded, codebooks = compress(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.withColumn("codebooks_sha256", F.lit(digest))
