"""Quality rules with a verdict per host.

Every document is held against simple text rules.  Failures are then counted per host
(the `source` a document came from): a host whose documents mostly fail is itself
unreliable, and what it contributes is dropped as a whole.  A small host's raw failure
rate says little, so rates are shrunk towards the corpus-wide rate with a beta prior
whose strength is estimated from the hosts themselves.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.words import BLANK_SEPARATED, LINES, chunks, frugal, read_table, window_hashes, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.8
MAX_PRIOR_STRENGTH = 1000
REPEAT_WINDOW = 3

_COUNTS = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"
_NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(document: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether it occurs again in its document, and whether it did before."""
    order = np.lexsort((values, document))
    same = (values[order][1:] == values[order][:-1]) & (document[order][1:] == document[order][:-1])
    again, before = np.zeros(len(values), bool), np.zeros(len(values), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    before[order[1:]] = same
    return again, before


def _measure(texts: pa.Array) -> pa.Array:
    out = []
    for chunk in chunks(texts):
        words, lines = chunk.words(BLANK_SEPARATED), chunk.words(LINES)
        per_document = lambda index: np.bincount(index, minlength=chunk.count)
        blank = BLANK_SEPARATED.separator[chunk.data]
        first_of_character = (chunk.data & 0xC0) != 0x80
        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        _, seen = _repeated(lines.document[filled], lines.hashes[filled])
        windows, first = window_hashes(words, REPEAT_WINDOW)
        again, _ = _repeated(words.document[first], windows)
        covered = np.zeros(len(words.starts), bool)
        for k in range(REPEAT_WINDOW):
            covered[first[again] + k] = True
        out.append(
            [
                per_document(words.document),
                chunk.per_document(first_of_character & ~blank),
                chunk.per_document(_SYMBOL[chunk.data]),
                per_document(lines.document[filled][seen]),
                per_document(words.document[covered]),
            ]
        )
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 5
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], _NAMES)


def text_counts(text: Column) -> Column:
    """Word, symbol, repeated-line and repeated-phrase counts of each text; all 0 for a null text."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_measure, batches)

    return F.arrow_udf(frugal(measure), _COUNTS)(text)


def host_rates(documents: DataFrame, host: str, failed: str) -> DataFrame:
    """Per host: documents, failures and the shrunk failure rate.

    The beta prior has the mean of the hosts' rates and, by the method of moments, the
    strength that explains how far they lie apart beyond chance.  Hosts that agree get a
    strong prior.  A null host is no host.
    """
    hosts = (
        documents.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n_documents"), F.sum(F.col(failed).cast("int")).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_documents")
    mean, spread, noise = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_documents"))).first()
    mean, chance = mean or 0.0, (mean or 0.0) * (1 - (mean or 0.0))
    between = max((spread or 0.0) - chance * (noise or 0.0), chance / MAX_PRIOR_STRENGTH, 1e-9)
    strength = max(chance / between - 1, 1.0)
    shrunk = (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_documents") + F.lit(strength))
    return hosts.withColumn("rate", shrunk)


def apply_rules(documents: DataFrame, text: str = "text", host: str = "source", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: its counts, whether it fails the text rules, and whether it is kept.

    A document is kept if it passes the rules itself and its host's shrunk failure rate is
    at most `MAX_HOST_FAILURE_RATE`.  A null or empty text has no words and fails; a null
    host is judged by the document alone; repeated rows are judged, and returned, each.
    """
    counted = documents.select(*keys, F.col(host).alias("_host"), text_counts(F.col(text)).alias("_counts"))
    counted = counted.select(*keys, "_host", "_counts.*")
    counted = counted.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    counted = written(counted, "document-quality")
    rejected = host_rates(counted, "_host", "base_failed").where(F.col("rate") > MAX_HOST_FAILURE_RATE)
    verdicts = rejected.select(F.col("host").alias("_host"), F.lit(True).alias("_bad_host"))
    return counted.join(verdicts, "_host", "left").select(
        *keys, *_NAMES, "base_failed", (~F.col("base_failed") & F.col("_bad_host").isNull()).alias("kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over all of `documents`."""
    return apply_rules(read_table(spark, data_dir, "documents"))
