"""A quality classifier that is a short list of readable rules.

Every text is described by a few numbers, such as its share of upper-case letters.  A forest
of small trees, fitted on labelled documents, proposes conditions on these numbers: each path
from a root down is a rule, "symbols > 0.1 and n_words <= 80".  A logistic regression with a
lasso penalty then weighs all rules at once and drops most of them.  What is left is compiled
to one Spark column expression, so scoring needs the numbers and no model file.
"""

import functools
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.words import BLANK_SEPARATED, LINES, Chunk, chunks, frugal, read_table, window_hashes, written

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 10_000
TREES = 20
TREE_DEPTH = 3
#: Strength of the lasso; more of it leaves fewer rules.
PENALTY = 0.001
#: Scores from here on count as good quality.
GOOD = 0.7

#: What is measured of a text. Shares are of its characters (bytes, where ASCII decides), words or lines.
STATISTICS = (
    "log_words",
    "word_length",
    "upper_case",
    "digits",
    "symbols",
    "marks",
    "distinct_words",
    "repeated_phrases",
    "line_words",
    "repeated_lines",
    "long_words",
)
#: Words, phrases or lines within which repeats count, so that long texts fare like short ones.
STRETCH = 100
_PHRASE_WORDS = 3
_LONG_WORD = 20
_MARKS = b".,;:!?'\"()-"


def _bytes(found: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(found)] = True
    return flags


_UPPER = _bytes(bytes(range(65, 91)))
_DIGIT = _bytes(b"0123456789")
_MARK = _bytes(_MARKS)
_SYMBOL = _bytes(bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _MARKS))


def _n_distinct(document: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many values of each of `n` documents are the first of their kind in their `STRETCH`."""
    place = np.arange(len(document)) - np.searchsorted(document, document)
    stretch = (document.astype(np.int64) << 32) + place // STRETCH
    order = np.lexsort((values, stretch))
    stretch, values = stretch[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (stretch[1:] != stretch[:-1]) | (values[1:] != values[:-1])
    return np.bincount(stretch[new] >> 32, minlength=n)


def _measure(chunk: Chunk) -> np.ndarray:
    n = chunk.count
    words, lines = chunk.words(BLANK_SEPARATED), chunk.words(LINES)
    n_words, n_lines = np.bincount(words.document, minlength=n), np.bincount(lines.document, minlength=n)
    phrases, first = window_hashes(words, _PHRASE_WORDS)
    n_phrases = np.bincount(words.document[first], minlength=n)
    lengths = words.ends - words.starts
    share = lambda part, whole: part / np.maximum(whole, 1)
    n_bytes = chunk.per_document(~BLANK_SEPARATED.separator[chunk.data])
    kinds = [share(chunk.per_document(kind[chunk.data]), n_bytes) for kind in (_UPPER, _DIGIT, _SYMBOL, _MARK)]
    return np.column_stack(
        [
            np.log1p(n_words),
            share(n_bytes, n_words),
            *kinds,
            share(_n_distinct(words.document, words.hashes, n), n_words),
            share(n_phrases - _n_distinct(words.document[first], phrases, n), n_phrases),
            share(n_words, n_lines),
            share(n_lines - _n_distinct(lines.document, lines.hashes, n), n_lines),
            share(np.bincount(words.document[lengths > _LONG_WORD], minlength=n), n_words),
        ]
    )


def statistics(text: Column) -> Column:
    """The `STATISTICS` of each text as a struct; all 0 for an empty or null text."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [_measure(chunk) for chunk in chunks(texts)]
            table = np.concatenate(found) if found else np.zeros((0, len(STATISTICS)))
            yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table.T], list(STATISTICS))

    fields = ",".join(f"{name}:double" for name in STATISTICS)
    return F.arrow_udf(frugal(measure), f"struct<{fields}>")(text)


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics that must all hold: `over[i] < statistic <= upto[i]`, by its name."""

    over: tuple[tuple[str, float], ...] = ()
    upto: tuple[tuple[str, float], ...] = ()

    def narrowed(self, name: str, threshold: float, above: bool) -> "Rule":
        """This rule with one more condition; of two bounds on one side, the tighter stays."""
        side, tighter = ("over", max) if above else ("upto", min)
        bounds = dict(getattr(self, side))
        bounds[name] = tighter(bounds.get(name, threshold), threshold)
        sides = {"over": self.over, "upto": self.upto, side: tuple(sorted(bounds.items()))}
        return Rule(**sides)

    def column(self, measured: Column) -> Column:
        """Whether the rule holds, for a struct of statistics."""
        bounds = [measured.getField(n) > t for n, t in self.over] + [measured.getField(n) <= t for n, t in self.upto]
        return functools.reduce(operator.and_, bounds)

    def __str__(self) -> str:
        return " and ".join([f"{n} > {t:.4g}" for n, t in self.over] + [f"{n} <= {t:.4g}" for n, t in self.upto])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of the weights of those that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, measured: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(measured), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(node, rule: Rule) -> Iterator[Rule]:
    """The rules of all nodes below a node of a fitted tree."""
    if node.subtreeDepth() == 0:
        return
    name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        longer = rule.narrowed(name, threshold, above)
        yield longer
        yield from _paths(child, longer)


def fit(sample: DataFrame) -> RuleModel:
    """Rules and weights for a bounded sample (good, measured) in one partition.

    With labels of one kind only, or none, every text gets the same score, by their share.
    """
    counts = dict(sample.groupBy("good").count().collect())
    if len(counts) < 2:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return RuleModel(math.log(share / (1 - share)), {})
    label = F.col("good").cast("double").alias("label")
    values = array_to_vector(F.array(*[F.col("measured").getField(name) for name in STATISTICS]))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, minInstancesPerNode=5, seed=1).fit(sample.select(label, values.alias("features")))
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), Rule())}, key=str)
    if not rules:
        share = counts[1] / sum(counts.values())
        return RuleModel(math.log(share / (1 - share)), {})
    holds = array_to_vector(F.array(*[rule.column(F.col("measured")).cast("double") for rule in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50).fit(sample.select(label, holds.alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleModel(float(lasso.intercept), weights)


def train(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", good: str = "quality") -> RuleModel:
    """Fit a model on at most `TRAINING_DOCUMENTS` labelled documents, chosen by a hash of their key.

    Null keys, texts and labels teach nothing.
    """
    usable = labels.where(F.col(good).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(good).cast("int").alias("good"))
    chosen = usable.orderBy(F.xxhash64("key"), "key", "good").limit(TRAINING_DOCUMENTS)
    texts = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(chosen), "key").select("key", "good", statistics(F.col("text")).alias("measured"))
    # In one order and one partition, so that the same labels always give the same rules.
    return fit(written(sample.repartition(1).sortWithinPartitions("key", "good", "measured"), "quality-sample"))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by the checksum of the key's text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text of `documents`, learned from `labels` that aren't held out.

    A null text scores like an empty one, and repeated rows are scored each.
    """
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train(documents, labels.where(~held_out(F.col("doc_id"))))
    measured = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), statistics(F.col("text")).alias("measured"))
    scored = measured.select("doc_id", "held_out", model.score(F.col("measured")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
