"""Toxicity scores from a learned lexicon, misspellings and context included.

The lexicon is learned from labelled documents: word beginnings that are far more common
in toxic ones.  Whole texts are then read through one automaton, the product of the
lexicon's trie with a Levenshtein automaton for one edit, so a misspelled term is found
in the same pass as a correct one, also if a digit or sign stands in it.  What surrounds a hit decides how it counts: a term
between quotation marks, or after a verb of reporting, is being quoted.  A logistic
regression turns the counts into a score.
"""

import bisect
import functools
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.words import frugal, rarest_window, read_table

#: Labelled documents of each class that the model is fitted on, at most.
DOCUMENTS_PER_CLASS = 3000
#: Word beginnings shorter than this are no terms; longer ones are cut.
TERM_CHARS = (4, 10)
#: Terms with fewer characters must be spelled right.
MISSPELLED_CHARS = 5
MAX_TERMS = 2000
#: Characters before and after a hit that tell quotation from abuse.
CONTEXT_CHARS = 48
#: Lengths of the word windows by which near copies in the training sample are recognised.
SKETCH_WORDS = (4, 5)
#: Words of a worker's memory of harmless words, which starts anew when full, and the length of the longest.
KNOWN_WORDS = 1 << 18
KNOWN_CHARS = 32

_WORD = re.compile(r"[^\W\d_]+")
#: Runs of letters with single digits or signs between them.
_CHAIN = re.compile(r"[^\W\d_]+(?:(?:[^\w\s]|[\d_])[^\W\d_]+)*")
_REPORTING = re.compile(r"\b(said|says|called|calls|wrote|writes|quoted?|the (?:word|term|insult|slur))\b")
#: What stands between quotation marks that belong together, each kind of mark by itself.
#: Quotations end with their paragraph, and apostrophes between letters are no marks.
_QUOTATIONS = [
    re.compile(r'"(?:[^"\n]|\n(?!\n))*+"'),
    re.compile(r"“(?:[^“”„\n]|\n(?!\n))*+”|„(?:[^“”„\n]|\n(?!\n))*+[“”]"),
    re.compile(r"«(?:[^«»\n]|\n(?!\n))*+»|»(?:[^«»\n]|\n(?!\n))*+«"),
    re.compile(r"(?<!\w)[‘‚](?:[^‘’‚\n]|\n(?!\n)|(?<=\w)’(?=\w))*+[‘’](?!\w)"),
]
_SCORE = "struct<score:double,exact:int,misspelled:int,quoted:int>"


class LexiconAutomaton:
    """The lexicon's trie in step with a Levenshtein automaton of one edit.

    A state holds (trie node, edits so far) pairs and is worked out when first met, so
    reading a word costs one dictionary lookup a character, and most words reach the
    dead state after a few.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.ends[node] = len(term)
        self.ids: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.exact: list[bool] = []
        self.near: list[bool] = []
        self.dead = self._id(set())
        self.start = self._id({(0, 0)})

    def _id(self, pairs: set[tuple[int, int]]) -> int:
        # A term's character may be missing from the word.
        pairs = pairs | {(child, 1) for node, edits in pairs if not edits for child in self.children[node].values()}
        state = frozenset(p for p in pairs if not p[1] or (p[0], 0) not in pairs)
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.exact.append(any(not edits and node in self.ends for node, edits in state))
            self.near.append(any(edits and self.ends.get(node, 0) >= MISSPELLED_CHARS for node, edits in state))
        return self.ids[state]

    def _move(self, state: int, c: str) -> int:
        pairs = set()
        for node, edits in self.states[state]:
            if c in self.children[node]:
                pairs.add((self.children[node][c], edits))
            if not edits:
                pairs.add((node, 1))  # an added character
                pairs.update((child, 1) for child in self.children[node].values())  # another character
        self.moves[state][c] = found = self._id(pairs)
        return found

    def match(self, word: str) -> int:
        """2 if the word begins with a term, 1 if it is a term with one edit, else 0."""
        state = self.start
        for c in word:
            following = self.moves[state].get(c)
            state = self._move(state, c) if following is None else following
            if state == self.dead:
                return 0
            if self.exact[state]:
                return 2
        return int(self.near[state])


@dataclass(frozen=True)
class ToxicityModel:
    """Terms and the weights of: a constant, exact, misspelled and quoted hits, hits per word."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]


def _runs(chain: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Where the runs of letters of a chain lie, and each two neighbours with the sign between them."""
    if chain.isalpha():
        return [(0, len(chain))], []
    runs = [m.span() for m in _WORD.finditer(chain)]
    return runs, [(a, b) for (a, _), (_, b) in itertools.pairwise(runs)]


class Reader:
    """Finds and judges the lexicon's terms in texts."""

    def __init__(self, terms: tuple[str, ...]):
        self.automaton = LexiconAutomaton(list(terms))
        self.harmless: set[str] = set()

    def hits(self, text: str) -> tuple[int, int, int, int]:
        """Exact, misspelled and quoted hits in a text, and its distinct words."""
        text = text.lower()
        words, joined = set(), set()
        for chain in set(_CHAIN.findall(text)):
            if chain.isalpha():
                words.add(chain)
            else:
                runs, pairs = _runs(chain)
                words.update(chain[a:b] for a, b in runs)
                joined.update(chain[a:b] for a, b in pairs)
        found = {}
        for word in (words | joined) - self.harmless:
            kind = self.automaton.match(word)
            if kind:
                found[word] = kind
            elif len(word) <= KNOWN_CHARS:
                self.harmless.add(word)
        if len(self.harmless) > KNOWN_WORDS:
            self.harmless.clear()
        if not found:
            return 0, 0, 0, len(words)
        counts, quotations = [0, 0, 0], [[m.span() for m in kind.finditer(text)] for kind in _QUOTATIONS]
        for chain in _CHAIN.finditer(text):
            runs, pairs = _runs(chain[0])
            hits = [(a, b) for a, b in runs if chain[0][a:b] in found]
            for a, b in pairs:
                # A sign beside a term doesn't make it a second hit.
                if chain[0][a:b] in found and not any(a < end and start < b for start, end in hits):
                    hits.append((a, b))
            for a, b in hits:
                kind = found[chain[0][a:b]]
                counts[2 if self.is_quoted(text, quotations, chain.start() + a, chain.start() + b) else 2 - kind] += 1
        return *counts, len(words)

    @staticmethod
    def is_quoted(text: str, quotations: list[list[tuple[int, int]]], start: int, end: int) -> bool:
        """Whether matching marks closely enclose the hit or a verb of reporting leads up to it."""
        for spans in quotations:
            i = bisect.bisect(spans, (start, 0)) - 1
            if i >= 0 and start - CONTEXT_CHARS <= spans[i][0] and end < spans[i][1] <= end + CONTEXT_CHARS:
                return True
        return bool(_REPORTING.search(text[max(0, start - CONTEXT_CHARS) : start]))


def _features(hits: tuple[int, int, int, int]) -> list[float]:
    exact, misspelled, quoted, words = hits
    return [1.0, math.log1p(exact), math.log1p(misspelled), math.log1p(quoted), math.log1p(100 * exact / max(words, 1))]


def _beginnings(text: str) -> set[str]:
    low, high = TERM_CHARS
    return {w[:n] for w in set(_WORD.findall(text.lower())) for n in range(low, min(len(w), high) + 1)}


def learn_terms(sample: DataFrame) -> tuple[str, ...]:
    """Word beginnings whose share among toxic documents chance doesn't explain.

    `sample` (text, toxic) is bounded, and so is what it says about each beginning.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter(), Counter()]
        for batch in batches:
            for text, toxic in zip(*batch.columns, strict=True):
                counts[toxic.as_py()].update(_beginnings(text.as_py()))
        seen = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(seen, pa.string()), "clean": pa.array([counts[0][t] for t in seen], pa.int64()), "toxic": pa.array([counts[1][t] for t in seen], pa.int64())}
        )

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    if not n_clean or not n_toxic:
        return ()
    counts = sample.select("text", "toxic").mapInArrow(frugal(count), "term string, clean bigint, toxic bigint")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = n_toxic / (n_clean + n_toxic)
    both = F.col("clean") + F.col("toxic")
    xlog = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    evidence = 2 * (xlog(F.col("toxic"), both * share) + xlog(F.col("clean"), both * (1 - share)))
    # The bound on the evidence grows with the number of beginnings that are tried.
    n_tried = max(counts.count(), 2)
    rate = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    chosen = counts.where((evidence > 2 * math.log(n_tried)) & (rate > 20)).orderBy(evidence.desc(), "term").limit(20 * MAX_TERMS)
    support = {r["term"]: r["toxic"] for r in chosen.select("term", "toxic").collect()}
    terms: set[str] = set()
    for term in sorted(support, key=lambda t: (len(t), t)):
        if any(term[:n] in terms for n in range(1, len(term))):
            continue
        # The longest beginning that nearly all of the same documents share.
        while longer := [t for t in support if len(t) == len(term) + 1 and t.startswith(term) and support[t] >= 0.9 * support[term]]:
            term = longer[0]
        terms.add(term)
    return tuple(sorted(terms, key=lambda t: (-support[t], t))[:MAX_TERMS])


def _fit(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (features.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = (features * (p * (1 - p))[:, None]).T @ features + penalty
        weights += np.linalg.solve(hessian, features.T @ (toxic - p) - penalty @ weights)
    return weights


def train(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", toxic: str = "toxic") -> ToxicityModel:
    """Fit terms and weights on at most `DOCUMENTS_PER_CLASS` labelled documents of each class.

    Null keys, texts and labels teach nothing.  Without both classes the model knows no
    terms and scores every text alike, by the share of toxic labels.
    """
    usable = labels.where(F.col(toxic).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(toxic).cast("int").alias("toxic"))
    order = F.xxhash64("_key")
    parts = [usable.where(F.col("toxic") == c).orderBy(order, "_key").limit(DOCUMENTS_PER_CLASS) for c in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # bounded by DOCUMENTS_PER_CLASS
    sample = (
        documents.where(F.col(text).isNotNull())
        .select(F.col(key).alias("_key"), F.col(text).alias("text"))
        .join(chosen, "_key")
        .select("text", "toxic", *(_sketch(F.col("text"), size).alias(f"sketch_{size}") for size in SKETCH_WORDS))
    )
    # Copies with small changes would make each of their rare words look like a term.
    for size in SKETCH_WORDS:
        sample = sample.dropDuplicates([f"sketch_{size}"])
    sample = (
        sample.select("text", "toxic")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        terms = learn_terms(sample)
        hits = hit_counts(F.col("text"), terms)
        rows = sample.select("toxic", hits.alias("h")).collect()
    finally:
        sample.unpersist()
    if not rows:
        return ToxicityModel((), (-5.0, 0.0, 0.0, 0.0, 0.0))
    features = np.array([_features(tuple(r["h"])) for r in rows])
    return ToxicityModel(terms, tuple(map(float, _fit(features, np.array([r["toxic"] for r in rows], float), ridge=0.05))))


def _sketch(text: Column, size: int) -> Column:
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield rarest_window(texts, size)

    return F.arrow_udf(frugal(sketch), "bigint")(text)


@functools.lru_cache(1)  # a worker outlives the model that it has read with
def _reader(terms: tuple[str, ...]) -> Reader:
    return Reader(terms)


def hit_counts(text: Column, terms: tuple[str, ...]) -> Column:
    """Exact, misspelled and quoted hits and distinct words of each text."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([list(_reader(terms).hits(t.as_py() or "")) for t in texts], pa.list_(pa.int32()))

    return F.arrow_udf(frugal(count), "array<int>")(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 and the hits behind it; a null text scores like an empty one."""

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hits = [_reader(model.terms).hits(t.as_py() or "") for t in texts]
            scores = [1 / (1 + math.exp(-sum(w * x for w, x in zip(model.weights, _features(h), strict=True)))) for h in hits]
            columns = [pa.array(scores, pa.float64()), *(pa.array([h[i] for h in hits], pa.int32()) for i in range(3))]
            yield pa.StructArray.from_arrays(columns, ["score", "exact", "misspelled", "quoted"])

    return F.arrow_udf(frugal(judge), _SCORE)(text)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by the checksum of the key's text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of `documents`, learned from `labels` that aren't held out."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.exact").alias("n_exact"),
        F.col("found.misspelled").alias("n_misspelled"),
        F.col("found.quoted").alias("n_quoted"),
    )
