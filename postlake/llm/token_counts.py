"""Token counts of whole texts by a lookup in two tiers, without moving any pre-token.

The tokenizer cuts a text into pre-tokens and encodes each on its own, so a text's token
count is a sum over its pre-tokens.  Few pre-tokens make up most of a corpus: their
lengths are computed once and broadcast as a hash table of bounded size.  The others are
encoded where they occur, through a cache in each worker.
"""

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.bpe import byte_characters, split_special
from postlake.llm.tokenizer_files import load_tokenizer, tokenizer_file
from postlake.llm.words import frugal, read_table

MAX_TOKENS = 512
#: Entries of the broadcast table: the most frequent words of the corpus.
FREQUENT_WORDS = 1 << 16
#: Words that one task reports at most towards that table.
WORDS_PER_TASK = 1 << 12
#: Entries of a worker's cache, which starts anew when full.
CACHED_WORDS = 1 << 19
#: How byte-level vocabularies cut a text: endings, words, numbers, other signs, blanks.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_EDGES = ".,;:!?()\"'"


def frequent_words(texts: DataFrame, text: str) -> list[str]:
    """The most frequent words of all texts, from a bounded summary of each task.

    The summaries decide only which lengths are broadcast, never a count, so it does no
    harm that a task leaves out its rare words.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update((value.as_py() or "").split())
            if len(seen) > CACHED_WORDS:
                seen = Counter(dict(seen.most_common(CACHED_WORDS // 2)))
        top = seen.most_common(WORDS_PER_TASK)
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    summaries = texts.select(text).mapInArrow(frugal(summarise), "word string, n bigint")
    top = summaries.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    return [row["word"] for row in top.select("word").collect()]


class TokenCounter:
    """Counts the tokens of texts; `lengths` holds those of frequent pre-tokens."""

    def __init__(self, path: str, lengths: dict[str, int]):
        self.tokenizer, self.lengths, self.cache = load_tokenizer(path), lengths, {}
        self.model = self.tokenizer.model
        self.as_characters = dict(enumerate(byte_characters()))
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")

    def length(self, pre_token: str) -> int:
        """Tokens of one pre-token, encoded by the vocabulary's merges."""
        return len(self.model.tokenize(pre_token.encode().decode("latin-1").translate(self.as_characters)))

    def _part(self, text: str) -> int:
        found = PRE_TOKEN.findall(text)
        counts = list(map(self.lengths.get, found))
        if None not in counts:
            return sum(counts)
        total, cache = 0, self.cache
        for pre_token, n in zip(found, counts, strict=True):
            if n is None:
                n = cache.get(pre_token)
                if n is None:
                    n = self.length(pre_token)
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    if len(pre_token) < 64:
                        cache[pre_token] = n
            total += n
        return total

    def count(self, text: str) -> int:
        if disputed_characters().search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if self.special.search(text):
            return sum(1 if special else self._part(part) for part, special in split_special(self.tokenizer, text))
        return self._part(text)


@functools.cache
def disputed_characters():
    """Characters that the tokenizer library's Unicode tables class otherwise than `regex` does.

    The two libraries follow different Unicode versions; texts with characters that only
    the newer one knows as letters or numbers are left to the tokenizer library whole.
    """
    from tokenizers import Regex, pre_tokenizers

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    disputed = set()
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        split = pre_tokenizers.Split(Regex(f"{kind}+"), "removed", invert=True)
        theirs = {c for part, _ in split.pre_tokenize_str(every) for c in part}
        disputed |= theirs ^ {c for part in regex.findall(f"{kind}+", every) for c in part}
    codes, ranges = sorted(map(ord, disputed)), []
    for code in codes:
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges) + "]") if ranges else re.compile(r"(?!)")


def token_counts(texts: DataFrame, text: str, tokenizer_path: str) -> Column:
    """Column of token counts for the rows of `texts`; a null text has none.

    Computing it reads the column once to find the frequent words.
    """
    counter = TokenCounter(tokenizer_path, {})
    words = {form for word in frequent_words(texts, text) for form in (word, word.strip(_EDGES))}
    forms = {f for w in words if w for f in (w, f" {w}") if PRE_TOKEN.fullmatch(f)} | set(_EDGES) | {"\n", " "}
    shared = texts.sparkSession.sparkContext.broadcast({f: counter.length(f) for f in forms if not disputed_characters().search(f)})

    @F.arrow_udf("bigint")
    @frugal
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_path, shared.value)
        for batch in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in batch], pa.int64())

    return count(F.col(text))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every text of `documents`, and whether it exceeds `MAX_TOKENS`."""
    documents = read_table(spark, data_dir, "documents")
    tokens = token_counts(documents, "text", tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
