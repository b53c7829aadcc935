"""Byte-pair encoding and decoding of whole texts as bounded streams.

The encoder is a transducer: it reads a text piece by piece and gives out tokens as soon
as nothing that follows can change them.

- A blank before a word settles everything to its left, because no merge crosses it.
  Pieces are cut there.  Where the tokenizer drops blanks, what stands between two of them
  always has the same tokens, which a worker remembers; the merges inside are left to the
  tokenizer file's own library.
- A run without blanks that is longer than a piece has no such point.  There the merge
  list bounds how far ahead the encoder must read: a token still undecided begins no
  further back than the longest token reaches.  The encoder keeps, for every position in
  that range, the tokens of the text up to it; where all of these agree, they are final.

The decoder is a state machine from ids to text, which holds back an incomplete
character until the bytes that finish it arrive.
"""

import codecs
import functools
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.tokenizer_files import load_tokenizer, tokenizer_json
from postlake.llm.words import frugal, read_table

PIECE_CHARS = 1 << 16
_CODES = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
#: Runs that a worker remembers, before it starts anew.
KNOWN_RUNS = 700_000
#: Ids after which a worker hands its lists to Spark.
OUTPUT_IDS = 1 << 20
#: Control characters that `str.split` takes for blanks and tokenizers don't.
_OTHER_BLANKS = re.compile("[\x1c-\x1f]")
#: A word of Latin letters that have no other composed form, then signs without apostrophes.
_PLAIN_RUN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?)]*)")
_CUT = re.compile(r"[ \n](?=[^\s])")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at blanks into pieces of about `size` characters; only a longer run is longer.

    The blank stays with the word after it, as byte-level vocabularies have it.
    """
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class LongRunEncoder:
    """Bounded-lookahead encoder of one unbroken run of symbols.

    The tokens of a text are those whose neighbours each stay apart when merged on their
    own, so the last token of every prefix follows from the prefixes before it.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.ranks = {tuple(pair.split(" ") if isinstance(pair, str) else pair): rank for rank, pair in enumerate(merges)}
        self.lookahead = max((len(token.removesuffix(word_end)) for token in vocabulary), default=1)
        self.whole = functools.cache(lambda token: self.merge(self._symbols(token)) == [token])
        self.apart = functools.lru_cache(1 << 16)(self._apart)

    def merge(self, symbols: list[str]) -> list[str]:
        """Join neighbouring symbols, the earliest merge of the list first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 40), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == 1 << 40:
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.word_end) if self.word_end else token
        return [*body[:-1], body[-1] + token[len(body) :]]

    def _apart(self, left: str, right: str) -> bool:
        return self.merge(self._symbols(left) + self._symbols(right)) == [left, right]

    def encode(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of a run, each given out once no continuation can change it."""
        recent: list[str] = []  # symbols after the last final token
        last: list[str] = [""]  # last token of every prefix of them; "" before the first
        before = ""  # the last final token
        ahead = iter(symbols)
        symbol = next(ahead, None)
        while symbol is not None:
            following = next(ahead, None)
            recent.append(symbol)
            last.append(self._last_token(recent, last, before, self.word_end if following is None else ""))
            symbol = following
            if len(recent) >= 4 * self.lookahead and symbol is not None:
                settled = self._settled(last)
                for token in settled:
                    yield token
                    before = token
                done = sum(map(len, settled))
                recent, last = recent[done:], ["", *last[done + 1 :]]
        yield from self._path(last, len(last) - 1)

    def _last_token(self, recent: list[str], last: list[str], before: str, end: str) -> str | None:
        n = len(recent)
        for size in range(min(n, self.lookahead), 0, -1):
            token = "".join(recent[n - size :]) + end
            left = last[n - size] if n > size else before
            if token in self.vocabulary and left is not None and self.whole(token) and (not left or self.apart(left, token)):
                return token
        return None

    def _width(self, token: str) -> int:
        return len(token.removesuffix(self.word_end)) if self.word_end else len(token)

    def _path(self, last: list[str], at: int) -> list[str]:
        tokens = []
        while at > 0:
            tokens.append(last[at])
            at -= self._width(last[at])
        return tokens[::-1]

    def _settled(self, last: list[str]) -> list[str]:
        """The tokens that the paths of all prefixes still open have in common."""
        paths = [self._path(last, at) for at in range(len(last) - self.lookahead, len(last)) if last[at] is not None]
        common = []
        for tokens in zip(*paths, strict=False):
            if len(set(tokens)) > 1:
                break
            common.append(tokens[0])
        return common


class Encoder:
    """Streams the ids of a text as the tokenizer file defines them."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        model = tokenizer_json(path)["model"]
        self.long_runs = functools.cache(
            lambda: LongRunEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        )

        split = self.tokenizer.encode("a b", add_special_tokens=False).ids
        self.drops_blanks = split == [i for part in ("a", " ", "b") for i in self.tokenizer.encode(part, add_special_tokens=False).ids]
        self.special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.as_characters = dict(enumerate(byte_characters()))
        self.known: dict[str, str] = {}

    def encode(self, text: str) -> Iterator[list[int]]:
        """The ids of a text, piece by piece."""
        for piece in pieces(text):
            if len(piece) > 2 * PIECE_CHARS:
                yield from self._encode_unbroken(piece)
            else:
                yield self.tokenizer.encode(piece, add_special_tokens=False).ids

    def encode_runs(self, text: str) -> Iterator[list[str]]:
        """The same ids as decimal numbers with blanks between, one string for each run of text."""
        for piece in pieces(text):
            if not self.drops_blanks or len(piece) > 2 * PIECE_CHARS or _OTHER_BLANKS.search(piece):
                yield [" ".join(map(str, ids)) for ids in self.encode(piece) if ids]
                continue
            runs = piece.split()
            found = list(map(self.known.get, runs))
            if None in found:
                self._learn({run for run, ids in zip(runs, found, strict=True) if ids is None})
                found = [self.known[run] if ids is None else ids for run, ids in zip(runs, found, strict=True)]
            yield found

    def _learn(self, runs: set[str]) -> None:
        if len(self.known) > KNOWN_RUNS:
            self.known.clear()
        for run in runs:
            plain = _PLAIN_RUN.fullmatch(run)
            if plain and run not in self.special:
                parts = [self._merged(part) for part in (plain[1].lower(), plain[2]) if part]
                self.known[run] = " ".join(parts)
            else:
                self.known[run] = " ".join(map(str, self.tokenizer.encode(run, add_special_tokens=False).ids))

    def _merged(self, word: str) -> str:
        """Ids of a lower-cased word or a run of signs, which the tokenizer never splits before merging."""
        ids = self.known.get(word)
        if ids is None:
            as_bytes = word if word.isascii() else word.encode().decode("latin-1").translate(self.as_characters)
            ids = self.known[word] = " ".join([str(token.id) for token in self.tokenizer.model.tokenize(as_bytes)])
        return ids

    def _encode_unbroken(self, piece: str) -> Iterator[list[int]]:
        """A piece with a run too long to merge at once: its words one by one, the long ones streamed."""
        for part, is_special in split_special(self.tokenizer, piece):
            if is_special:
                yield [self.tokenizer.token_to_id(part)]
                continue
            normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                if len(word) > PIECE_CHARS:
                    tokens = self.long_runs().encode(word)
                    yield [self.long_runs().vocabulary[t] for t in tokens]
                else:
                    yield [token.id for token in self.tokenizer.model.tokenize(word)]


def split_special(tokenizer, text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text around the tokenizer's special strings."""
    special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    if not special:
        yield text, False
        return
    for i, part in enumerate(re.split(f"({'|'.join(special)})", text)):
        if part:
            yield part, i % 2 == 1


class Decoder:
    """Turns ids back into text, step by step.

    With a byte-level decoder in the tokenizer file, ids stand for bytes, and a character
    appears once its last byte has arrived.  A file without decoder defines the text as
    the tokens themselves, a blank between them.
    """

    def __init__(self, path: str):
        spec = tokenizer_json(path)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.joined = spec["decoder"] is None
        self.known: dict[str, str] = {}
        if self.joined:
            self.table = [tokens.get(i, "") for i in range(max(tokens) + 1)]
        else:
            as_byte = {c: b for b, c in enumerate(byte_characters())}
            special = {t["id"] for t in spec["added_tokens"]}
            self.table = [
                t.encode() if i in special else bytes(as_byte[c] for c in t)
                for i, t in ((i, tokens.get(i, "")) for i in range(max(tokens) + 1))
            ]

    def decode(self, parts: Iterable[list[int]]) -> Iterator[str]:
        if self.joined:
            separator = ""
            for ids in parts:
                if ids:
                    yield separator + " ".join(map(self.table.__getitem__, ids))
                    separator = " "
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield state.decode(b"".join(map(self.table.__getitem__, ids)))
        yield state.decode(b"", final=True)

    def decode_runs(self, runs: list[str]) -> list[str]:
        """The text of ids as `Encoder.encode_runs` gives them, for tokenizers without decoder."""
        found = list(map(self.known.get, runs))
        if None in found:
            if len(self.known) > KNOWN_RUNS:
                self.known.clear()
            for i, run in enumerate(runs):
                if found[i] is None:
                    found[i] = self.known[run] = " ".join(map(self.table.__getitem__, map(int, run.split())))
        return found


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for code points from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def encoded(text: Column, tokenizer_path: str) -> Column:
    """Token count, digest of the ids and digest of the text decoded from them."""

    @F.arrow_udf(_CODES)
    @frugal
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(tokenizer_path), Decoder(tokenizer_path)
        for texts in batches:
            rows = [_digests(encoder, decoder, text.as_py() or "") for text in texts]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return encode(text)


def _digests(encoder: Encoder, decoder: Decoder, text: str) -> tuple[int, str, str]:
    """Number of tokens, digest of the ids, digest of the decoded text, in constant memory."""
    n_tokens, ids_digest, text_digest, separator = 0, hashlib.sha256(), hashlib.sha256(), ""

    def read() -> Iterator[list[str]]:
        nonlocal n_tokens, separator
        for runs in encoder.encode_runs(text):
            ids = " ".join(runs)
            if ids:
                ids_digest.update((separator + ids).encode())
                n_tokens, separator = n_tokens + ids.count(" ") + 1, " "
                yield runs

    if decoder.joined:
        between = ""
        for runs in read():
            text_digest.update((between + " ".join(decoder.decode_runs(runs))).encode())
            between = " "
    else:
        for part in decoder.decode([int(i) for run in runs for i in run.split()] for runs in read()):
            text_digest.update(part.encode())
    return n_tokens, ids_digest.hexdigest(), text_digest.hexdigest()


def token_ids(text: Column, tokenizer_path: str) -> Column:
    """`token_ids` of each text, and `restored`: whether they decode to the text again.

    A null or empty text has an empty list.  Lists leave the worker in parts of about
    `OUTPUT_IDS`, however many texts Spark hands over at once.
    """

    @F.arrow_udf("struct<token_ids:array<int>,restored:boolean>")
    @frugal
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(tokenizer_path), Decoder(tokenizer_path)
        for texts in batches:
            parts, ends, restored = [np.zeros(0, np.int32)], [0], []
            for value in texts:
                text = value.as_py() or ""
                own = [np.array(ids, np.int32) for ids in encoder.encode(text)]
                restored.append(_starts_in_turn(text, decoder.decode(ids.tolist() for ids in own)))
                parts += own
                ends.append(ends[-1] + sum(map(len, own)))
                if ends[-1] >= OUTPUT_IDS:
                    yield _id_lists(parts, ends, restored)
                    parts, ends, restored = [np.zeros(0, np.int32)], [0], []
            yield _id_lists(parts, ends, restored)

    return encode(text)


def _starts_in_turn(text: str, parts: Iterable[str]) -> bool:
    """Whether the parts, end to end, are the text."""
    at = 0
    for part in parts:
        if not text.startswith(part, at):
            return False
        at += len(part)
    return at == len(text)


def _id_lists(parts: list[np.ndarray], ends: list[int], restored: list[bool]) -> pa.Array:
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))
    return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["token_ids", "restored"])


def document_encoding(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every text of `documents` encoded and decoded: token count and digests of both."""
    from postlake.llm.tokenizer_files import tokenizer_file

    documents = read_table(spark, data_dir, "documents")
    codes = encoded(F.col("text"), tokenizer_path or tokenizer_file("word_bpe_49k.json"))
    return documents.select("doc_id", codes.alias("codes")).select("doc_id", "codes.*")
