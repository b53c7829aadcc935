"""Operators on single texts against plain Python and the tokenizer library. All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from postlake.llm import bpe, decontamination, personal_data, quality, token_counts
from postlake.llm.tokenizer_files import load_tokenizer, tokenizer_file

ODD = [
    None,
    "",
    " \n\t ",
    "one",
    "It's  3.5 km;\tdon't STOP\n\nnow... naïve Ångström été 'twas",
    "漢字かな交じり文 العربية 👩‍👩‍👧 ​zero width\x1cfile\x85next line",
    "<|endoftext|> and <|startoftext|>x<|endoftext|>",
    "a\x00b ﻿� ½ ² Ⅷ ǅ ß ﬁ İstanbul",
    "no-blanks-at-all_" * 300,
    "\n" * 500 + "end" + " " * 500,
]


def _texts():
    made = random.Random(4)
    signs = ["a", "B", "é", "é", "'s", "'", " ", " ", "  ", "\n", "\t", "12", "½", "漢", "-", "...", " ", "ß", "<|endoftext|>", "\x1d", "👍", "the", "ing"]
    return ODD + ["".join(made.choices(signs, k=made.randint(1, 60))) for _ in range(400)] + ["word " * 40_000, "xy" * 70_000 + " tail"]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_equals_the_tokenizer_library(spark, data_dir, documents):
    texts = _texts()
    library = load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    for row in bpe.document_encoding(spark, data_dir(documents=documents(texts))).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids), row["doc_id"]
        assert row["ids_sha256"] == _sha(" ".join(map(str, ids)))
        assert row["decoded_sha256"] == _sha(library.decode(ids, skip_special_tokens=False))


def test_byte_level_ids_decode_to_the_same_text(spark, documents):
    path, texts = tokenizer_file("byte_bpe_50k.json"), _texts()
    library = load_tokenizer(path)
    rows = spark.createDataFrame(*documents(texts)).select("doc_id", bpe.token_ids(F.col("text"), path).alias("found"))
    for row in rows.select("doc_id", "found.*").collect():
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode(text, add_special_tokens=False).ids, row["doc_id"]
        assert row["restored"], row["doc_id"]


def test_long_run_encoder_emits_the_merge_result_with_bounded_memory():
    vocabulary = {t: i for i, t in enumerate(["a", "b", "c", "ab", "abc", "ca", "bc", "abab", "cab"])}
    merges = [("a", "b"), ("ab", "c"), ("c", "a"), ("b", "c"), ("ab", "ab"), ("c", "ab")]
    encoder, made = bpe.LongRunEncoder(vocabulary, merges, ""), random.Random(2)
    for _ in range(200):
        run = made.choices("abc", k=made.randint(1, 80))
        assert list(encoder.encode(run)) == encoder.merge(run)


def test_token_counts_equal_the_tokenizer_library(spark, data_dir, documents):
    texts = _texts()
    library = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    for row in token_counts.document_token_counts(spark, data_dir(documents=documents(texts))).collect():
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids), row["doc_id"]
        assert row["n_bytes"] == len(text.encode()) and row["over_limit"] == (row["n_tokens"] > 512)


def _quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_host_verdicts(spark, data_dir, documents):
    made = random.Random(9)
    texts = [*ODD, *("".join(made.choices(["a ", "b ", "c#\n", "é ", "\n", "long "], k=made.randint(1, 150))) for _ in range(150))]
    long = " ".join(f"w{i}" for i in range(80))
    good, schema = documents(texts + [long] * 400)
    spam = [(1000 + i, "buy now", "en", "spam", 7) for i in range(60)] + [(2000, long, "en", "spam", 0), (2001, long, "en", None, 0)]
    rows = {r["doc_id"]: r for r in quality.document_quality(spark, data_dir(documents=(good + spam, schema))).collect()}
    assert len(rows) == len(good) + len(spam)
    for doc_id, text, *_ in good + spam:
        row, counts = rows[doc_id], _quality(text or "")
        assert tuple(row[1:6]) == counts
        assert row["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert rows[len(texts)]["kept"] and rows[2001]["kept"] and not rows[2000]["kept"]


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _personal(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(BASE.items()) for m in re.finditer(p, text) if _is_valid(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_known_forms_of_personal_data_equal_their_patterns(spark, data_dir, documents):
    made = random.Random(5)
    signs = ["1", "2", "4111 1111 1111 1111", "255", "256", ".", ".", "-", " ", "+", "@", "a", "b.c", "👍", "(", ")", "é", "007", "+49 (30) 123-4567", "10.0.0.1", "x@y.example"]
    texts = [*ODD, *("".join(made.choices(signs, k=made.randint(1, 25))) for _ in range(1500)), "1" * 30_000, "a." * 20_000 + "@"]
    for row in personal_data.document_personal_data(spark, data_dir(documents=documents(texts))).collect():
        expected = _personal(texts[row["doc_id"]] or "")
        assert row["base_sha256"] == _sha(",".join(expected)), texts[row["doc_id"]]
        assert [row[f"n_{kind}"] for kind in BASE] == [sum(e.startswith(kind) for e in expected) for kind in BASE]
        assert set(expected) - {""} <= set(row["spans"].split(","))


def test_identifiers_are_learned_from_the_words_around_known_ones(spark, documents):
    made = random.Random(1)
    known = [f"please write to {made.choice('abcdef')}{i}@mail.example for more details" for i in range(60)]
    texts = [*known, "please write to K-48213-X for more details", "the year 1984 was long ago"]
    frame = spark.createDataFrame(*documents(texts))
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(frame).collect()}
    assert clean[60] == "please write to [IDENTIFIER] for more details" and clean[61] == texts[61]
    assert all(clean[i] == "please write to [EMAIL] for more details" for i in range(60))


def test_new_identifiers_dont_speak_against_their_context(spark, documents):
    # Made-up numbers: as many new ones as known ones, and a context that ordinary words share.
    texts = [f"your contact +49 30 123456{i} was saved today" for i in range(4)] + [f"your contact KD-4821{i} was saved today" for i in range(4)]
    texts += [f"all of the +49 30 765432{i} and so on" for i in range(4)] + [f"all of the {w} and so on" for w in ("birds", "trees", "stones", "77120")]
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(spark.createDataFrame(*documents(texts))).collect()}
    assert [clean[i] for i in range(8)] == ["your contact [PHONE] was saved today"] * 4 + ["your contact [IDENTIFIER] was saved today"] * 4
    assert [clean[i] for i in range(12, 16)] == texts[12:]


def test_keys_that_look_random_are_found_where_they_stand_for_keys(spark, documents):
    made = random.Random(2)
    key = lambda: "".join(made.choices("0123456789abcdef", k=40))  # made up, opens nothing
    texts = [f'so w{i} token = "{key()}" and more' for i in range(6)] + [f"see the file {key()} here" for _ in range(2)] + [f"see the file {w} here" for w in "abcdef"]
    texts += ['then token = "k-2291-44" follows', "tokens = 12 or so"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(spark.createDataFrame(*documents(texts))).collect()}
    assert [clean[i] for i in range(6)] == [f'so w{i} token = "[IDENTIFIER]" and more' for i in range(6)]
    assert clean[14] == 'then token = "[IDENTIFIER]" follows'
    assert [clean[i] for i in (*range(6, 14), 15)] == [*texts[6:14], texts[15]]


def test_trust_spreads_until_nothing_new_is_found(spark, documents):
    # Made-up chain: each context shares its numbers with the next one only.
    number = lambda step, i: f"Q{step}{i}77-{step}1"
    texts = [f"context zero +49 30 55512{i}0 end" for i in range(8)] + [f"context zero {number(0, i)} end" for i in range(8)]
    for step in range(6):
        texts += [f"context step{chr(97 + step)} {number(s, i)} end" for s in (step, step + 1) for i in range(8)]
    clean = [r["text"] for r in personal_data.without_personal_data(spark.createDataFrame(*documents(texts))).collect()]
    assert not any("77-" in text for text in clean)


WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _contamination(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        size = min(10, len(own))
        for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) == window:
                    hit |= set(range(i, i + size))
                    found.add(item_id)
    return len(words), len(hit), len(found), _sha(",".join(sorted(found))), bool(hit)


def test_benchmark_hits_equal_a_search_window_by_window(spark, data_dir, documents):
    made = random.Random(3)
    draw = lambda n: " ".join(made.choices(["a", "b", "É", "Cd", "7"], k=n))
    items = [(f"q{i}", draw(made.choice([4, 9, 10, 11, 25]))) for i in range(40)] + [("none", " -- "), ("null", None), ("same", "a b"), ("again", "A, b!")]
    texts = [*ODD, *(draw(made.randint(1, 60)) for _ in range(150)), *(f"{draw(9)}... {items[i][1]}; {draw(9)}" for i in range(40)), "a " * 3000]
    folder = data_dir(documents=documents(texts), benchmark=(items, "item_id string, text string"))
    for row in decontamination.document_contamination(spark, folder).collect():
        assert tuple(row[1:6]) == _contamination(texts[row["doc_id"]], items), texts[row["doc_id"]]


def test_passages_are_cut_and_the_rest_stays(spark, documents):
    passage = "which of these ten words is the one that ends this"
    texts = [f"Before, {passage.upper()}! After.", "nothing shared", None]
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    found = decontamination.benchmark_hits(spark.createDataFrame(*documents(texts)), benchmark)
    cut = found.select(decontamination.without_spans(found.text, found.hits.spans)).collect()
    assert [r[0] for r in cut] == ["Before, ! After.", "nothing shared", None]
