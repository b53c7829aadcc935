"""The quality classifier: its numbers in plain Python, its rules as columns, and unseen documents. All texts are made up."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from postlake.llm import quality_rules
from postlake.llm.quality_rules import Rule, RuleModel

LABELS = "doc_id bigint, quality int, toxic int"


def _expected(text):
    """`STATISTICS` of a text."""
    text = text or ""
    words, lines = re.findall(r"[^ \t\n\v\f\r]+", text), [line for line in text.split("\n") if line]
    size = lambda part: len("".join(part).encode())
    share = lambda part, whole: part / max(whole, 1)
    first = lambda items: sum(len(set(items[i : i + 100])) for i in range(0, len(items), 100))
    phrases = list(zip(words, words[1:], words[2:], strict=False))
    count = lambda pattern: share(len(re.findall(pattern, text)), size(words))
    return [
        math.log1p(len(words)),
        share(size(words), len(words)),
        count(r"[A-Z]"),
        count(r"[0-9]"),
        count(r"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
        count(r"[.,;:!?'\"()-]"),
        share(first(words), len(words)),
        share(len(phrases) - first(phrases), len(phrases)),
        share(len(words), len(lines)),
        share(len(lines) - first(lines), len(lines)),
        share(sum(len(w.encode()) > 20 for w in words), len(words)),
    ]


def test_statistics_of_texts(spark):
    rng = random.Random(3)
    pieces = ["the", "The", "ÉTÉ", "x#1", "(so),", "\n", "\n\n", "\t", "😀", "extraordinarily-long-word", "9"]
    texts = [None, "", " \n", "one", *[" ".join(rng.choices(pieces, k=k)) for k in (3, 50, 400, 60_000)]]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", quality_rules.statistics(F.col("text")).alias("m")).collect()
    assert len(found) == len(texts) and len(texts[-1]) > 1 << 18
    for row in found:
        assert list(row["m"]) == pytest.approx(_expected(row["text"]))


def test_rules_become_columns(spark):
    rule = Rule().narrowed("digits", 0.5, False).narrowed("digits", 0.2, False).narrowed("symbols", 0.1, True)
    assert str(rule) == "symbols > 0.1 and digits <= 0.2"
    model = RuleModel(-1.0, {rule: 3.0})
    rows = spark.createDataFrame([(0.2, 0.2), (0.3, 0.2), (0.2, 0.1)], "digits double, symbols double")
    scores = [r[0] for r in rows.select(model.score(F.struct("digits", "symbols"))).collect()]
    assert scores == pytest.approx([1 / (1 + math.exp(-x)) for x in (2, -1, -1)])


def _texts(n, seed=5):
    rng = random.Random(seed)
    words = ["stone", "river", "walks", "under", "green", "lights", "and", "slowly", "turns", "away"]
    plain = lambda k: " ".join(rng.choices(words, k=k)) + "."
    return [(plain(rng.randint(20, 400)), 1) if i % 4 else (plain(80).replace(" ", rng.choice(["### ", "$$$ "])), 0) for i in range(n)]


def test_unseen_documents_are_judged_right_and_alike_each_time(spark, data_dir, documents):
    made = _texts(400)
    folder = data_dir(documents=documents([t for t, _ in made]), labels=([(i, good, 0) for i, (_, good) in enumerate(made)], LABELS))
    first, again = ({r["doc_id"]: r for r in quality_rules.document_quality_scores(spark, folder).collect()} for _ in range(2))
    assert first == again and len(first) == len(made)
    unseen = [i for i, r in first.items() if r["held_out"]]
    assert len(unseen) > 60 and sum(first[i]["predicted"] == made[i][1] for i in unseen) >= 0.97 * len(unseen)


def test_labels_of_one_kind_give_one_score(spark, data_dir, documents):
    folder = data_dir(documents=documents(["a b", None, ""]), labels=([(0, 1, 0), (1, 1, 0)], LABELS))
    scores = {r["score"] for r in quality_rules.document_quality_scores(spark, folder).collect()}
    assert len(scores) == 1 and 0.5 < scores.pop() < 1
