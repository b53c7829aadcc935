"""Reports over whole messages, against plain-Python recomputations and hand-written messages.

All posts and names are made up for these tests.
"""

import json
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from postlake import schemas
from postlake.plans import  keyword_index, retweets


@pytest.fixture
def feed(spark, tmp_path):
    """Write envelopes as a feed, in order of arrival, and return its folder."""

    def write(*envelopes):
        start = datetime(2026, 3, 1)
        rows = [
            (None, json.dumps(e) if isinstance(e, dict) else e, "posts", 0, i, start + timedelta(seconds=i))
            for i, e in enumerate(envelopes)
        ]
        spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/post_messages.parquet")
        return str(tmp_path)

    return write


def _post(post_id, author="1", text="hello", minute=0, name=None, rules=None, **data):
    users = [{"id": author, "username": name}] if name is not None else []
    body = {"id": post_id, "text": text, "created_at": f"2026-03-01T00:{minute:02}:00.000Z", **data}
    if author is not None:
        body["author_id"] = author
    return {"data": body, "includes": {"users": users}} | ({} if rules is None else {"matching_rules": rules})


def test_keyword_index(spark, feed):
    folder = feed(_post("a", text="old words"), _post("a", text="Été #été_ÉTÉ x2 漢字👍ok"), _post("b", text="OK"), _post("c", text="!"))
    index = keyword_index.keyword_index(spark, folder)
    expected = {("été", "a", 3), ("x2", "a", 1), ("漢字", "a", 1), ("ok", "a", 1), ("ok", "b", 1)}
    assert {tuple(r) for r in index.collect()} == expected
    assert {tuple(r) for r in keyword_index.posts_with(index, "Ok").collect()} == {("a", 1), ("b", 1)}


def test_keyword_index_of_the_odd_feed(spark, odd_dir, current_rows):
    expected = Counter()
    for r in current_rows:
        for word in re.findall(r"[a-z0-9]+", r["text"] or "") if (r["text"] or "").isascii() and (r["text"] or "").islower() else []:
            expected[word, r["id"]] += 1
    found = {(r["word"], r["id"]): r["n_uses"] for r in keyword_index.keyword_index(spark, odd_dir).collect()}
    assert expected and all(found[key] == n for key, n in expected.items())


def test_most_influential_accounts(spark, odd_dir):
    ranks = [(r["username"], r["rank"]) for r in retweets.retweet_pagerank(spark, odd_dir).collect()]
    ranks.sort(key=lambda r: (-float(f"{r[1]:.5e}"), r[0].encode()))
    found = retweets.retweet_pagerank_topk(spark, odd_dir, 5).collect()
    assert [(r["pos"], r["username"]) for r in found] == [(i + 1, name) for i, (name, _) in enumerate(ranks[:5])]
