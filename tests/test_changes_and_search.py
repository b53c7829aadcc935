"""The change log, the search and the recovery of rejects; all posts are made up for these tests."""

import json
import math
from datetime import datetime, timedelta

import pytest

from postlake import schemas
from postlake.operators import versions
from postlake.plans import changes, recovery, search


@pytest.fixture
def feed(spark, tmp_path):
    """Write values as a feed, one every 25 minutes, the last one read twice; return its folder."""

    def write(*values):
        start = datetime(2026, 3, 1)
        texts = [v if isinstance(v, str) else json.dumps(v) for v in values]
        rows = [(None, v, "posts", 0, i, start + timedelta(minutes=25 * i)) for i, v in enumerate(texts)]
        spark.createDataFrame(rows + rows[-1:], schemas.MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/post_messages.parquet")
        return str(tmp_path)

    return write


def _post(post_id, text="hello", **more):
    return {"data": {"id": post_id, "author_id": "1", "text": text, "created_at": "2026-03-01T00:00:00.000Z", **more}}


def test_changes_name_what_differs_from_the_write_before(spark, feed):
    folder = feed(
        _post("a"), _post("a"), _post("b", lang="en"), _post("a", text="#x"), "broken",
        _post("b"), _post("a", text="#x"), _post("a"), _post("b"),
    )
    log = changes.post_changes(spark, folder)
    rows = {r["offset"]: (r["id"], r["change"], r["changed_fields"]) for r in log.collect()}
    assert log.count() == len(rows) and rows == {
        0: ("a", "new", []), 2: ("b", "new", []), 3: ("a", "changed", ["text", "hashtags"]),
        5: ("b", "changed", ["lang"]), 7: ("a", "changed", ["text", "hashtags"]),
    }
    last = log.where("offset = 3").first()
    assert {r["offset"] for r in changes.changes_after(log, last["written_at"], 0, 3).collect()} == {5, 7}


def test_last_changes_of_the_odd_feed_are_the_current_posts(spark, odd_dir, current_rows):
    latest = {}
    for r in changes.post_changes(spark, odd_dir).collect():
        latest[r["id"]] = max(latest.get(r["id"], ()), (r["written_at"], r["partition"], r["offset"], r), key=lambda x: x[:3])
    assert {k: [v[3][c] for c in schemas.POST_COLUMNS] for k, v in latest.items()} == {
        r["id"]: [r[c] for c in schemas.POST_COLUMNS] for r in current_rows
    }


def test_search_ranks_by_rare_words_and_length(spark):
    texts = {"a": "Red fox, red!", "b": "a fox in a very long post about other things", "c": "nothing", "d": "", "e": None}
    found = search.search(spark.createDataFrame(list(texts.items()), "id string, text string"), "FOX red fox").collect()
    mean = (3 + 10 + 1 + 0) / 4

    def part(d, f, length):
        return math.log(1 + (4 - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)

    expected = [("a", part(2, 1, 3) + part(1, 2, 3)), ("b", part(2, 1, 10))]
    assert [r["id"] for r in found] == ["a", "b"]
    assert [r["score"] for r in found] == pytest.approx([score for _, score in expected])


@pytest.mark.parametrize("query", ["", " #", "absent"])
def test_search_without_matches(spark, query):
    posts = spark.createDataFrame([("a", "some words")], "id string, text string")
    assert search.search(posts, query).isEmpty() and search.search(posts.limit(0), query).isEmpty()


def test_mendable_rejects_become_posts(spark, feed, tmp_path):
    bad_places = _post("p") | {"includes": {"places": "nowhere", "users": [{"id": "1", "username": "ann"}]}}
    folder = feed(
        "﻿" + json.dumps(_post("bom")),
        "﻿﻿" + json.dumps(_post("two marks")),
        [_post("x", text="one"), _post("x", text="two"), {"data": {}}, json.dumps(_post("text")), None, _post("y")],
        bad_places,
        json.dumps(_post("cut"))[:-4],
        json.dumps([_post("z")]) + " more",
        [],
        " ",
        _post("y", text="newer"),
    )
    rejects = str(tmp_path / "rejects")
    rows = recovery.recover_rejects(spark, folder, rejects_path=rejects).collect()
    found = {(r["offset"], r["pos"]): (r["id"], r["text"], r["username"], r["is_current"]) for r in rows}
    assert len(rows) == len(found) and found == {
        (0, 1): ("bom", "hello", None, True), (2, 1): ("x", "one", None, False), (2, 2): ("x", "two", None, True),
        (2, 6): ("y", "hello", None, False), (3, 1): ("p", "hello", "ann", True),
    }
    left = sorted((r["offset"], r["reason"]) for r in spark.read.parquet(rejects).collect())
    assert left == [(1, "malformed"), (2, "malformed"), (2, "malformed"), (2, "missing_id"), (4, "malformed"), (5, "malformed"), (6, "malformed"), (7, "blank")]


def test_recovered_posts_enter_a_given_table_once(spark, feed, tmp_path):
    folder, table = feed([_post("x")], _post("y")), str(tmp_path / "posts")
    for _ in range(2):
        assert [r["is_current"] for r in recovery.recover_rejects(spark, folder, table_path=table).collect()] == [True]
        assert [r["id"] for r in versions.scan_posts(spark, table).collect()] == ["x"]
