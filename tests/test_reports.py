"""Reports checked against plain-Python recomputations on the small odd tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from postlake.operators import posts as post_ops
from postlake.plans import feed_audit, post_reports, retweets
from postlake.sources.tables import read_messages


def _as_dict(df, key, value):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r[value] for r in df.collect()}


def test_current_posts_match(spark, odd_dir, current_rows):
    got = {r["id"]: r.asDict() for r in post_reports.current(spark, odd_dir).collect()}
    assert got.keys() == {r["id"] for r in current_rows}
    for r in current_rows:
        assert got[r["id"]]["username"] == r["username"]
        assert got[r["id"]]["text"] == r["text"]


def test_posts_per_user(spark, odd_dir, current_rows):
    expected = Counter(r["username"] for r in current_rows)
    assert _as_dict(post_reports.posts_per_user(spark, odd_dir), ["username"], "n_posts") == dict(expected)


def test_hashtag_counts(spark, odd_dir, current_rows):
    posts, uses, auth = Counter(), Counter(), defaultdict(set)
    for r in current_rows:
        for t in set(r["hashtags"]):
            posts[t] += 1
            if r["author_id"] is not None:
                auth[t].add(r["author_id"])
        uses.update(r["hashtags"])
    got = {r["tag"]: (r["n_posts"], r["n_uses"], r["n_authors"]) for r in post_reports.hashtag_counts(spark, odd_dir).collect()}
    assert got == {t: (posts[t], uses[t], len(auth[t])) for t in posts}


def test_offset_gaps(spark, odd_dir):
    offsets = defaultdict(set)
    for r in read_messages(spark, odd_dir).select("partition", "offset").collect():
        offsets[r["partition"]].add(r["offset"])
    expected = set()
    for p, present in offsets.items():
        ordered = sorted(present)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                expected.add((p, a + 1, b - 1, b - a - 1))
    assert {tuple(r) for r in feed_audit.offset_gaps(spark, odd_dir).collect()} == expected


def test_every_record_is_post_or_reject(spark, odd_dir):
    messages = read_messages(spark, odd_dir)
    non_empty = messages.where("length(value) > 0").select("partition", "offset").distinct().count()
    posts = post_ops.build_posts(messages).count()
    rejects = post_ops.reject_invalid(messages).count()
    assert posts + rejects == non_empty


def _numpy_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = (1 - d) / n + d * (m @ r + r[dangling].sum() / n)
    return dict(zip(nodes, r))


def test_components_match_union_find(spark, odd_dir):
    edges = retweets.edges_from_posts(post_reports.current(spark, odd_dir)).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(e["username"]), find(e["target"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["username"]: (r["component"], r["component_size"]) for r in retweets.retweet_components(spark, odd_dir).collect()}
    assert got == expected
