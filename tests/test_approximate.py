"""Approximate and learned jobs checked against their stated error bounds."""

import bisect
import random
import time
from collections import defaultdict
from pathlib import Path

import pytest

from postlake.plans import  post_reports


def test_approximate_hashtag_uses(spark, test_data_dir):
    data_dir = f"{test_data_dir}/sf0.01"
    exact = {r["tag"]: r["n_uses"] for r in post_reports.hashtag_counts(spark, data_dir).collect()}
    top = post_reports.top_hashtags_approx(spark, data_dir).collect()
    bound = 0.001 * sum(exact.values())
    assert len(top) == 20 and all(abs(r["n_uses_approx"] - exact[r["tag"]]) <= bound for r in top)
    assert min(exact[r["tag"]] for r in top) >= sorted(exact.values())[-20] - bound
    assert top == sorted(top, key=lambda r: (-r["n_uses_approx"], r["tag"]))


def test_quantiles_and_distinct_counts_within_bounds(spark, test_data_dir, current_rows):
    import os

    data_dir = os.path.join(test_data_dir, "sf0.01")
    rows = post_reports.current(spark, data_dir).select("lang", "text", "author_id", "timestamp_ms").collect()
    lengths = defaultdict(list)
    for r in rows:
        if r["text"] is not None:
            lengths[r["lang"]].append(len(r["text"]))
    for q in post_reports.text_length_quantiles(spark, data_dir).collect():
        values = sorted(lengths[q["lang"]])
        assert q["n_posts"] == len(values)
        for name, level in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            v = q[name]
            assert v in values

            def gap(u):
                return abs(bisect.bisect_right(values, u) / len(values) - level)

            best = min(gap(u) for u in set(values))
            assert gap(v) == best
            if best <= 0.01:
                assert gap(v) <= 0.01
    authors_by_day = defaultdict(set)
    for r in rows:
        if r["author_id"] is not None:
            authors_by_day[r["timestamp_ms"] // 86_400_000].add(r["author_id"])
    everyone = set().union(*authors_by_day.values())
    for r in post_reports.distinct_authors_approx(spark, data_dir).collect():
        exact = len(everyone) if r["day"] is None else len(
            authors_by_day[(r["day"].toordinal() - 719163)]
        )
        assert abs(r["n_authors_approx"] - exact) <= 0.05 * exact
