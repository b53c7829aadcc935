"""More jobs checked against plain-Python recomputations on the small odd tables."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from postlake.operators import posts as post_ops
from postlake.plans import feed_audit, landing_jobs, post_reports
from postlake.sources.landing import clean_lines
from postlake.sources.tables import read_feed_lines, read_messages


def _day(ms):
    return date(1970, 1, 1) + timedelta(days=ms // 86_400_000)


def test_duplicate_deliveries(spark, odd_dir):
    rows = post_ops.valid_deliveries(read_messages(spark, odd_dir)).collect()
    copies = Counter((r["id"], r["partition"], r["offset"]) for r in rows)
    per_id = defaultdict(list)
    for r in rows:
        per_id[r["id"]].append(r)
    expected = {}
    for pid, rs in per_id.items():
        keys = {(r["partition"], r["offset"]) for r in rs}
        if len(keys) > 1:
            reread = sum(n - 1 for (i, _, _), n in copies.items() if i == pid)
            times = [r["timestamp"] for r in rs]
            expected[pid] = (len(keys), len({r["value"] for r in rs}), reread, min(times), max(times))
    got = {r["id"]: tuple(r)[1:] for r in feed_audit.duplicate_deliveries(spark, odd_dir).collect()}
    assert got == expected


def test_hashtag_pairs_and_daily_trend(spark, odd_dir, current_rows):
    pairs = Counter()
    daily = Counter()
    for r in current_rows:
        tags = sorted(set(r["hashtags"]))
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                pairs[(a, b)] += 1
        for t in tags:
            daily[(t, _day(r["timestamp_ms"]))] += 1
    got_pairs = {(r["tag_a"], r["tag_b"]): r["n_posts"] for r in post_reports.hashtag_pairs(spark, odd_dir).collect()}
    assert got_pairs == dict(pairs)
    expected = {
        (t, d): (n, daily.get((t, d - timedelta(days=1)), 0), n - daily.get((t, d - timedelta(days=1)), 0))
        for (t, d), n in daily.items()
    }
    got = {(r["tag"], r["day"]): tuple(r)[2:] for r in post_reports.hashtag_daily_trend(spark, odd_dir).collect()}
    assert got == expected


def test_landing_ingest_and_audit(spark, odd_dir):
    lines = clean_lines(read_feed_lines(spark, odd_dir)).collect()
    for r in lines:
        assert not r["value"].endswith("\r")
    status = {
        (r["file_name"], r["line_no"]): r
        for r in landing_jobs.classify_lines(read_feed_lines(spark, odd_dir)).collect()
    }
    per_file = defaultdict(lambda: [0, 0, 0, 0])
    content = defaultdict(list)
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        counts = per_file[r["file_name"]]
        counts[0] += 1
        content[r["file_name"]].append(r["value"])
        if r["blank"]:
            counts[1] += 1
        elif status[(r["file_name"], r["line_no"])]["reason"] is None:
            counts[2] += 1
        else:
            counts[3] += 1
    expected = {}
    for f, counts in per_file.items():
        same = sorted(g for g in content if g != f and content[g] == content[f])
        expected[f] = (*counts, same[0] if same else None)
    got = {r["file_name"]: tuple(r)[1:] for r in landing_jobs.landing_file_audit(spark, odd_dir).collect()}
    assert got == expected

    latest = {}
    for key, r in status.items():
        if r["reason"] is None and (r["id"] not in latest or key > latest[r["id"]][0]):
            latest[r["id"]] = (key, r["text"])
    got_posts = {r["id"]: r["text"] for r in landing_jobs.landing_file_ingest(spark, odd_dir).collect()}
    assert got_posts == {i: t for i, (_, t) in latest.items()}


def test_reject_rate_rows_add_up(spark, odd_dir):
    rows = feed_audit.reject_rate_per_window(spark, odd_dir).collect()
    total = read_messages(spark, odd_dir).select("partition", "offset").distinct().count()
    assert sum(r["n_records"] for r in rows) == total
    for r in rows:
        parts = r["n_empty"] + r["n_blank"] + r["n_malformed"] + r["n_missing_data"]
        parts += r["n_missing_id"] + r["n_bad_created_at"] + r["n_posts"]
        assert parts == r["n_records"]
        assert r["window_start"].minute % 5 == 0 and r["window_start"].second == 0


def test_first_seen_posts(spark, odd_dir, deliveries):
    from postlake.streaming import jobs as streaming_jobs

    first, keys = {}, defaultdict(set)
    for r in deliveries:
        keys[r["id"]].add((r["partition"], r["offset"]))
        order = (r["timestamp"], r["partition"], r["offset"])
        if r["id"] not in first or order < first[r["id"]][0]:
            first[r["id"]] = (order, r)
    expected = {
        i: (r["partition"], r["offset"], r["timestamp"], r["author_id"], r["text"], len(keys[i]))
        for i, (_, r) in first.items()
    }
    got = {r["id"]: tuple(r)[1:] for r in streaming_jobs.first_seen_posts(spark, odd_dir).collect()}
    assert got == expected


def test_hashtag_counts_folded(spark, odd_dir, current_rows):
    posts, variants = defaultdict(set), defaultdict(set)
    for r in current_rows:
        for t in r["hashtags"]:
            posts[t.lower()].add(r["id"])
            variants[t.lower()].add(t)
    expected = {t: (len(posts[t]), len(variants[t])) for t in posts}
    got = {r["tag"]: (r["n_posts"], r["n_variants"]) for r in post_reports.hashtag_counts_folded(spark, odd_dir).collect()}
    assert got == expected


def test_sliding_language_counts(spark, odd_dir, deliveries):
    from datetime import datetime

    from postlake.streaming import jobs as streaming_jobs

    hour, step, late = 3_600_000, 900_000, 600_000
    counted = defaultdict(set)
    for r in deliveries:
        arrival_ms = int(r["timestamp"].timestamp() * 1000)
        first = (r["timestamp_ms"] // step) * step - hour + step
        for start in range(first, r["timestamp_ms"] + 1, step):
            if start <= r["timestamp_ms"] < start + hour and arrival_ms <= start + hour + late:
                counted[(start, r["lang"])].add(r["id"])
    expected = {(datetime.fromtimestamp(s / 1000), lang): len(ids) for (s, lang), ids in counted.items()}
    got = {
        (r["window_start"], r["lang"]): r["n_posts"]
        for r in streaming_jobs.sliding_language_counts(spark, odd_dir).collect()
    }
    assert got == expected
