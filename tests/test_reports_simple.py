"""The simpler reports recomputed in plain Python over the odd tables."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from postlake.plans import post_reports, retweets


def _day(ms):
    return date(1970, 1, 1) + timedelta(days=ms // 86_400_000)


def _mention(text):
    m = re.search(r"@([^ \t\n\x0b\x0c\r]+)", text or "")
    return m.group(1)[:-1] if m else None


def test_late_arrivals(spark, odd_dir, deliveries):
    expected = {}
    for r in deliveries:
        delay = math.floor(r["timestamp"].timestamp() * 1000) - r["timestamp_ms"]
        if delay > 600_000:
            expected[(r["partition"], r["offset"])] = (r["id"], r["timestamp_ms"], delay)
    got = {
        (r["partition"], r["offset"]): (r["id"], r["timestamp_ms"], r["delay_ms"])
        for r in post_reports.late_arrivals(spark, odd_dir).collect()
    }
    assert got == expected


def test_lang_source_cube(spark, odd_dir, current_rows):
    expected = Counter()
    for r in current_rows:
        expected[(r["lang"], r["source"], False, False)] += 1
        expected[(r["lang"], None, False, True)] += 1
        expected[(None, r["source"], True, False)] += 1
        expected[(None, None, True, True)] += 1
    got = {tuple(r)[:4]: r["n_posts"] for r in post_reports.lang_source_cube(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_geo_cell_counts(spark, odd_dir, current_rows):
    posts, authors = Counter(), defaultdict(set)
    for r in current_rows:
        parts = (r["geo_bbox"] or "").split(", ")
        try:
            w, s, e, n = (float(p) for p in parts) if len(parts) == 4 else (None,) * 4
        except ValueError:
            continue
        if w is None or not all(math.isfinite(v) for v in (w, s, e, n)):
            continue
        cell = (math.floor((w + e) / 2), math.floor((s + n) / 2))
        posts[cell] += 1
        if r["author_id"] is not None:
            authors[cell].add(r["author_id"])
    got = {(r["cell_lon"], r["cell_lat"]): (r["n_posts"], r["n_authors"]) for r in post_reports.geo_cell_counts(spark, odd_dir).collect()}
    assert got == {c: (n, len(authors[c])) for c, n in posts.items()}


def test_copied_texts(spark, odd_dir, current_rows):
    posts, authors = Counter(), defaultdict(set)
    for r in current_rows:
        if r["is_retweet"] or r["text"] is None:
            continue
        norm = re.sub(r"[ \t\n\x0b\x0c\r]+", " ", r["text"]).strip(" ").lower()
        if norm:
            posts[norm] += 1
            if r["author_id"] is not None:
                authors[norm].add(r["author_id"])
    expected = {t: (posts[t], len(a)) for t, a in authors.items() if len(a) >= 2}
    got = {r["norm"]: (r["n_posts"], r["n_authors"]) for r in post_reports.copied_texts(spark, odd_dir).collect()}
    assert got == expected


def test_retweet_edges_and_top_targets(spark, odd_dir, current_rows):
    edges = Counter()
    for r in current_rows:
        target = _mention(r["text"])
        if r["is_retweet"] and r["username"] is not None and target:
            edges[(r["username"], target)] += 1
    got = {(r["username"], r["target"]): r["n_retweets"] for r in retweets.retweet_edges(spark, odd_dir).collect()}
    assert got == dict(edges)
    per_target, retweeters = Counter(), defaultdict(set)
    for (user, target), n in edges.items():
        per_target[target] += n
        retweeters[target].add(user)
    ranked = sorted(per_target, key=lambda t: (-per_target[t], t))[:10]
    top = [tuple(r) for r in retweets.most_retweeted_users(spark, odd_dir).collect()]
    assert top == [(t, per_target[t], len(retweeters[t])) for t in ranked]


def test_rankings_per_group(spark, odd_dir, current_rows):
    per_lang = defaultdict(Counter)
    for r in current_rows:
        if r["lang"] is not None and r["username"] is not None:
            per_lang[r["lang"]][r["username"]] += 1
    expected = {}
    for lang, counts in per_lang.items():
        for pos, user in enumerate(sorted(counts, key=lambda u: (-counts[u], u))[:3], start=1):
            expected[(lang, pos)] = (user, counts[user])
    got = {(r["lang"], r["pos"]): (r["username"], r["n_posts"]) for r in post_reports.top_users_per_language(spark, odd_dir).collect()}
    assert got == expected

    per_author = defaultdict(list)
    for r in current_rows:
        if r["author_id"] is not None:
            per_author[r["author_id"]].append((r["timestamp_ms"], r["id"], r["text"]))
    expected = {}
    for a, posts in per_author.items():
        for pos, (ms, pid, text) in enumerate(sorted(posts, key=lambda p: (p[0], p[1]), reverse=True)[:3], start=1):
            expected[(a, pos)] = (pid, ms, text)
    got = {(r["author_id"], r["pos"]): (r["id"], r["timestamp_ms"], r["text"]) for r in post_reports.latest_posts_per_user(spark, odd_dir).collect()}
    assert got == expected


def test_daily_and_hourly_counts(spark, odd_dir, current_rows):
    days, day_authors = Counter(), defaultdict(set)
    hours, hour_rts, hour_authors = Counter(), Counter(), defaultdict(set)
    for r in current_rows:
        d = _day(r["timestamp_ms"])
        h = datetime.fromtimestamp(r["timestamp_ms"] // 3_600_000 * 3600)
        days[d] += 1
        hours[h] += 1
        hour_rts[h] += int(r["is_retweet"])
        if r["author_id"] is not None:
            day_authors[d].add(r["author_id"])
            hour_authors[h].add(r["author_id"])
    got = {r["day"]: (r["n_authors"], r["n_posts"]) for r in post_reports.daily_active_users(spark, odd_dir).collect()}
    assert got == {d: (len(day_authors[d]), n) for d, n in days.items()}
    got = {r["hour"]: tuple(r)[1:] for r in post_reports.hourly_post_counts(spark, odd_dir).collect()}
    assert got == {h: (n, hour_rts[h], len(hour_authors[h])) for h, n in hours.items()}
