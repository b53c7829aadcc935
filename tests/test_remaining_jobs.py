"""The remaining jobs recomputed in plain Python over the odd tables."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from postlake.plans import landing_jobs, post_reports
from postlake.sources.tables import read_messages
from postlake.streaming import jobs as streaming_jobs

COMPARED = ["username", "text", "is_retweet", "hashtags", "timestamp_ms", "lang", "source", "geo_bbox"]


def _text(field, value):
    if value is None:
        return None
    if field == "hashtags":
        return ", ".join(value)
    if field == "is_retweet":
        return "true" if value else "false"
    return str(value)


def test_feed_overlap(spark, odd_dir, current_rows):
    feed = {r["id"]: r for r in current_rows}
    files = {r["id"]: r for r in landing_jobs.landing_file_ingest(spark, odd_dir).collect()}
    expected = {}
    for i in feed.keys() | files.keys():
        if i in feed and i in files:
            expected[i] = ("both", all(feed[i][f] == files[i][f] for f in COMPARED))
        else:
            expected[i] = ("feed_only" if i in feed else "files_only", None)
    got = {r["id"]: (r["route"], r["same_content"]) for r in landing_jobs.feed_overlap(spark, odd_dir).collect()}
    assert got == expected


def test_message_stream_and_drop_empty(spark, odd_dir):
    rows = read_messages(spark, odd_dir).collect()
    distinct = {(r["partition"], r["offset"]): r["value"] for r in rows}
    got = {(r["partition"], r["offset"]): r["value"] for r in streaming_jobs.message_stream(spark, odd_dir).collect()}
    assert got == distinct
    kept = post_reports.drop_empty(spark, odd_dir).count()
    assert kept == sum(1 for r in rows if r["value"])


def test_per_author_counts(spark, odd_dir, current_rows):
    per_day, rts = Counter(), Counter()
    per_author, author_rts = Counter(), Counter()
    for r in current_rows:
        if r["author_id"] is None:
            continue
        d = date(1970, 1, 1) + timedelta(days=r["timestamp_ms"] // 86_400_000)
        per_day[(r["author_id"], d)] += 1
        rts[(r["author_id"], d)] += int(r["is_retweet"])
        per_author[r["author_id"]] += 1
        author_rts[r["author_id"]] += int(r["is_retweet"])
    got = {(r["author_id"], r["day"]): (r["n_posts"], r["n_retweets"]) for r in post_reports.posts_per_user_day(spark, odd_dir).collect()}
    assert got == {k: (n, rts[k]) for k, n in per_day.items()}
    got = {r["author_id"]: tuple(r)[1:] for r in post_reports.retweet_share_by_user(spark, odd_dir).collect()}
    assert got == {a: (n, author_rts[a], author_rts[a] / n) for a, n in per_author.items()}


def test_text_rules_on_documents(spark, odd_dir):
    import re

    from postlake.sources.tables import read_documents

    non_space = r"[^ \t\n\x0b\x0c\r]"
    docs = read_documents(spark, odd_dir).select("doc_id", "text").collect()
    tags = {}
    mentions = {}
    for d in docs:
        if d["text"] is None:
            continue
        found = re.findall("#(" + non_space + "+)", d["text"])
        if found:
            tags[d["doc_id"]] = (found, len(found))
        m = re.search("@(" + non_space + "+)", d["text"])
        if m:
            mentions[d["doc_id"]] = m.group(1)[:-1]
    got = {r["doc_id"]: (r["hashtags"], r["n_tags"]) for r in post_reports.document_hashtags(spark, odd_dir).collect()}
    assert got == tags
    got = {r["doc_id"]: r["first_mention"] for r in post_reports.document_first_mention(spark, odd_dir).collect()}
    assert got == mentions
