"""Jobs that merge several writers into the posts table, recomputed in plain Python."""

import json
from postlake.sources.stream import starting_offsets_json

FIELDS = ["author_id", "username", "text", "is_retweet", "hashtags", "timestamp_ms", "lang", "source", "geo_bbox"]


def _latest(rows):
    """Per id, the row with the greatest `_order`."""
    best = {}
    for order, row in rows:
        if row["id"] not in best or order > best[row["id"]][0]:
            best[row["id"]] = (order, row)
    return {i: tuple(r[f] for f in FIELDS) for i, (_, r) in best.items()}


def _as_map(df):
    return {r["id"]: tuple(r[f] for f in FIELDS) for r in df.collect()}


def test_starting_offsets_json(spark):
    # Made-up resume points for this test.
    points = spark.createDataFrame([("posts", 0, 10), ("posts", 3, 7)], "topic string, partition int, resume_at long")
    assert json.loads(starting_offsets_json(points)) == {"posts": {"0": 10, "3": 7}}
