"""Column -> Column expressions shared by every job.  All are built-in Spark
expressions, so they stay in the JVM and inside whole-stage code generation
where Spark supports it."""

from postlake.functions.geo import bbox_cell, geo_bbox
from postlake.functions.text import (
    first_mention,
    fold_case,
    hashtags,
    is_blank,
    is_retweet,
    join_hashtags,
    normalize_text,
    split_hashtags,
)
from postlake.functions.times import epoch_ms, timestamp_ms, utc_day, utc_hour

__all__ = [
    "bbox_cell",
    "epoch_ms",
    "first_mention",
    "fold_case",
    "geo_bbox",
    "hashtags",
    "is_blank",
    "is_retweet",
    "join_hashtags",
    "normalize_text",
    "split_hashtags",
    "timestamp_ms",
    "utc_day",
    "utc_hour",
]
