"""Jobs over the posts derived from a data folder's message feed.

Each function takes the session and the folder holding the input tables and
returns a DataFrame; nothing is collected.  Current posts are derived from
`post_messages` in the same plan (latest valid delivery per id), exactly what
the ingest writes and `scan_posts` reads back.

Where an ingest already maintains the posts table, pass what
`operators.versions.scan_posts` reads from it to the functions of
`operators.reports`, which then needn't parse the raw feed again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import schemas
from postlake.functions import text, times
from postlake.operators import posts as post_ops
from postlake.operators import reports
from postlake.operators.versions import current_posts
from postlake.session import new_work_dir
from postlake.sources.tables import read_documents, read_messages


# DuckDB statement of what reject_invalid returns, over a view named post_messages:
# the same rules written against DuckDB's JSON functions instead of a declared schema.
_CLASSIFIED_CTE = r"""
m AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM post_messages WHERE length(value) > 0),
c AS (
  SELECT "partition", "offset", "timestamp", value,
    regexp_full_match(value, '[ \t\n\x0b\x0c\r]+') AS blank,
    (NOT coalesce(try(json_valid(value)), false))
      OR NOT regexp_matches(value, '^[ \t\n\r]*\{')
      OR NOT regexp_matches(value, '\}[ \t\n\r]*$') AS bad_json
  FROM m
),
j AS (SELECT *, CASE WHEN NOT bad_json THEN value::JSON END AS j FROM c),
r AS (
  SELECT value, "partition", "offset", "timestamp", j,
    CASE
      WHEN blank THEN 'blank'
      WHEN bad_json THEN 'malformed'
      WHEN json_type(j, '$.data') IS NOT NULL AND json_type(j, '$.data') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
      WHEN list_contains(
             list_transform(coalesce(json_extract(j, '$.includes.places[*].geo.bbox'), []::JSON[]),
                            lambda x: json_type(x) IN ('ARRAY', 'NULL')),
             false) THEN 'malformed'
      WHEN json_type(j, '$.data') IS NULL OR json_type(j, '$.data') = 'NULL' THEN 'missing_data'
      WHEN coalesce(json_extract_string(j, '$.data.id'), '') = '' THEN 'missing_id'
      WHEN NOT coalesce(regexp_full_match(json_extract_string(j, '$.data.created_at'),
             '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})'), false)
           OR try_strptime(substr(json_extract_string(j, '$.data.created_at'), 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL
        THEN 'bad_created_at'
    END AS reason
  FROM j
)"""

# DuckDB statement of what reject_invalid returns, over a view named post_messages:
# the same rules written against DuckDB's JSON functions instead of a declared schema.
REJECT_INVALID_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT value, "partition", "offset", reason FROM r WHERE reason IS NOT NULL
"""

_CURRENT_CTE = _CLASSIFIED_CTE + r""",
v AS (
  SELECT "partition", "offset",
         json_extract_string(j, '$.data.id') AS id,
         json_extract_string(j, '$.data.author_id') AS author_id,
         json_extract_string(j, '$.data.text') AS text,
         json_extract_string(j, '$.data.lang') AS lang,
         json_extract_string(j, '$.data.source') AS source,
         json_extract_string(
           list_filter(
             coalesce(json_extract(j, '$.includes.users[*]'), []::JSON[]),
             lambda u: json_extract_string(u, '$.id') = json_extract_string(j, '$.data.author_id')
           )[1],
           '$.username'
         ) AS username,
         row_number() OVER (
           PARTITION BY json_extract_string(j, '$.data.id')
           ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC
         ) AS version_rank
  FROM r
  WHERE reason IS NULL
),
cur AS (
  SELECT id, author_id, username, text, lang, source,
         coalesce(starts_with(text, 'RT @'), false) AS is_retweet,
         coalesce(regexp_extract_all(text, '#([^ \t\n\x0b\x0c\r]+)', 1), []) AS hashtags
  FROM v WHERE version_rank = 1
)"""

# DuckDB statement of what row_count returns, over a view named post_messages.
ROW_COUNT_SQL = "WITH" + _CURRENT_CTE + """
SELECT count(*) AS n_rows FROM cur
"""

# DuckDB statements of per-delivery views over the same rules.
POST_FIELDS_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT "partition", "offset",
       json_extract_string(j, '$.data.id') AS id,
       json_extract_string(j, '$.data.author_id') AS author_id,
       json_extract_string(j, '$.data.source') AS source,
       json_extract_string(j, '$.data.text') AS text,
       json_extract_string(j, '$.data.lang') AS lang
FROM r WHERE reason IS NULL OR reason NOT IN ('blank', 'malformed')
"""

AUTHOR_USERNAME_SQL = "WITH" + _CURRENT_CTE + """
SELECT "partition", "offset", author_id, username FROM v
"""

IS_RETWEET_SQL = "WITH" + _CURRENT_CTE + """
SELECT "partition", "offset", id, coalesce(starts_with(text, 'RT @'), false) AS is_retweet FROM v
"""

FIRST_MENTION_SQL = "WITH" + _CURRENT_CTE + r""",
mention AS (SELECT "partition", "offset", id, regexp_extract(text, '@([^ \t\n\x0b\x0c\r]+)', 1) AS token FROM v)
SELECT "partition", "offset", id,
       CASE WHEN token <> '' THEN substr(token, 1, length(token) - 1) END AS first_mention
FROM mention
"""

JOIN_HASHTAGS_SQL = "WITH" + _CURRENT_CTE + """
SELECT id, array_to_string(hashtags, ', ') AS hashtags_text FROM cur
"""

# DuckDB statements of further reports over the same current posts.
POSTS_PER_USER_SQL = "WITH" + _CURRENT_CTE + """
SELECT username, count(*) AS n_posts FROM cur GROUP BY username
"""

POSTS_PER_LANGUAGE_SQL = "WITH" + _CURRENT_CTE + """
SELECT lang, count(*) AS n_posts, count_if(is_retweet) AS n_retweets, count(DISTINCT author_id) AS n_authors
FROM cur GROUP BY lang
"""

POSTS_PER_SOURCE_SQL = "WITH" + _CURRENT_CTE + """
SELECT source, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors FROM cur GROUP BY source
"""

RETWEET_SHARE_BY_USER_SQL = "WITH" + _CURRENT_CTE + """
SELECT author_id, count(*) AS n_posts, count_if(is_retweet) AS n_retweets,
       CAST(count_if(is_retweet) AS DOUBLE) / count(*) AS retweet_share
FROM cur WHERE author_id IS NOT NULL GROUP BY author_id
"""

HASHTAG_COUNTS_SQL = "WITH" + _CURRENT_CTE + """,
uses AS (SELECT id, author_id, unnest(hashtags) AS tag FROM cur)
SELECT tag, count(DISTINCT id) AS n_posts, count(*) AS n_uses, count(DISTINCT author_id) AS n_authors
FROM uses GROUP BY tag
"""

TOP_HASHTAGS_SQL = "WITH" + _CURRENT_CTE + """,
uses AS (SELECT DISTINCT id, unnest(hashtags) AS tag FROM cur)
SELECT tag, count(*) AS n_posts FROM uses GROUP BY tag ORDER BY n_posts DESC, tag ASC LIMIT 10
"""

# DuckDB statement of what top_users returns, over a view named post_messages.
TOP_USERS_SQL = "WITH" + _CURRENT_CTE + """
SELECT username, count(*) AS n_posts
FROM cur
GROUP BY username
ORDER BY n_posts DESC, username ASC NULLS LAST
LIMIT 10
"""


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts of the feed."""
    return current_posts(read_messages(spark, data_dir))


# --- one row per delivery -------------------------------------------------------------


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records with a present, non-empty value (copies kept)."""
    return post_ops.drop_empty(read_messages(spark, data_dir)).select("value", "partition", "offset")


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed envelope of every non-empty record, flagged when it does not fit the schema."""
    parsed = post_ops.parse_envelope(post_ops.drop_empty(read_messages(spark, data_dir)))
    return parsed.select("partition", "offset", "corrupt", "data", "includes").dropDuplicates(
        post_ops.DELIVERY_KEY
    )


def post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, author id, source, text and lang exactly as sent, per parseable record."""
    return post_ops.post_fields(read_messages(spark, data_dir))


def reject_invalid(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write every non-empty record that cannot become a post, with the first failing reason, to a reject table.

    The table's rows are returned.  Running the job again replaces what it wrote before.
    """
    path = f"{table_path or new_work_dir(spark, 'reject_invalid')}/writer=audit/batch=0"
    post_ops.reject_invalid(read_messages(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.REJECT_SCHEMA).parquet(path)


def build_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat post row per valid (partition, offset)."""
    return post_ops.build_posts(read_messages(spark, data_dir))


def _per_delivery(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    return post_ops.build_posts(read_messages(spark, data_dir)).select("partition", "offset", *columns)


def author_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author's username looked up inside each valid record."""
    return _per_delivery(spark, data_dir, "author_id", "username")


def hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashtag list of each valid record."""
    return _per_delivery(spark, data_dir, "id", "hashtags")


def is_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retweet flag of each valid record."""
    return _per_delivery(spark, data_dir, "id", "is_retweet")


def geo_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first place's bounding box, as text, of each valid record."""
    return _per_delivery(spark, data_dir, "id", "geo_bbox")


def first_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first @-token (minus '@' and its last character) of each valid record."""
    return _per_delivery(spark, data_dir, "id", text.first_mention(F.col("text")).alias("first_mention"))


def timestamp_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time of every parseable record in epoch milliseconds (null when not accepted)."""
    parsed = post_ops.parse_envelope(post_ops.drop_empty(read_messages(spark, data_dir))).where(~F.col("corrupt"))
    created = F.col("data.created_at")
    return parsed.select(
        "partition", "offset", created.alias("created_at"), times.timestamp_ms(created).alias("timestamp_ms")
    ).dropDuplicates(post_ops.DELIVERY_KEY)


def late_arrivals(spark: SparkSession, data_dir: str, max_delay_ms: int = 600_000) -> DataFrame:
    """Valid deliveries that reached the feed more than `max_delay_ms` after creation."""
    deliveries = post_ops.valid_deliveries(read_messages(spark, data_dir)).select(
        "partition", "offset", "id", "timestamp_ms", F.col("timestamp").alias("arrived_at")
    )
    delay = times.epoch_ms(F.col("arrived_at")) - F.col("timestamp_ms")
    return (
        deliveries.withColumn("delay_ms", delay)
        .where(F.col("delay_ms") > max_delay_ms)
        .dropDuplicates(post_ops.DELIVERY_KEY)
    )


# --- current posts --------------------------------------------------------------------


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored posts: distinct ids among valid records."""
    return reports.row_count(current(spark, data_dir))


def posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts per username, case-sensitive, null usernames as one group."""
    return reports.posts_per_user(current(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The flagship report: the k usernames with most current posts."""
    return reports.top_users(current(spark, data_dir), k)


def join_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current post's hashtags joined by ', ', as the store and SQL table hold them."""
    return current(spark, data_dir).select("id", text.join_hashtags(F.col("hashtags")).alias("hashtags_text"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact tag: current posts using it, total uses and distinct authors."""
    return reports.hashtag_counts(current(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k tags used in most current posts."""
    return reports.top_hashtags(current(spark, data_dir), k)


def hashtag_counts_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased tag: current posts using it and the spellings seen."""
    return reports.hashtag_counts_folded(current(spark, data_dir))


def posts_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts, retweets and authors per declared language."""
    return reports.posts_per_language(current(spark, data_dir))


def posts_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts and authors per posting client."""
    return reports.posts_per_source(current(spark, data_dir))


def retweet_share_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: current posts, retweets and the retweet share."""
    return reports.retweet_share_by_user(current(spark, data_dir))


def hourly_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting volume per UTC hour of creation."""
    return reports.hourly_post_counts(current(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors and posts per UTC day of creation."""
    return reports.daily_active_users(current(spark, data_dir))


def posts_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily post and retweet counts of each author."""
    return reports.posts_per_user_day(current(spark, data_dir))


def top_users_per_language(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most active usernames within each language."""
    return reports.top_users_per_language(current(spark, data_dir), k)


def latest_posts_per_user(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most recently created current posts of each author."""
    return reports.latest_posts_per_user(current(spark, data_dir), k)


def lang_source_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post counts by language and client with every subtotal and the grand total."""
    return reports.lang_source_cube(current(spark, data_dir))


def geo_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per one-degree grid cell of the bounding-box centre."""
    return reports.geo_cell_counts(current(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current posts use each pair of distinct tags together."""
    return reports.hashtag_pairs(current(spark, data_dir))


def hashtag_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change in current posts using each tag."""
    return reports.hashtag_daily_trend(current(spark, data_dir))


def copied_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts posted by several distinct authors: copy-paste campaigns."""
    return reports.copied_texts(current(spark, data_dir))


def distinct_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors per UTC day and over the whole feed."""
    return reports.distinct_authors_approx(current(spark, data_dir))


def text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of text length per language."""
    return reports.text_length_quantiles(current(spark, data_dir))


def top_hashtags_approx(spark: SparkSession, data_dir: str, k: int = 20, max_tags: int = 10_000) -> DataFrame:
    """The k hashtags with most uses, approximately: each task tracks at most `max_tags` tags."""
    tags = current(spark, data_dir).select(F.explode("hashtags").alias("tag"))
    top = tags.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(max_tags)})").alias("top"))
    return top.select(F.inline("top").alias("tag", "n_uses_approx")).orderBy(F.desc("n_uses_approx"), "tag")


# --- free prose -----------------------------------------------------------------------


def document_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashtag rule applied to every document; documents without a tag are left out."""
    docs = read_documents(spark, data_dir).where(F.col("text").isNotNull())
    tagged = docs.select("doc_id", text.hashtags(F.col("text")).alias("hashtags"))
    return tagged.where(F.size("hashtags") > 0).withColumn("n_tags", F.size("hashtags"))


def document_first_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-mention rule applied to every document; documents without a mention are left out."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", text.first_mention(F.col("text")).alias("first_mention")
    )
    return docs.where(F.col("first_mention").isNotNull())
