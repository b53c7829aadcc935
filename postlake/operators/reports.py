"""Reports over current posts: DataFrame -> DataFrame aggregations and rankings.

Every report is a declarative aggregation, so Spark runs a partial (map-side)
aggregate before the shuffle; a prolific author or hashtag therefore costs one
row per task on the wire, not one row per post.  Rankings that keep the first
k rows of a group use `row_number() <= k`, which Spark also limits per task
before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import geo, text, times


def posts_per_user(posts: DataFrame) -> DataFrame:
    """Current posts per username, case-sensitive; posts without a username form one group."""
    return posts.groupBy("username").agg(F.count(F.lit(1)).alias("n_posts"))


def top_k(counts: DataFrame, k: int, count_col: str, name_col: str) -> DataFrame:
    """First k rows by count descending, then name ascending (binary order) with null last."""
    return counts.orderBy(F.col(count_col).desc(), F.col(name_col).asc_nulls_last()).limit(k)


def top_users(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k usernames with most current posts."""
    return top_k(posts_per_user(posts), k, "n_posts", "username")


def row_count(posts: DataFrame) -> DataFrame:
    """Number of current posts (distinct ids)."""
    return posts.agg(F.count(F.lit(1)).alias("n_rows"))


def _tag_occurrences(posts: DataFrame) -> DataFrame:
    return posts.select("id", "author_id", F.explode("hashtags").alias("tag"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Per exact tag: posts containing it, total uses, distinct non-null authors."""
    per_post = _tag_occurrences(posts).groupBy("tag", "id").agg(
        F.count(F.lit(1)).alias("uses"), F.first("author_id").alias("author_id")
    )
    return per_post.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("uses").alias("n_uses"),
        F.count_distinct("author_id").alias("n_authors"),
    )


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k tags used in most current posts, ties by tag."""
    counts = posts.select("id", F.explode(F.array_distinct("hashtags")).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    return counts.orderBy(F.col("n_posts").desc(), F.col("tag").asc()).limit(k)


def hashtag_counts_folded(posts: DataFrame) -> DataFrame:
    """Per lower-cased tag: posts containing it and the distinct spellings seen."""
    occ = posts.select("id", F.explode("hashtags").alias("variant")).withColumn(
        "tag", text.fold_case(F.col("variant"))
    )
    return occ.groupBy("tag").agg(
        F.count_distinct("id").alias("n_posts"), F.count_distinct("variant").alias("n_variants")
    )


def posts_per_language(posts: DataFrame) -> DataFrame:
    """Per declared language (null as one group): posts, retweets and distinct non-null authors."""
    return posts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if("is_retweet").alias("n_retweets"),
        F.count_distinct("author_id").alias("n_authors"),
    )


def posts_per_source(posts: DataFrame) -> DataFrame:
    """Per posting client (null as one group): posts and distinct non-null authors."""
    return posts.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("author_id").alias("n_authors")
    )


def retweet_share_by_user(posts: DataFrame) -> DataFrame:
    """Per known author: posts, retweets and the share of retweets."""
    return (
        posts.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("is_retweet").alias("n_retweets"))
        .withColumn("retweet_share", F.col("n_retweets").cast("double") / F.col("n_posts"))
    )


def hourly_post_counts(posts: DataFrame) -> DataFrame:
    """Per UTC hour of creation: posts, retweets and distinct authors."""
    return posts.groupBy(times.utc_hour(F.col("timestamp_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if("is_retweet").alias("n_retweets"),
        F.count_distinct("author_id").alias("n_authors"),
    )


def daily_active_users(posts: DataFrame) -> DataFrame:
    """Per UTC day of creation: distinct authors and posts."""
    return posts.groupBy(times.utc_day(F.col("timestamp_ms")).alias("day")).agg(
        F.count_distinct("author_id").alias("n_authors"), F.count(F.lit(1)).alias("n_posts")
    )


def posts_per_user_day(posts: DataFrame) -> DataFrame:
    """Per known author and UTC day of creation: posts and retweets."""
    return (
        posts.where(F.col("author_id").isNotNull())
        .groupBy("author_id", times.utc_day(F.col("timestamp_ms")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("is_retweet").alias("n_retweets"))
    )


def top_users_per_language(posts: DataFrame, k: int = 3) -> DataFrame:
    """The k usernames with most posts in each language, ties by username."""
    counts = (
        posts.where(F.col("lang").isNotNull() & F.col("username").isNotNull())
        .groupBy("lang", "username")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    w = Window.partitionBy("lang").orderBy(F.col("n_posts").desc(), F.col("username").asc())
    return (
        counts.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select("lang", "pos", "username", "n_posts")
    )


def latest_posts_per_user(posts: DataFrame, k: int = 3) -> DataFrame:
    """Each known author's k most recently created posts (ties by id, descending)."""
    w = Window.partitionBy("author_id").orderBy(F.col("timestamp_ms").desc(), F.col("id").desc())
    return (
        posts.where(F.col("author_id").isNotNull())
        .select("author_id", "id", "timestamp_ms", "text")
        .withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select("author_id", "pos", "id", "timestamp_ms", "text")
    )


def lang_source_cube(posts: DataFrame) -> DataFrame:
    """Counts per (lang, source), per lang, per source and in total; flags mark subtotals."""
    return posts.cube("lang", "source").agg(
        (F.grouping("lang") == 1).alias("lang_total"),
        (F.grouping("source") == 1).alias("source_total"),
        F.count(F.lit(1)).alias("n_posts"),
    ).select("lang", "source", "lang_total", "source_total", "n_posts")


def geo_cell_counts(posts: DataFrame) -> DataFrame:
    """Posts and distinct authors per one-degree cell of the bounding-box centre."""
    cells = posts.select(geo.bbox_cell(F.col("geo_bbox")).alias("cell"), "author_id").where(
        F.col("cell").isNotNull()
    )
    return cells.groupBy(
        F.col("cell.cell_lon").alias("cell_lon"), F.col("cell.cell_lat").alias("cell_lat")
    ).agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("author_id").alias("n_authors"))


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Posts per unordered pair of distinct tags (tag_a < tag_b), built inside each row."""
    tags = F.array_distinct("hashtags")
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a: F.transform(
                F.filter(tags, lambda b: a < b), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
    return (
        posts.where(F.size("hashtags") > 1)
        .select(F.explode(pairs).alias("pair"))
        .groupBy(F.col("pair.tag_a").alias("tag_a"), F.col("pair.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def hashtag_daily_trend(posts: DataFrame) -> DataFrame:
    """Per (tag, day): posts using the tag, the previous calendar day's count and the change."""
    daily = (
        posts.select(
            times.utc_day(F.col("timestamp_ms")).alias("day"),
            F.explode(F.array_distinct("hashtags")).alias("tag"),
        )
        .groupBy("tag", "day")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    prev = daily.select(
        "tag", F.date_add("day", 1).alias("day"), F.col("n_posts").alias("prev_n_posts")
    )
    return (
        daily.join(prev, ["tag", "day"], "left")
        .withColumn("prev_n_posts", F.coalesce("prev_n_posts", F.lit(0)).cast("bigint"))
        .withColumn("change", F.col("n_posts") - F.col("prev_n_posts"))
        .select("tag", "day", "n_posts", "prev_n_posts", "change")
    )


def copied_texts(posts: DataFrame) -> DataFrame:
    """Normalised non-retweet texts posted by at least two distinct authors."""
    normed = posts.where(~F.col("is_retweet") & F.col("text").isNotNull()).select(
        text.normalize_text(F.col("text")).alias("norm"), "author_id"
    )
    return (
        normed.where(F.col("norm") != "")
        .groupBy("norm")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("author_id").alias("n_authors"))
        .where(F.col("n_authors") >= 2)
    )


def distinct_authors_approx(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct authors per UTC day, plus a whole-feed row with a null day."""
    rows = posts.where(F.col("author_id").isNotNull()).select(
        times.utc_day(F.col("timestamp_ms")).alias("day"), "author_id"
    )
    return rows.rollup("day").agg(
        F.approx_count_distinct("author_id", rsd).alias("n_authors_approx"),
        F.count(F.lit(1)).alias("n_posts"),
    )


QUANTILE_LEVELS = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def text_length_quantiles(posts: DataFrame) -> DataFrame:
    """Quartiles and 99th percentile of text length in code points, per lang.

    Lengths are first counted per (lang, length): that histogram grows with
    the number of distinct lengths, not with the posts, so a language with a
    large share of posts stays cheap.  Each reported value is the occurring
    length whose cumulative share of the group is closest to the level
    (smaller length on ties), which keeps the share within the level's
    tolerance even where many posts share one length.
    """
    hist = (
        posts.where(F.col("text").isNotNull())
        .groupBy("lang", F.char_length("text").alias("length"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_lang = Window.partitionBy("lang")
    running = by_lang.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    shares = hist.withColumn("total", F.sum("n").over(by_lang)).withColumn(
        "share", F.sum("n").over(running) / F.col("total")
    )
    picks = [
        F.min_by("length", F.struct(F.abs(F.col("share") - level), F.col("length"))).alias(name)
        for name, level in QUANTILE_LEVELS.items()
    ]
    return shares.groupBy("lang").agg(F.max("total").alias("n_posts"), *picks).select(
        "lang", "n_posts", *[F.col(name).cast("int").alias(name) for name in QUANTILE_LEVELS]
    )
