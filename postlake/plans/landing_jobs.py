"""Jobs over the landing folder's JSON-lines files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake import schemas
from postlake.operators import posts as post_ops
from postlake.operators.versions import latest_per_key
from postlake.plans.post_reports import current
from postlake.sources.landing import clean_lines
from postlake.sources.tables import read_feed_lines


def classify_lines(lines: DataFrame) -> DataFrame:
    """Cleaned, non-blank lines validated and enriched exactly like feed values."""
    cleaned = clean_lines(lines)
    return post_ops.classify(cleaned.where(~F.col("blank")).drop("blank"))


def landing_posts(lines: DataFrame) -> DataFrame:
    """Current posts of a set of landing lines: per id, the line with the greatest (file, line)."""
    valid = classify_lines(lines).where(F.col("reason").isNull())
    return latest_per_key(valid, ["id"], [F.col("file_name").desc(), F.col("line_no").desc()]).select(*schemas.POST_COLUMNS)


def landing_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of the landing folder's lines, one row per id from its latest line."""
    return landing_posts(read_feed_lines(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, blank lines, posts, rejects, and the smallest other file with the same content.

    Content identity is decided per file from its line count and two
    order-sensitive 64-bit fingerprints (sums over lines of a hash of line
    number and cleaned text), so no file is ever gathered into one row.
    """
    lines = clean_lines(read_feed_lines(spark, data_dir))
    status = post_ops.classify(lines.where(~F.col("blank")).drop("blank")).select(
        "file_name", "line_no", "reason"
    )
    outcome = lines.select("file_name", "line_no", "value", "blank").join(
        status, ["file_name", "line_no"], "left"
    )
    line_hash_a = F.xxhash64(F.col("line_no"), F.col("value")).cast("decimal(38,0)")
    line_hash_b = F.xxhash64(F.col("value"), F.col("line_no"), F.lit("b")).cast("decimal(38,0)")
    per_file = outcome.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("blank").alias("n_blank"),
        F.count_if(~F.col("blank") & F.col("reason").isNull()).alias("n_posts"),
        F.count_if(~F.col("blank") & F.col("reason").isNotNull()).alias("n_rejected"),
        F.sum(line_hash_a).alias("fp_a"),
        F.sum(line_hash_b).alias("fp_b"),
    )
    same = Window.partitionBy("n_lines", "fp_a", "fp_b")
    first = F.min("file_name").over(same)
    second = F.min(F.when(F.col("file_name") != first, F.col("file_name"))).over(same)
    return per_file.select(
        "file_name",
        "n_lines",
        "n_blank",
        "n_posts",
        "n_rejected",
        F.when(F.col("file_name") == first, second).otherwise(first).alias("duplicate_of"),
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ids arrive through landing files, the feed, or both, and whether the versions agree."""
    fields = ["username", "text", "is_retweet", "hashtags", "timestamp_ms", "lang", "source", "geo_bbox"]
    files = landing_file_ingest(spark, data_dir).select(
        "id", F.lit(True).alias("in_files"), *[F.col(c).alias(f"f_{c}") for c in fields]
    )
    feed = current(spark, data_dir).select(
        "id", F.lit(True).alias("in_feed"), *[F.col(c).alias(f"m_{c}") for c in fields]
    )
    joined = files.join(feed, "id", "full_outer")
    both = F.col("in_files").isNotNull() & F.col("in_feed").isNotNull()
    route = F.when(both, "both").when(F.col("in_files").isNotNull(), "files_only").otherwise("feed_only")
    agree = F.lit(True)
    for c in fields:
        agree = agree & F.col(f"f_{c}").eqNullSafe(F.col(f"m_{c}"))
    return joined.select("id", route.alias("route"), F.when(both, agree).alias("same_content"))
