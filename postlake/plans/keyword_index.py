"""An index from words to the posts that hold them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.plans.post_reports import current
from postlake.session import new_work_dir

#: Letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"


def post_words(posts: DataFrame) -> DataFrame:
    """Every lower-cased word of every post once, with the number of its uses there."""
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower)
    return posts.select(F.explode(words).alias("word"), "id").groupBy("word", "id").agg(F.count(F.lit(1)).alias("n_uses"))


def write_index(posts: DataFrame, path: str) -> None:
    """Write the index in the order of its words, so that files and row groups hold narrow ranges.

    Ranges go by word and post: a word that most posts hold spreads over several tasks.
    """
    post_words(posts).repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(path)


def posts_with(index: DataFrame, word: str) -> DataFrame:
    """Posts that hold a word, in any case; the scan skips files and row groups of other words."""
    return index.where(F.col("word") == F.lower(F.lit(word))).select("id", "n_uses")


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word index of the current posts and read it back whole."""
    path = f"{new_work_dir(spark, 'keyword_index')}/words"
    write_index(current(spark, data_dir), path)
    return spark.read.schema("word string, id string, n_uses bigint").parquet(path)
