"""Full-text search over current posts, ranked by BM25."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.plans.keyword_index import WORD
from postlake.plans.post_reports import current
from postlake.session import checkpoint_root

#: How fast further uses of a word stop to count, and how much long posts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def _words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def search(posts: DataFrame, query: str) -> DataFrame:
    """(id, text, score) of posts that hold a word of the query, best match first.

    Words are those of the keyword index, so case doesn't matter.  `posts` is read twice: for
    how common the words are, and for the matches.  Posts without a text don't count.
    """
    spark = posts.sparkSession
    asked = sorted(set(spark.range(1).select(_words(F.lit(query))).first()[0]))
    words = F.col("words")
    uses = F.array(*[F.size(words) - F.size(F.array_remove(words, word)) for word in asked]).cast("array<int>")
    counted = posts.where(F.col("text").isNotNull()).select("id", "text", _words(F.col("text")).alias("words"))
    counted = counted.select("id", "text", F.size(words).alias("length"), uses.alias("uses"))
    holding = [F.count_if(F.get("uses", i) > 0) for i in range(len(asked))]
    n_posts, mean_length, *n_holding = counted.agg(F.count(F.lit(1)), F.avg("length"), *holding).first()
    long = F.col("length") / F.lit(mean_length or 1.0)
    score = F.lit(0.0)
    for i, n in enumerate(n_holding):
        used = F.get("uses", i)
        rarity = F.log(F.lit(1 + (n_posts - n + 0.5) / (n + 0.5)))
        damped = used + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * long)
        score += rarity * (SATURATION + 1) * used / damped
    matches = counted.where(F.exists("uses", lambda n: n > 0))
    return matches.select("id", "text", score.alias("score")).orderBy(F.desc("score"))


def search_posts(spark: SparkSession, data_dir: str, query: str = "BreakingWire MarketPulse") -> DataFrame:
    """Current posts that hold a word of the query, best match first."""
    checkpoint_root(spark)
    return search(current(spark, data_dir).select("id", "text").checkpoint(eager=True), query)
