"""The retweet graph: who retweets whom, the most retweeted accounts, communities and influence.

An edge runs from a retweet's author username to the account named by the
retweet's first mention ('RT @name: ...' gives 'name').
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions import text
from postlake.operators import graph
from postlake.plans.post_reports import current


def edges_from_posts(posts: DataFrame) -> DataFrame:
    """Retweet counts per (username, target); self-retweets are kept."""
    target = text.first_mention(F.col("text"))
    return (
        posts.where(F.col("is_retweet") & F.col("username").isNotNull())
        .select("username", target.alias("target"))
        .where(F.col("target").isNotNull() & (F.col("target") != ""))
        .groupBy("username", "target")
        .agg(F.count(F.lit(1)).alias("n_retweets"))
    )


def retweet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current retweets counted from each retweeting username to each retweeted name."""
    return edges_from_posts(current(spark, data_dir))


def most_retweeted_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Accounts by retweets received, with the number of distinct retweeting users."""
    per_target = (
        edges_from_posts(current(spark, data_dir))
        .groupBy("target")
        .agg(F.sum("n_retweets").alias("n_retweets"), F.count(F.lit(1)).alias("n_retweeters"))
    )
    return per_target.orderBy(F.col("n_retweets").desc(), F.col("target").asc()).limit(k)


def retweet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of the retweet graph, direction ignored."""
    edges = edges_from_posts(current(spark, data_dir))
    labels = graph.connected_components(edges, src="username", dst="target")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("username"), F.col("label").alias("component"), "component_size"
    )


def retweet_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every account over the retweet graph weighted by retweet counts."""
    edges = edges_from_posts(current(spark, data_dir))
    return graph.pagerank(edges, src="username", dst="target", weight="n_retweets", damping=damping)


def retweet_pagerank_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k accounts of highest PageRank, with their position.

    Ranks equal in six significant digits tie, whatever the order of their sums; ties go by name.
    """
    compared = F.format_string("%.5e", "rank").cast("double").desc()
    top = retweet_pagerank(spark, data_dir).orderBy(compared, "username").limit(k)
    return top.select(F.row_number().over(Window.orderBy(compared, "username")).alias("pos"), "username", "rank")
