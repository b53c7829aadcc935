"""Subjects that people post about, learned from the texts of current posts.

A subject is a distribution over words, and a post a mixture of subjects: latent Dirichlet
allocation, by Spark ML.  Links, mentions and the retweet prefix are left out, and so are
words that very many posts hold, which tell no subjects apart.  A retweet is learned from
like any other post: what is passed on often is what people talk about.
"""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions import text
from postlake.plans.post_reports import current
from postlake.session import checkpoint_root

N_TOPICS = 12
LEADING_WORDS = 8
#: Words in the model, the most frequent ones first.
VOCABULARY = 1 << 15
#: Posts that a word must be in, and the share of posts beyond which it says nothing.
MIN_POSTS = 3
MAX_SHARE = 0.25
#: Passes of the learner, each over this share of the posts.
PASSES = 40
SHARE_PER_PASS = 0.2

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("topic", T.IntegerType()),
        T.StructField("share", T.DoubleType()),
        T.StructField("leading_words", T.ArrayType(T.StringType())),
    ]
)


def subject_words(body: F.Column) -> F.Column:
    """Lower-cased words of three letters and more; hashtags count as words, links and mentions don't."""
    plain = F.regexp_replace(text.fold_case(F.coalesce(body, F.lit(""))), r"https?://\S+|@\S+", " ")
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{M}]{3,}"), F.lit(0))


def assign_topics(posts: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """(id, topic, share, leading_words): the main topic of each post and how much of the post it makes up.

    A post without any word of the model has no topic; topic and share are null.
    """
    checkpoint_root(posts.sparkSession)
    # Read by the vocabulary, by every pass and by the assignment.
    words = posts.select("id", subject_words(F.col("text")).alias("words")).checkpoint(eager=True)
    n_posts = words.count()
    per_word = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    telling = per_word.where((F.col("n") >= MIN_POSTS) & (F.col("n") <= MAX_SHARE * n_posts))
    names = [r["word"] for r in telling.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()]
    if not names:
        return words.select("id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields[1:]])
    counted = CountVectorizerModel.from_vocabulary(names, "words", "counts").transform(words).select("id", "counts")
    lda = LDA(k=n_topics, featuresCol="counts", maxIter=PASSES, subsamplingRate=SHARE_PER_PASS, optimizeDocConcentration=True, seed=1)
    model = lda.fit(counted)
    shares = vector_to_array("topicDistribution")
    # Posts without a known word get a share of 0 in every topic.
    mixed = model.transform(counted).select("id", shares.alias("shares"))
    share = F.when(F.array_max("shares") > 0, F.array_max("shares"))
    main = mixed.select("id", (F.array_position("shares", share) - 1).cast("int").alias("topic"), share.alias("share"))
    leading = [(r["topic"], [names[i] for i in r["termIndices"]]) for r in model.describeTopics(LEADING_WORDS).collect()]
    described = posts.sparkSession.createDataFrame(leading, "topic int, leading_words array<string>")
    return main.join(F.broadcast(described), "topic", "left").select(*TOPIC_SCHEMA.fieldNames())  # n_topics rows


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main topic of every current post, with the topic's leading words."""
    return assign_topics(current(spark, data_dir))
