"""Audits of the consumed feed itself: positions, gaps, skew, redeliveries and quality.

None of these jobs shuffles the feed by topic partition: a partition can hold
a large share of all records, so per-partition answers are built from
aggregations (partial before the shuffle) and from joins keyed on
(partition, offset), which spread evenly.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.operators import posts as post_ops
from postlake.sources.tables import read_messages

# DuckDB statement of what offset_gaps returns, over a view named post_messages.
OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM post_messages),
n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM o)
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS n_missing
FROM n
WHERE nxt - "offset" > 1
"""

# DuckDB statement of what partition_skew returns, over a view named post_messages.
PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key FROM post_messages),
t AS (SELECT "partition", count(*) AS n_records, count(DISTINCT key) AS n_keys FROM r GROUP BY 1),
k AS (SELECT "partition", key, count(*) AS n FROM r WHERE key IS NOT NULL GROUP BY 1, 2),
top AS (
  SELECT "partition", key AS top_key, n,
         row_number() OVER (PARTITION BY "partition" ORDER BY n DESC, key) AS rk
  FROM k
)
SELECT t."partition", n_records, n_keys, top_key, CAST(top.n AS DOUBLE) / n_records AS top_key_share
FROM t LEFT JOIN top ON t."partition" = top."partition" AND top.rk = 1
"""

REASON_COLUMNS = {
    "blank": "n_blank",
    "malformed": "n_malformed",
    "missing_data": "n_missing_data",
    "missing_id": "n_missing_id",
    "bad_created_at": "n_bad_created_at",
}


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's offset range.

    A gap starts after a present offset whose successor is absent, and ends
    before a present offset whose predecessor is absent.  Both are found by
    anti-joins on (partition, offset); only the few gap boundaries are then
    ordered per partition to pair starts with ends.
    """
    present = read_messages(spark, data_dir).select("partition", "offset").distinct()
    bounds = present.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    after = present.select("partition", (F.col("offset") + 1).alias("offset"))
    before = present.select("partition", (F.col("offset") - 1).alias("offset"))
    starts = (
        after.join(present, ["partition", "offset"], "left_anti")
        .join(bounds, "partition")
        .where(F.col("offset") < F.col("hi"))
        .select("partition", F.col("offset").alias("gap_start"))
    )
    ends = (
        before.join(present, ["partition", "offset"], "left_anti")
        .join(bounds, "partition")
        .where(F.col("offset") > F.col("lo"))
        .select("partition", F.col("offset").alias("gap_end"))
    )
    w_start = Window.partitionBy("partition").orderBy("gap_start")
    w_end = Window.partitionBy("partition").orderBy("gap_end")
    return (
        starts.withColumn("n", F.row_number().over(w_start))
        .join(ends.withColumn("n", F.row_number().over(w_end)), ["partition", "n"])
        .select(
            "partition",
            "gap_start",
            "gap_end",
            (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing"),
        )
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: distinct records, distinct keys, the busiest key and its share."""
    records = read_messages(spark, data_dir).select("partition", "offset", "key").dropDuplicates(
        ["partition", "offset"]
    )
    totals = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("key").alias("n_keys")
    )
    per_key = records.where(F.col("key").isNotNull()).groupBy("partition", "key").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Busiest key: most records, ties to the smallest key.
    top = per_key.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("partition").orderBy(F.col("n").desc(), F.col("key")))
    ).where("_rank = 1").select("partition", F.col("key").alias("top_key"), F.col("n").alias("top_n"))
    return totals.join(top, "partition", "left").select(
        "partition",
        "n_records",
        "n_keys",
        "top_key",
        (F.col("top_n").cast("double") / F.col("n_records")).alias("top_key_share"),
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once: deliveries, distinct message versions and re-read rows."""
    deliveries = post_ops.valid_deliveries(read_messages(spark, data_dir)).select(
        "id", "partition", "offset", F.sha2("value", 256).alias("value"), "timestamp"
    )
    per_record = deliveries.groupBy("id", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.first("value").alias("value"), F.min("timestamp").alias("timestamp")
    )
    return (
        per_record.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.count_distinct("value").alias("n_versions"),
            F.sum(F.col("copies") - 1).alias("n_reread"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .where(F.col("n_deliveries") > 1)
    )


def reject_rate_per_window(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Feed quality per window of arrival time: records, empties, rejects by reason, posts."""
    records = post_ops.classify(read_messages(spark, data_dir), keep_empty=True).select(
        "partition", "offset", "timestamp", "reason"
    ).dropDuplicates(["partition", "offset"])
    window_start = F.window("timestamp", f"{minutes} minutes").getField("start")
    counts = [F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("reason") == "empty").alias("n_empty")]
    counts += [F.count_if(F.col("reason") == r).alias(c) for r, c in REASON_COLUMNS.items()]
    counts.append(F.count_if(F.col("reason").isNull()).alias("n_posts"))
    return records.groupBy(window_start.alias("window_start")).agg(*counts)
