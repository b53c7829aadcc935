"""Streaming jobs over a data folder's message table, run until caught up.

Each job reads `post_messages` as a file stream (the offline stand-in for the
topic), runs its query with an available-now trigger into a fresh folder
under the shared checkpoint folder, and returns what it wrote as a batch
DataFrame.  Production deployments start the same queries on
`read_kafka_messages` with a processing-time trigger.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.operators import posts as post_ops
from postlake.operators import versions
from postlake.session import new_work_dir
from postlake.sources.stream import read_file_messages
from postlake.sources.tables import table_path
from postlake.streaming import batch_log, ingest, windows

STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern, the path stands for a single file as well as for a folder of part files.
    return read_file_messages(spark, f"{table_path(data_dir, 'post_messages')[:-1]}[t]")


def _run_ingest(spark: SparkSession, data_dir: str, name: str) -> ingest.IngestPaths:
    paths = ingest.IngestPaths.under(new_work_dir(spark, name))
    query = ingest.start_ingest(_messages(spark, data_dir), paths, available_now=True)
    query.awaitTermination()
    return paths


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the posts table; the result is the table's current rows."""
    paths = _run_ingest(spark, data_dir, "stream_ingest")
    return versions.scan_posts(spark, paths.table)


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch progress of the streaming ingest: records, posts and rejects."""
    paths = _run_ingest(spark, data_dir, "batch_metrics")
    return ingest.read_metrics(spark, paths)


def _logged(spark: SparkSession, rows: DataFrame, out: str, key: list[str]) -> DataFrame:
    """Run a stream into the log under `out` until caught up, and read the log."""
    batch_log.start_log(rows, f"{out}/log", f"{out}/checkpoint", key).awaitTermination()
    return batch_log.read_log(spark, f"{out}/log", rows.schema, key)


def message_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, start_at: str | None = None) -> DataFrame:
    """Records of the topic as text with partition and offset; re-read copies delivered once.

    With an `out_dir` used before, the stream resumes from its checkpoint and adds only new
    records.  `start_at`, a timestamp, leaves out records that the broker appended earlier.
    """
    records = _messages(spark, data_dir)
    if start_at is not None:
        records = records.where(F.col("timestamp") >= F.lit(start_at).cast("timestamp"))
    out = (out_dir or new_work_dir(spark, "message_stream")).rstrip("/")
    return _logged(spark, records.select("value", "partition", "offset"), out, post_ops.DELIVERY_KEY)


def windowed_hashtag_trends(spark: SparkSession, data_dir: str, k: int = 10, lateness_minutes: int = 10) -> DataFrame:
    """Top k hashtags of each UTC hour of creation, counting deliveries up to the lateness limit."""
    keys = windows.hashtag_keys(_messages(spark, data_dir), lateness_minutes)
    logged = _logged(spark, keys, new_work_dir(spark, "hashtag_trends"), keys.columns)
    return windows.top_k_per_window(logged, "tag", k)


def sliding_language_counts(spark: SparkSession, data_dir: str, lateness_minutes: int = 10) -> DataFrame:
    """Distinct posts per language in one-hour windows sliding every 15 minutes."""
    keys = windows.language_keys(_messages(spark, data_dir), lateness_minutes)
    logged = _logged(spark, keys, new_work_dir(spark, "language_counts"), keys.columns)
    return logged.groupBy("window_start", "window_end", "lang").agg(F.count(F.lit(1)).alias("n_posts"))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each id at its earliest delivery, with its number of deliveries; `deliveries` has no copies."""
    same_id = Window.partitionBy("id")
    ranked = deliveries.select(
        "*",
        F.row_number().over(same_id.orderBy("timestamp", "partition", "offset")).alias("place"),
        F.count(F.lit(1)).over(same_id).alias("n_deliveries"),
    )
    return ranked.where(F.col("place") == 1).select(
        "id",
        F.col("partition").alias("first_partition"),
        F.col("offset").alias("first_offset"),
        F.col("timestamp").alias("first_arrival"),
        "author_id",
        "text",
        "n_deliveries",
    )


def _first_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What both the table of first deliveries and the notifications hold of each valid record."""
    return post_ops.valid_deliveries(_messages(spark, data_dir)).select(
        "id", "partition", "offset", "timestamp", "author_id", "text"
    )


def notify_new_posts(spark: SparkSession, data_dir: str, out: str) -> StreamingQuery:
    """Write each post id under `notifications` in `out` when it is first read, and never again.

    The ids notified so far are the stream's state.  They lie on the executors' disks, with
    their changes in the checkpoint, so a batch looks up its own ids only.
    """
    # In a session of its own, so that other streams keep their state as they do.
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_ON_DISK)
    new = _first_columns(own, data_dir).dropDuplicates(["id"])
    return batch_log.start_log(new, f"{out}/notifications", f"{out}/notified", ["id"])


def first_seen_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each post id once, at its earliest valid delivery; new ids are notified as they come in.

    The stream logs every valid delivery; which one came first is decided when the log is
    read, so an earlier delivery in a later batch still counts.  With an `out_dir` used
    before, both the log and the notifications go on from where they stopped.
    """
    out = (out_dir or new_work_dir(spark, "first_seen_posts")).rstrip("/")
    notifying = notify_new_posts(spark, data_dir, out)
    first = first_deliveries(_logged(spark, _first_columns(spark, data_dir), out, post_ops.DELIVERY_KEY))
    notifying.awaitTermination()
    return first
