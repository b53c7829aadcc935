"""The streaming ingest: validate and enrich each micro-batch, upsert posts by id.

Every micro-batch goes through `foreachBatch`:

    classify once (kept in memory, then disk, while in use)
    -> posts    versioned rows under <table>/writer=<w>/batch=<id>/   (overwrite)
    -> rejects  raw record and reason under <rejects>/writer=<w>/batch=<id>/
    -> metrics  one row: batch id, records, posts, rejects
    -> offsets  one row per topic partition: the next offset to read

All outputs overwrite their own batch folder, so a batch replayed after
a failure (same id, same records) replaces what it wrote before: replays add
no rows.  The query's checkpoint records which offsets or files each batch
consumed, so a restart resumes after the last committed batch.  A bad
record only becomes a reject row; it never fails the batch.  Every hour or so the
small folders of finished batches are merged into one (`merging`).
"""

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlake import schemas
from postlake.operators import posts as post_ops
from postlake.operators import versions
from postlake.sources.folders import subfolders
from postlake.streaming.merging import FolderMerger, written_by

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "5 seconds"

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_input", T.LongType()),
        T.StructField("n_posts", T.LongType()),
        T.StructField("n_rejected", T.LongType()),
    ]
)
OFFSETS_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest writes; use one writer name per checkpoint."""

    table: str
    rejects: str
    metrics: str
    checkpoint: str
    offsets: str
    writer: str = "ingest"

    @classmethod
    def under(cls, root: str, writer: str = "ingest") -> "IngestPaths":
        root = root.rstrip("/")
        return cls(f"{root}/posts", f"{root}/rejects", f"{root}/metrics", f"{root}/checkpoint", f"{root}/offsets", writer)


def ingest_batch(batch: DataFrame, batch_id: int, paths: IngestPaths) -> dict:
    """Write one micro-batch's posts, rejects and metrics; return the metrics."""
    records = post_ops.classify(batch, keep_empty=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The counts ride along with the posts write instead of costing a pass of their own.
        observation = Observation(f"ingest-batch-{batch_id}")
        observed = records.observe(
            observation,
            F.count(F.lit(1)).alias("n_input"),
            F.count_if(F.col("reason").isNull()).alias("n_posts"),
            F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "empty")).alias("n_rejected"),
        )
        # Both writes are narrow (no shuffle).  A re-read copy of a record is
        # written again as an identical version or reject, which readers collapse.
        posts = versions.with_versions(observed.where(F.col("reason").isNull())).select(
            *schemas.POST_COLUMNS, *schemas.VERSION_COLUMNS
        )
        versions.write_versions(posts, paths.table, paths.writer, batch_id)
        counts = observation.get
        rejects = records.where(F.col("reason").isNotNull() & (F.col("reason") != "empty")).select(
            "value", "partition", "offset", "reason"
        )
        rejects.write.mode("overwrite").parquet(f"{paths.rejects}/writer={paths.writer}/batch={batch_id}")
        # Noted last, once the records up to there are stored.
        read_up_to = records.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
        read_up_to.write.mode("overwrite").parquet(f"{paths.offsets}/writer={paths.writer}/batch={batch_id}")
        metrics = {
            "batch_id": int(batch_id),
            "n_input": int(counts["n_input"]),
            "n_posts": int(counts["n_posts"]),
            "n_rejected": int(counts["n_rejected"]),
        }
        batch.sparkSession.createDataFrame([metrics], METRICS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{paths.metrics}/writer={paths.writer}/batch={batch_id}"
        )
        log.info("ingest batch %(batch_id)s: %(n_input)s records, %(n_posts)s posts, %(n_rejected)s rejects", metrics)
        return metrics
    finally:
        records.unpersist()


def start_ingest(
    messages: DataFrame,
    paths: IngestPaths,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
    merge_every: int = 720,
    keep_merged_seconds: float = 6 * 3600.0,
) -> StreamingQuery:
    """Start the ingest on a streaming DataFrame of messages.

    `trigger` is the processing-time interval; `available_now` instead runs
    until everything available at start has been consumed, then stops (for
    backfills and tests).  Per-batch input counts are also published as the
    observed metric `ingest_input` in the query's progress reports.

    Each time `merge_every` batches are in, their folders are merged; the old ones stay
    readable for `keep_merged_seconds`, which must outlast the longest read of the table.
    """
    merger = FolderMerger(
        {
            paths.table: versions.VERSIONED_POST_SCHEMA,
            paths.rejects: schemas.REJECT_SCHEMA,
            paths.metrics: METRICS_SCHEMA,
            paths.offsets: OFFSETS_SCHEMA,
        },
        paths.writer,
        merge_every,
        keep_merged_seconds,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, paths)
        merger.batch_written(batch.sparkSession, batch_id)

    observed = messages.observe("ingest_input", F.count(F.lit(1)).alias("n_input"))
    writer = (
        observed.writeStream.foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def _read_output(spark: SparkSession, path: str, writer: str, schema: T.StructType) -> DataFrame:
    """What one ingest has written to an output; rows may be there twice while they are merged."""
    with_writer = T.StructType([*schema.fields, T.StructField("writer", T.StringType())])
    return spark.read.schema(with_writer).parquet(path).where(written_by(writer)).select(*schema.fieldNames())


def read_metrics(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per-batch metrics written so far, one row per batch id."""
    if not subfolders(spark, paths.metrics):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return _read_output(spark, paths.metrics, paths.writer, METRICS_SCHEMA).dropDuplicates(["batch_id"])


def read_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rejected records with their reason, each (partition, offset) once."""
    return _read_output(spark, paths.rejects, paths.writer, schemas.REJECT_SCHEMA).dropDuplicates(post_ops.DELIVERY_KEY)


def read_progress(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per topic partition: the next offset to read, and the distinct records stored and rejected so far."""
    logged = _read_output(spark, paths.offsets, paths.writer, OFFSETS_SCHEMA)
    stored = versions.read_versions(spark, paths.table).select(
        F.col("version_partition").alias("partition"), F.col("version_offset").alias("offset")
    )
    posts = stored.distinct().groupBy("partition").agg(F.count(F.lit(1)).alias("n_posts"))
    rejects = read_rejects(spark, paths).groupBy("partition").agg(F.count(F.lit(1)).alias("n_rejected"))
    return (
        logged.groupBy("partition")
        .agg(F.max("next_offset").alias("next_offset"))
        .join(posts, "partition", "left")
        .join(rejects, "partition", "left")
        .select("partition", "next_offset", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_posts", "n_rejected")])
    )
