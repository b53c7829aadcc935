"""Streaming ingest of JSON-lines files dropped in a landing folder.

The file stream source lists the folder on every trigger and hands each new
file to exactly one micro-batch; the set of files already processed lives in
the query's checkpoint, so a restart never reads a file twice.  Every batch
writes, overwriting only its own folders:

    posts    post rows with their file name and line number (the version)
    rejects  file name, line number, raw line and reason

The current posts are, per id, the line with the greatest (file name, line
number).  A file dropped twice under another name yields identical rows.
"""

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlake import schemas
from postlake.operators.versions import latest_per_key
from postlake.plans.landing_jobs import classify_lines
from postlake.sources.landing import read_landing_stream
from postlake.streaming.ingest import IngestPaths

LANDING_POST_SCHEMA = T.StructType(
    schemas.POST_SCHEMA.fields + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)
LANDING_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def ingest_landing_batch(lines: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Validate and enrich one batch of landing lines; write posts and rejects."""
    records = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records.where(F.col("reason").isNull()).select(*LANDING_POST_SCHEMA.fieldNames()).write.mode(
            "overwrite"
        ).parquet(f"{paths.table}/writer={paths.writer}/batch={batch_id}")
        records.where(F.col("reason").isNotNull()).select(*LANDING_REJECT_SCHEMA.fieldNames()).write.mode(
            "overwrite"
        ).parquet(f"{paths.rejects}/writer={paths.writer}/batch={batch_id}")
    finally:
        records.unpersist()


def start_landing_ingest(
    spark: SparkSession,
    folder: str,
    paths: IngestPaths,
    available_now: bool = False,
    trigger: str = "5 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting new `*.jsonl` files of `folder`; returns the running query."""
    lines = read_landing_stream(spark, folder, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: ingest_landing_batch(df, batch_id, paths)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_landing_posts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Current posts of the landing table: per id, the line with the greatest (file, line)."""
    try:
        rows = spark.read.schema(LANDING_POST_SCHEMA).parquet(f"{paths.table}/writer={paths.writer}")
    except AnalysisException:
        rows = spark.createDataFrame([], LANDING_POST_SCHEMA)
    order = [F.col("file_name").desc(), F.col("line_no").desc()]
    return latest_per_key(rows.select(*LANDING_POST_SCHEMA.fieldNames()), ["id"], order).select(*schemas.POST_COLUMNS)


def read_landing_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rejected landing lines with file name, line number, raw line and reason."""
    rejects = spark.read.schema(LANDING_REJECT_SCHEMA).parquet(f"{paths.rejects}/writer={paths.writer}")
    return rejects.select(*LANDING_REJECT_SCHEMA.fieldNames())
