"""The message stream: the post topic from Kafka, or the same records from files offline.

Both sources yield the declared message columns (key, value, topic,
partition, offset, timestamp) with the value as text; the key is carried but
never used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import schemas


def read_kafka_messages(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to `topic`.

    `starting_offsets` ('latest', 'earliest' or a per-partition JSON map, see
    `starting_offsets_json`) applies only on a first start; afterwards the
    query's checkpoint decides where to resume.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def read_file_messages(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records stored as Parquet files with the message columns, read as a stream of new files.

    `folder` is watched for new files; `file_glob` restricts which file names count.
    """
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def starting_offsets_json(resume_points: DataFrame) -> str:
    """Kafka `startingOffsets` JSON from rows (topic, partition, resume_at).

    The input holds one row per topic partition, so collecting it is bounded
    by the topic's configuration, not by the data volume.
    """
    import json

    spec: dict[str, dict[str, int]] = {}
    for row in resume_points.select("topic", "partition", "resume_at").collect():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["resume_at"])
    return json.dumps(spec, sort_keys=True)
