"""A stream kept as a log: the rows of each micro-batch in a folder of their own.

A batch replayed after a failure overwrites its own folder, and reading removes rows that
several batches hold.  So what a log says depends neither on how the records were split
into batches nor on their order, and no state has to be kept between batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = "5 seconds"


def start_log(rows: DataFrame, path: str, checkpoint: str, key: list[str], available_now: bool = True) -> StreamingQuery:
    """Write a stream to the log at `path`, one row for each `key` in a batch, until caught up or stopped."""
    # An empty first folder lets readers begin before the first batch is in.
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("ignore").parquet(f"{path}/batch=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(key).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=DEFAULT_TRIGGER)
    return writer.start()


def read_log(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The rows logged so far, one for each `key`."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames()).dropDuplicates(key)
