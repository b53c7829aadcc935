"""A change log of the posts table, for readers that follow it, such as search indexes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import schemas
from postlake.operators import posts as post_ops
from postlake.operators.sequences import previous_rows
from postlake.session import new_work_dir
from postlake.sources.tables import read_messages

LOG_ORDER = ["written_at", "partition", "offset"]


def changes(messages: DataFrame) -> DataFrame:
    """Every write that adds a post or changes one, with the names of the columns that differ.

    Writes count in the order of arrival.  One that leaves its post as it was has no row.
    """
    writes = post_ops.valid_deliveries(messages).dropDuplicates(post_ops.DELIVERY_KEY)
    writes = writes.select("partition", "offset", F.col("timestamp").alias("written_at"), *schemas.POST_COLUMNS)
    fields = [c for c in schemas.POST_COLUMNS if c != "id"]
    compared = previous_rows(writes, "id", LOG_ORDER, fields)
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("previous").getField(c)), F.lit(c)) for c in fields])
    )
    is_new = F.col("previous").isNull()
    found = compared.select(
        "partition",
        "offset",
        "written_at",
        F.when(is_new, "new").otherwise("changed").alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(differing).alias("changed_fields"),
        *schemas.POST_COLUMNS,
    )
    return found.where((F.col("change") == "new") | (F.size("changed_fields") > 0))


def changes_after(log: DataFrame, written_at: datetime, partition: int, offset: int) -> DataFrame:
    """What the log holds after the change at this position; older files are skipped."""
    later = F.struct(*LOG_ORDER) > F.struct(F.lit(written_at), F.lit(partition), F.lit(offset).cast("bigint"))
    return log.where((F.col("written_at") >= F.lit(written_at)) & later)


def post_changes(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Write the change log in the order of its writes, and read it back whole."""
    path = log_path or f"{new_work_dir(spark, 'post_changes')}/log"
    log = changes(read_messages(spark, data_dir))
    log.repartitionByRange(*LOG_ORDER).sortWithinPartitions(*LOG_ORDER).write.parquet(path)
    return spark.read.schema(log.schema).parquet(path)
