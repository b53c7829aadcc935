"""Posts out of rejected messages whose fault can be mended without guessing.

Three faults are mended: a byte-order mark before the message, several messages sent as one
JSON array, and included places of the wrong type, which then count as absent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import schemas
from postlake.operators import posts as post_ops
from postlake.operators import versions
from postlake.session import checkpoint_root, new_work_dir
from postlake.sources.tables import read_messages

_POSITION = ["partition", "offset", "timestamp"]


def single_messages(records: DataFrame) -> DataFrame:
    """Each message of each record, with its place `pos` in the record's array, from 1.

    A record that isn't an array, or is an empty one, is one message.
    """
    value = F.regexp_replace("value", r"^\x{FEFF}", "")
    framed = F.concat(F.lit('{"values":['), value, F.lit(",null]}"))
    texts = F.from_json(framed, f"values array<array<string>>, {schemas.CORRUPT_FIELD} string", post_ops.JSON_OPTIONS)
    kinds = F.from_json(framed, "values array<array<variant>>")
    read = records.select(*_POSITION, value.alias("value"), texts.alias("texts"), F.get("texts.values", 0).alias("parts"), F.get(kinds["values"], 0).alias("kinds"))
    is_array = F.col(f"texts.{schemas.CORRUPT_FIELD}").isNull() & (F.size("texts.values") == 2) & F.get("texts.values", 1).isNull() & (F.size("parts") > 0)
    # A text inside the array is no message, even if it reads like one.
    own = F.transform("parts", lambda part, i: F.when(F.schema_of_variant(F.get("kinds", i)) == "STRING", F.lit('""')).otherwise(F.coalesce(part, F.lit("null"))))
    parts = F.when(is_array, own).otherwise(F.array("value"))
    return read.select(*_POSITION, F.posexplode(parts).alias("pos", "value")).withColumn("pos", F.col("pos") + 1)


def mended(records: DataFrame) -> DataFrame:
    """Every message of the rejected records as `classify` gives it, places left out where they don't fit."""
    messages = single_messages(records)
    read = post_ops.classify(messages)
    still = F.coalesce(F.col("reason") == "malformed", F.lit(False))
    placeless = post_ops.classify(read.where(still).select(*messages.columns), read_places=False)
    return read.where(~still).unionByName(placeless)


def recover_rejects(
    spark: SparkSession, data_dir: str, table_path: str | None = None, rejects_path: str | None = None
) -> DataFrame:
    """Write mended posts to the posts table, and what is still rejected to a new reject table.

    A post takes its record's place in the order of writes, so newer versions stay in force;
    `is_current` tells whether it is its id's last write.  Without `table_path` the posts table
    is first built from the feed.  Running the job again replaces what it wrote before.
    """
    checkpoint_root(spark)
    messages = read_messages(spark, data_dir)
    table = table_path or f"{new_work_dir(spark, 'recover_rejects')}/posts"
    if table_path is None:
        versions.write_versions(versions.with_versions(post_ops.valid_deliveries(messages)), table, "feed", 0)
    rejects = post_ops.classify(messages).where("reason IS NOT NULL").select(*_POSITION, "value", "reason")
    rejects = rejects.dropDuplicates(post_ops.DELIVERY_KEY).checkpoint(eager=True)
    found = mended(rejects.where("reason = 'malformed'").drop("reason")).checkpoint(eager=True)
    posts = found.where("reason IS NULL")

    columns = ["value", "partition", "offset", "reason"]
    left = rejects.where("reason != 'malformed'").select(*columns).union(found.where("reason IS NOT NULL").select(*columns))
    left.write.mode("overwrite").parquet(f"{rejects_path or new_work_dir(spark, 'recover_rejects')}/writer=recovery/batch=0")

    # Of several messages of a record about one post, the last one counts.
    last = posts.groupBy("id", *_POSITION).agg(F.max("pos").alias("pos"))
    written = posts.join(last, ["id", *_POSITION, "pos"], "left_semi")
    versions.write_versions(versions.with_versions(written), table, "recovery", 0)
    current = versions.scan_posts(spark, table, with_version_columns=True)
    current = current.select("id", F.col("version_partition").alias("partition"), F.col("version_offset").alias("offset"))
    in_force = last.join(current, ["id", "partition", "offset"], "left_semi").select("id", "partition", "offset", "pos", F.lit(True).alias("in_force"))
    return posts.join(in_force, ["id", "partition", "offset", "pos"], "left").select(
        "partition", "offset", "pos", *schemas.POST_COLUMNS, F.coalesce("in_force", F.lit(False)).alias("is_current")
    )
