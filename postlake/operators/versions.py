"""The posts table: versioned post rows on plain Parquet, read as one current row per id.

Writes never update in place.  Every batch of posts is written with its
version columns (arrival time, partition, offset) under its own folder
`<table>/writer=<name>/batch=<n>/`, overwriting only that folder, so a
replayed micro-batch replaces its own output and repeating a write changes
nothing.  A read keeps, per id, the version with the greatest
(version_time, version_partition, version_offset): the last write wins and
replaces every field, even with nulls, whatever the post's creation time.

Compaction writes the current rows to a new base beside the table, and then a
snapshot: which base counts from now on, and the last batch of each writer that
it holds.  A read merges that base with the later batches only.  An id that no
later batch has is current as the base holds it, so only the others are ranked,
and with few later rows the base is neither sorted nor shuffled.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake import schemas
from postlake.operators import posts as post_ops
from postlake.sources import folders

VERSIONED_POST_SCHEMA = T.StructType(schemas.POST_SCHEMA.fields + schemas.VERSION_SCHEMA.fields)
_TABLE_SCHEMA = T.StructType(
    VERSIONED_POST_SCHEMA.fields
    + [T.StructField("writer", T.StringType()), T.StructField("batch", T.LongType())]
)

_COLUMNS = ", ".join(VERSIONED_POST_SCHEMA.fieldNames())

# Current rows, from a compacted base and the versions written later.
MERGE_ON_READ_SQL = f"""
SELECT {_COLUMNS} FROM {{base}} AS kept LEFT ANTI JOIN {{later}} AS newer ON kept.id = newer.id
UNION ALL
SELECT {_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY version_time DESC NULLS LAST, version_partition DESC NULLS LAST, version_offset DESC NULLS LAST
  ) AS version_rank
  FROM (
    SELECT {_COLUMNS} FROM {{later}}
    UNION ALL
    SELECT {_COLUMNS} FROM {{base}} AS held LEFT SEMI JOIN {{later}} AS newer ON held.id = newer.id
  )
)
WHERE version_rank = 1
"""


@dataclass(frozen=True)
class Snapshot:
    """What a table consists of: a base, if any, and the last batch of each writer that it holds."""

    number: int = 0
    base: str | None = None
    held: dict[str, int] = field(default_factory=dict)


SNAPSHOT_SCHEMA = "base string, held map<string, bigint>"


def version_order() -> list:
    """Newest version first: greatest arrival time, then partition, then offset."""
    return [F.col(c).desc() for c in schemas.VERSION_COLUMNS]


def with_versions(deliveries: DataFrame) -> DataFrame:
    """Attach the write position of each delivery: arrival time, partition, offset."""
    return deliveries.withColumns(
        {
            "version_time": F.col("timestamp"),
            "version_partition": F.col("partition"),
            "version_offset": F.col("offset"),
        }
    )


def latest_per_key(rows: DataFrame, key: list[str], order: list) -> DataFrame:
    """The first row per key in `order`.

    `row_number() = 1` lets Spark insert a partial per-task limit before the
    shuffle, so a key with very many versions sends one row per task, and the
    scan below stays pruned to the columns the caller uses.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def latest_versions(versioned_posts: DataFrame) -> DataFrame:
    """One row per id: its greatest version."""
    return latest_per_key(versioned_posts, ["id"], version_order())


def current_posts(messages: DataFrame, with_version_columns: bool = False) -> DataFrame:
    """Current posts of a feed: the latest valid delivery of every id.

    Equal to writing every valid delivery with `write_versions` and reading the
    table with `scan_posts`, without materialising the versions.
    """
    versioned = with_versions(post_ops.valid_deliveries(messages))
    columns = schemas.POST_COLUMNS + (schemas.VERSION_COLUMNS if with_version_columns else [])
    return latest_versions(versioned.select(*schemas.POST_COLUMNS, *schemas.VERSION_COLUMNS)).select(*columns)


def current_posts_with(messages: DataFrame, fields: Callable[[Column], Column], columns: list[str]) -> DataFrame:
    """Columns of current posts, and `envelope`: what `fields` takes from the message each comes from.

    `fields` gets the message as a variant.  Only what it returns is shuffled, not the message.
    """
    taken = F.get(F.transform(F.array(F.try_parse_json("value")), fields), 0)
    versioned = with_versions(post_ops.valid_deliveries(messages)).withColumn("envelope", taken)
    kept = list(dict.fromkeys(["id", *columns]))
    return latest_versions(versioned.select(*kept, "envelope", *schemas.VERSION_COLUMNS)).select(*columns, "envelope")


def write_versions(versioned_posts: DataFrame, table_path: str, writer: str, batch_id: int) -> str:
    """Write one batch of versions; overwrites only this writer's batch folder."""
    path = f"{table_path.rstrip('/')}/writer={writer}/batch={int(batch_id)}"
    versioned_posts.select(*[f.name for f in VERSIONED_POST_SCHEMA.fields]).write.mode(
        "overwrite"
    ).parquet(path)
    return path


def bases_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}-bases"


def snapshots_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}-snapshots"


def latest_snapshot(spark: SparkSession, table_path: str) -> Snapshot:
    """What the last finished compaction noted; one row."""
    finished = [path for path in folders.subfolders(spark, snapshots_path(table_path)) if folders.is_finished(spark, path)]
    if not finished:
        return Snapshot()
    number, path = max((int(path.rsplit("=", 1)[1]), path) for path in finished)
    noted = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).first()
    return Snapshot(number, noted["base"], noted["held"])


def _batch_folders(spark: SparkSession, table_path: str) -> dict[str, tuple[str, int]]:
    """Writer and number of each batch folder of a table."""
    found = {}
    for writer in folders.subfolders(spark, table_path.rstrip("/")):
        for batch in folders.subfolders(spark, writer):
            found[batch] = (writer.rsplit("writer=", 1)[1], int(batch.rsplit("batch=", 1)[1]))
    return found


def read_versions(
    spark: SparkSession, table_path: str, with_writer: bool = False, after: dict[str, int] | None = None
) -> DataFrame:
    """Every stored version; an empty table gives zero rows with the declared columns.

    `after` names the last batch to leave out for each writer.  The others are read by their
    own paths, so Spark knows how little they hold and can send them to every executor.
    """
    table, after = table_path.rstrip("/"), after or {}
    wanted = [path for path, (writer, batch) in _batch_folders(spark, table).items() if batch > after.get(writer, batch - 1)]
    if wanted:
        rows = spark.read.schema(_TABLE_SCHEMA).option("basePath", table).parquet(*wanted)
    else:
        rows = spark.createDataFrame([], _TABLE_SCHEMA)
    return rows.select(*VERSIONED_POST_SCHEMA.fieldNames(), *(["writer", "batch"] if with_writer else []))


def read_base(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows that the last compaction found current, with their version columns."""
    base = latest_snapshot(spark, table_path).base
    if base is None:
        return spark.createDataFrame([], VERSIONED_POST_SCHEMA)
    return spark.read.schema(VERSIONED_POST_SCHEMA).parquet(f"{bases_path(table_path)}/base={base}")


def scan_posts(spark: SparkSession, table_path: str, with_version_columns: bool = False) -> DataFrame:
    """The whole table as one current row per id.

    Filters that a caller adds apply after the latest version is chosen, so an
    older version never reappears.
    """
    snapshot = latest_snapshot(spark, table_path)
    later = read_versions(spark, table_path, after=snapshot.held)
    if snapshot.base is None:
        current = latest_versions(later)
    else:
        base = spark.read.schema(VERSIONED_POST_SCHEMA).parquet(f"{bases_path(table_path)}/base={snapshot.base}")
        current = spark.sql(MERGE_ON_READ_SQL, base=base, later=later)
    return current.select(*schemas.POST_COLUMNS, *(schemas.VERSION_COLUMNS if with_version_columns else []))


def start_snapshots(spark: SparkSession, table_path: str) -> None:
    """Note that a table has an empty base, unless it has a snapshot already."""
    if latest_snapshot(spark, table_path).base is None:
        _note(spark, table_path, spark.createDataFrame([], VERSIONED_POST_SCHEMA), Snapshot(0, _new_base()))


def _new_base() -> str:
    # The letter keeps Spark from reading the name of the folder as a number.
    return f"b{uuid.uuid4().hex}"


def _note(spark: SparkSession, table_path: str, rows: DataFrame, snapshot: Snapshot) -> None:
    rows.write.parquet(f"{bases_path(table_path)}/base={snapshot.base}")
    noted = spark.createDataFrame([(snapshot.base, snapshot.held)], SNAPSHOT_SCHEMA).coalesce(1)
    noted.write.parquet(f"{snapshots_path(table_path)}/snapshot={snapshot.number}")


def compact(spark: SparkSession, table_path: str) -> Snapshot:
    """Write the current rows as a new base, and then the snapshot that makes readers use it.

    Nothing is removed: reads that began before go on with what they had.  Batches written
    meanwhile are read on top of the new base.  Of two compactions at once, one fails.
    """
    before = latest_snapshot(spark, table_path)
    held = dict(before.held)
    for path, (writer, batch) in _batch_folders(spark, table_path).items():
        if batch > held.get(writer, batch - 1) and folders.is_finished(spark, path):
            held[writer] = batch
    after = Snapshot(before.number + 1, _new_base(), held)
    _note(spark, table_path, scan_posts(spark, table_path, with_version_columns=True), after)
    return after
