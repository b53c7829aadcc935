"""Batch readers for the input tables of a data folder.

Each table is one Parquet dataset named `<name>.parquet` under the folder.
Readers declare the schema, so column pruning and filter pushdown reach the
scan and an unexpected column type fails fast instead of being inferred.
"""

from pyspark.sql import DataFrame, SparkSession

from postlake import schemas

_DECLARED = {
    "post_messages": schemas.MESSAGE_SCHEMA,
    "feed_lines": schemas.FEED_LINE_SCHEMA,
    "post_cells": schemas.CELL_SCHEMA,
    "post_backfill": schemas.BACKFILL_SCHEMA,
    "consumer_offsets": schemas.OFFSET_COMMIT_SCHEMA,
    "documents": schemas.DOCUMENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet dataset `name` in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema when it has one."""
    reader = spark.read
    schema = _DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumed feed: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, data_dir, "post_messages")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landing folder's files: file name, line number, value."""
    return read_table(spark, data_dir, "feed_lines")


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy key-value store export: row key and two families of text cells."""
    return read_table(spark, data_dir, "post_cells")


def read_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed batch inserts made through the SQL table."""
    return read_table(spark, data_dir, "post_backfill")


def read_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset commits of the consumer groups."""
    return read_table(spark, data_dir, "consumer_offsets")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free prose used to exercise the text rules outside the feed."""
    return read_table(spark, data_dir, "documents")
