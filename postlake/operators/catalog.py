"""Publishing posts to SQL.

`external_table` defines a temporary view by SQL text over the posts table's
folders.  Spark re-resolves the text, and re-lists the folders, every time the
view is used.  So batches written after the view was created are visible, and
after a compaction the view reads the new base and only the later batches.
Dropping the view only removes the name; the data stays.
"""

from pyspark.sql import DataFrame, SparkSession

from postlake.functions.ids import INTEGER_TEXT_PATTERN
from postlake.operators import versions


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _files(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def external_table_sql(name: str, table_path: str, replace: bool) -> str:
    """DDL of the nine-column view over a versioned posts table that has a snapshot."""
    verb = "CREATE OR REPLACE TEMPORARY VIEW" if replace else "CREATE TEMPORARY VIEW"
    pattern = _sql_string(INTEGER_TEXT_PATTERN)
    snapshots = _files(versions.snapshots_path(table_path))
    # Both filters are on folders, so files of other bases and of held batches aren't read.
    base = f"""(SELECT * FROM {_files(versions.bases_path(table_path))}
      WHERE base = (SELECT max_by(base, snapshot) FROM {snapshots}))"""
    later = f"""(SELECT * FROM {_files(table_path.rstrip('/'))}
      WHERE coalesce(batch > try_element_at((SELECT max_by(held, snapshot) FROM {snapshots}), writer), true))"""
    return f"""
{verb} `{name}` AS
SELECT CASE WHEN id RLIKE {pattern} THEN try_cast(id AS BIGINT) END AS id,
       username,
       text,
       is_retweet,
       coalesce(array_join(hashtags, ', '), '') AS hashtags,
       timestamp_ms,
       lang,
       source,
       geo_bbox
FROM ({versions.MERGE_ON_READ_SQL.format(base=base, later=later)})
"""


def external_table(spark: SparkSession, table_path: str, name: str = "tweets", replace: bool = False) -> DataFrame:
    """Register the posts table under `name`; an existing name is an error unless `replace`.

    A table that was never compacted gets an empty first snapshot, for the view to look up.
    """
    versions.start_snapshots(spark, table_path)
    spark.sql(external_table_sql(name, table_path, replace))
    return spark.table(name)


def sql_view(spark: SparkSession, posts: DataFrame, name: str, query: str) -> DataFrame:
    """Name a set of posts in the session and run SQL text against it."""
    posts.createOrReplaceTempView(name)
    return spark.sql(query)
