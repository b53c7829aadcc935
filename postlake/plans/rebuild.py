"""Rebuilding the posts table after a loss, from every route by which posts arrive."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake import schemas
from postlake.operators import cells, versions
from postlake.operators import posts as post_ops
from postlake.plans import landing_jobs
from postlake.plans.store_jobs import backfill_versions
from postlake.session import new_work_dir
from postlake.sources.tables import read_backfill, read_cells, read_feed_lines, read_messages

log = logging.getLogger(__name__)


def _before_the_feed(posts: DataFrame, step: int | None) -> DataFrame:
    """Versions older than any of the feed: those without a step first, then by step."""
    return posts.select(
        *schemas.POST_COLUMNS,
        F.lit(None).cast("timestamp").alias("version_time"),
        F.lit(step).cast("int").alias("version_partition"),
        F.lit(None).cast("bigint").alias("version_offset"),
    )


def rebuild_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all routes into a new posts table; one row per id, with the route of its last write.

    The legacy store is oldest, then the landing files; feed deliveries and SQL inserts
    follow by their time.  Rejected messages and lines go to `rejects` beside the table.
    """
    out = new_work_dir(spark, "rebuild_posts_table")
    table, skipped = f"{out}/posts", Observation("backfill_skipped")
    messages, lines = read_messages(spark, data_dir), read_feed_lines(spark, data_dir)
    feed = versions.with_versions(post_ops.valid_deliveries(messages))
    routes = {
        "store": _before_the_feed(cells.decode_cells(read_cells(spark, data_dir)), None),
        "files": _before_the_feed(landing_jobs.landing_posts(lines), 0),
        "feed": feed,
        "backfill": backfill_versions(read_backfill(spark, data_dir), skipped),
    }
    for route, rows in routes.items():
        versions.write_versions(rows, table, route, 0)
    log.info("backfill rows skipped for a null id: %s", skipped.get.get("skipped_null_id"))

    post_ops.reject_invalid(messages).write.parquet(f"{out}/rejects/route=feed")
    rejected_lines = landing_jobs.classify_lines(lines).where(F.col("reason").isNotNull())
    rejected_lines.select("file_name", "line_no", "value", "reason").write.parquet(f"{out}/rejects/route=files")

    last = F.max_by(F.struct(*schemas.POST_COLUMNS[1:], F.col("writer").alias("origin")), F.struct(*schemas.VERSION_COLUMNS))
    written = versions.read_versions(spark, table, with_writer=True)
    return (
        written.groupBy("id")
        .agg(last.alias("last"), F.size(F.collect_set("writer")).alias("n_routes"))
        .select("id", "last.*", "n_routes")
    )
