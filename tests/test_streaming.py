"""The streaming ingest across many micro-batches and a restart from its checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from postlake.operators import versions
from postlake.sources.stream import read_file_messages
from postlake.sources.tables import read_messages
from postlake.streaming import ingest, jobs
from postlake.streaming.merging import FolderMerger


def _split_feed(spark, odd_dir, folder, n_files):
    """Copy the odd feed into `n_files` Parquet files, as a topic consumer would drop them."""
    messages = read_messages(spark, odd_dir)
    messages.repartition(n_files, "offset").write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _run(spark, folder, paths):
    stream = read_file_messages(spark, folder, max_files_per_trigger=1)
    ingest.start_ingest(stream, paths, available_now=True).awaitTermination()


def test_old_batch_folders_go_once_readers_are_done(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="merge-test-")
    _split_feed(spark, odd_dir, f"{root}/landing", 6)
    paths, plain = ingest.IngestPaths.under(f"{root}/out"), ingest.IngestPaths.under(f"{root}/plain")
    _run(spark, f"{root}/landing", plain)
    stream = read_file_messages(spark, f"{root}/landing", max_files_per_trigger=1)
    merger = {"merge_every": 2, "keep_merged_seconds": 0}
    ingest.start_ingest(stream, paths, available_now=True, **merger).awaitTermination()
    # Batches 0 to 3 are merged in twos; 4 and 5 are still as the stream wrote them.
    for output in (paths.table, paths.rejects, paths.metrics, paths.offsets):
        assert sorted(os.listdir(f"{output}/writer=ingest")) == ["batch=4", "batch=5"]
        assert sorted(os.listdir(f"{output}/writer=ingest-merged")) == ["batch=1", "batch=3"]
    for read in (ingest.read_metrics, ingest.read_rejects, ingest.read_progress):
        assert sorted(read(spark, paths).drop("batch_id").collect()) == sorted(read(spark, plain).drop("batch_id").collect())
    merged, expected = versions.scan_posts(spark, paths.table), versions.scan_posts(spark, plain.table)
    assert sorted(merged.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_a_read_that_began_before_a_merge_still_finishes(spark, odd_dir):
    paths = ingest.IngestPaths.under(tempfile.mkdtemp(prefix="reader-test-"))
    merger = FolderMerger({paths.table: versions.VERSIONED_POST_SCHEMA}, "ingest", every=1, keep_seconds=3600)
    ingest.ingest_batch(read_messages(spark, odd_dir), 0, paths)
    merger.batch_written(spark, 0)
    early = versions.scan_posts(spark, paths.table)
    ingest.ingest_batch(read_messages(spark, odd_dir).limit(0), 1, paths)
    merger.batch_written(spark, 1)
    assert os.listdir(f"{paths.table}/writer=ingest-merged") == ["batch=0"]
    assert early.count() == versions.scan_posts(spark, paths.table).count() > 0


def test_replayed_batch_adds_no_rows(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="replay-test-")
    paths = ingest.IngestPaths.under(root)
    batch = read_messages(spark, odd_dir)
    ingest.ingest_batch(batch, 0, paths)
    before = versions.read_versions(spark, paths.table).count()
    ingest.ingest_batch(batch, 0, paths)
    assert versions.read_versions(spark, paths.table).count() == before
    assert ingest.read_metrics(spark, paths).count() == 1


def test_each_new_post_is_notified_once_across_restarts_and_replays(spark, odd_dir, deliveries):
    folder, out = tempfile.mkdtemp(prefix="notify-test-"), tempfile.mkdtemp(prefix="notified-test-")
    messages = read_messages(spark, odd_dir)
    for part in (F.col("offset") % 2 == 0, F.col("offset") % 2 == 1):
        messages.where(part).write.mode("append").parquet(f"{folder}/post_messages.parquet")
        jobs.first_seen_posts(spark, folder, out).count()
    read = lambda: sorted(r["id"] for r in spark.read.parquet(f"{out}/notifications").collect())
    assert read() == sorted({r["id"] for r in deliveries})
    batches = {r["batch"] for r in spark.read.parquet(f"{out}/notifications").select("batch").distinct().collect()}
    assert batches == {0, 1}
    # As after a crash between a batch's output and its commit: the last batch runs again.
    for name in ("1", ".1.crc"):
        os.remove(f"{out}/notified/commits/{name}")
    jobs.notify_new_posts(spark, folder, out).awaitTermination()
    assert read() == sorted({r["id"] for r in deliveries})


STREAMING_JOBS = [
    jobs.message_stream,
    jobs.stream_ingest,
    jobs.first_seen_posts,
    jobs.windowed_hashtag_trends,
    jobs.sliding_language_counts,
]


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda f: f.__name__)
def test_a_folder_of_part_files_gives_the_same_as_one_file(spark, odd_dir, job):
    folder = tempfile.mkdtemp(prefix="parts-test-")
    read_messages(spark, odd_dir).repartition(3, "offset").write.parquet(f"{folder}/post_messages.parquet")
    one, parts = (sorted(job(spark, d).collect(), key=repr) for d in (odd_dir, folder))
    assert one and one == parts


def test_one_post_from_the_future_silences_no_other(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="future-test-")
    messages = read_messages(spark, odd_dir)
    value = '{"data": {"id": "1", "text": "#soon", "created_at": "2030-01-01T00:00:00.000Z"}}'  # made up
    future = messages.limit(1).select("key", F.lit(value).alias("value"), "topic", "partition", F.lit(-1).cast("bigint").alias("offset"), "timestamp")
    future.union(messages).write.parquet(f"{folder}/post_messages.parquet")
    before, after = (set(jobs.windowed_hashtag_trends(spark, d).collect()) for d in (odd_dir, folder))
    assert before < after and [r["tag"] for r in after - before] == ["soon"]


def test_message_stream_resumes_and_starts_late(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="resume-test-")
    first = jobs.message_stream(spark, odd_dir, out).count()
    assert jobs.message_stream(spark, odd_dir, out).count() == first
    assert jobs.message_stream(spark, odd_dir, start_at="2026-03-08").count() < first
