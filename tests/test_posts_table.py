"""The posts table: write order, replays, compaction, cells and the SQL view."""

import json
import os
import tempfile
from datetime import UTC, datetime, timedelta

from postlake import schemas
from postlake.operators import catalog, versions
from postlake.operators import posts as post_ops

T0 = datetime(2026, 3, 1, 0, 0, 0)


def _envelope(post_id, ts_ms, username):
    """A made-up post envelope for these tests."""
    created = datetime.fromtimestamp(ts_ms / 1000, UTC).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    users = [{"id": "u", "username": username}] if username is not None else []
    return json.dumps({"data": {"id": post_id, "author_id": "u", "created_at": created}, "includes": {"users": users}})


def _messages(spark, rows):
    data = [
        ("u", _envelope(pid, ts_ms, name), "t", 0, offset, T0 + timedelta(seconds=offset))
        for offset, pid, ts_ms, name in rows
    ]
    return spark.createDataFrame(data, schemas.MESSAGE_SCHEMA)


def _scratch():
    return tempfile.mkdtemp(prefix="posts-table-")


def test_last_write_wins_across_batches(spark):
    # (offset, id, timestamp_ms, username), written in two batches.
    batch0 = [(0, "1", 2000, "ann"), (1, "2", 2000, "bob"), (2, "2", 2000, "bobby")]
    batch1 = [(3, "1", 1000, None), (4, "7", 3000, "eve"), (5, "007", 3000, "eve")]
    table = _scratch()
    for batch_id, rows in enumerate([batch0, batch1]):
        deliveries = versions.with_versions(post_ops.valid_deliveries(_messages(spark, rows)))
        versions.write_versions(deliveries, table, "test", batch_id)
    current = {r["id"]: r for r in versions.scan_posts(spark, table).collect()}
    assert sorted(current) == ["007", "1", "2", "7"]
    assert current["1"]["username"] is None and current["1"]["timestamp_ms"] == 1000
    assert current["2"]["username"] == "bobby"

    # Replaying batch 1 replaces its own folder and changes nothing.
    deliveries = versions.with_versions(post_ops.valid_deliveries(_messages(spark, batch1)))
    versions.write_versions(deliveries, table, "test", 1)
    assert versions.read_versions(spark, table).count() == 6
    assert {r["id"]: r for r in versions.scan_posts(spark, table).collect()} == current


def test_empty_table_reads_as_no_rows(spark):
    df = versions.scan_posts(spark, _scratch() + "/missing")
    assert df.count() == 0 and df.columns == schemas.POST_COLUMNS


def _store(spark, table, batch, rows):
    versions.write_versions(versions.with_versions(post_ops.valid_deliveries(_messages(spark, rows))), table, "t", batch)


def _plan(df):
    return df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def test_compacted_base_plus_new_batches_equals_full_read(spark):
    compacted, full = _scratch() + "/posts", _scratch() + "/posts"
    # The second batch changes post 1, adds post 3 and brings an older version of post 2.
    batches = [[(1, "1", 1000, "a"), (5, "2", 1000, "b"), (6, "4", 1, None)], [(7, "1", 500, "a2"), (8, "3", 1000, "c"), (2, "2", 1000, "old")]]
    for batch, rows in enumerate(batches):
        _store(spark, compacted, batch, rows)
        _store(spark, full, batch, rows)
        if batch == 0:
            versions.compact(spark, compacted)
    expected = sorted(versions.scan_posts(spark, full).collect())
    merged = versions.scan_posts(spark, compacted)
    assert sorted(merged.collect()) == expected and len(expected) == 4
    versions.compact(spark, compacted)
    assert sorted(versions.scan_posts(spark, compacted).collect()) == expected
    assert versions.latest_snapshot(spark, compacted).held == {"t": 1}


def test_few_later_rows_leave_the_base_unshuffled(spark):
    table = _scratch() + "/posts"
    _store(spark, table, 0, [(i, str(i), 1000, "a") for i in range(50)])
    versions.compact(spark, table)
    _store(spark, table, 1, [(60, "7", 1000, "b")])
    # Of the union's two branches, the first holds all posts without a later version.
    untouched = _plan(versions.scan_posts(spark, table)).split("Union")[1].split("\n   +- ")[0]
    assert "LeftAnti" in untouched and "BroadcastHashJoin" in untouched
    assert "hashpartitioning" not in untouched and "Window" not in untouched


def test_an_unfinished_batch_is_read_but_not_taken_as_held(spark):
    table = _scratch() + "/posts"
    _store(spark, table, 0, [(0, "1", 1000, "a")])
    _store(spark, table, 1, [(1, "2", 1000, "b")])
    os.remove(f"{table}/writer=t/batch=1/_SUCCESS")
    assert versions.compact(spark, table).held == {"t": 0}
    assert versions.scan_posts(spark, table).count() == 2


def test_external_table_sees_later_writes(spark):
    table = _scratch()
    versions.write_versions(
        versions.with_versions(post_ops.valid_deliveries(_messages(spark, [(0, "007", 1000, "a")]))), table, "t", 0
    )
    view = catalog.external_table(spark, table, "posts_view_test", replace=True)
    assert [r["id"] for r in view.collect()] == [7]
    versions.write_versions(
        versions.with_versions(post_ops.valid_deliveries(_messages(spark, [(1, "8", 1000, "b")]))), table, "t", 1
    )
    assert sorted(r["id"] for r in spark.table("posts_view_test").collect()) == [7, 8]

    # After a compaction the same view reads the new base, and what is written later.
    versions.compact(spark, table)
    _store(spark, table, 2, [(2, "8", 1000, "c"), (3, "9", 1000, "d")])
    read = {(r["id"], r["username"]) for r in spark.table("posts_view_test").collect()}
    assert read == {(7, "a"), (8, "c"), (9, "d")}
    try:
        catalog.external_table(spark, table, "posts_view_test", replace=False)
        raise AssertionError("a second definition without replace must fail")
    except Exception as err:
        assert "already exists" in str(err).lower() or "TABLE_OR_VIEW_ALREADY_EXISTS" in str(err)


def test_command_line_writes_a_job_result(spark, odd_dir):
    from postlake.__main__ import find_job, main

    out = _scratch() + "/top_users"
    assert main(["top_users", odd_dir, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out).collect()
    expected = find_job("top_users")(spark, odd_dir).collect()
    assert sorted(written, key=repr) == sorted(expected, key=repr)
