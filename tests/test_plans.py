"""Physical-plan properties: pruned scans, one JSON parse, no Python in the hot path, narrow ingest."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from postlake import schemas
from postlake.operators import posts as post_ops
from postlake.operators import versions
from postlake.plans import post_reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_flagship_reads_four_columns_and_parses_once(spark, odd_dir):
    plan = _plan(post_reports.top_users(spark, odd_dir))
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<value:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert "WindowGroupLimit" in plan and "TakeOrderedAndProject" in plan


def test_ingest_write_path_has_no_shuffle(spark, odd_dir):
    raw = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(os.path.join(odd_dir, "post_messages.parquet"))
    records = post_ops.classify(raw, keep_empty=True)
    posts = versions.with_versions(records.where(F.col("reason").isNull()))
    rejects = records.where(F.col("reason").isNotNull())
    assert "Exchange" not in _plan(posts) and "Exchange" not in _plan(rejects)
