"""Messages and rows that break a rule, written by hand. All values are made up."""

import pytest
from pyspark.sql import functions as F

from postlake import schemas
from postlake.functions import geo
from postlake.operators import posts
from postlake.plans import  post_reports

GOOD = '{"data": {"id": "7", "author_id": "1", "text": "a", "created_at": "2026-03-01T00:00:00Z"}, "includes": {"users": [{"id": "1", "username": "u"}]}}'

CASES = [
    (GOOD, None),
    (f" {GOOD}\n", None),
    (GOOD.replace('"a"', '"\\\"id\\\": 5"'), None),
    (GOOD.replace('"a"', "null"), None),
    (GOOD.replace('"username": "u"', '"username": "u", "affiliation": {"id": 5}'), None),
    (GOOD.replace('"text"', '"entities": {"url": 1, "url": 2}, "text"'), None),
    (GOOD.replace('{"data"', '{"meta": {"id": 1, "id": 2}, "data"'), None),
    (GOOD + GOOD, "malformed"),
    (f"{GOOD},{GOOD}", "malformed"),
    (f"{GOOD}]}}", "malformed"),
    (f'{GOOD}],"more":[{GOOD}', "malformed"),
    (f"{GOOD} x", "malformed"),
    (f"{GOOD},", "malformed"),
    (f"[{GOOD}]", "malformed"),
    (f"\ufeff{GOOD}", "malformed"),
    (GOOD[:-1], "malformed"),
    ("null", "malformed"),
    ('{"data": []}', "malformed"),
    ('{"data": {"id": "7"}, "includes": {"users": [{"id": 7}]}}', "malformed"),
    ('{"data": {"id": "7"}, "includes": {"users": {}}}', "malformed"),
    (GOOD.replace('"', "'"), "malformed"),
    (GOOD.replace('"7"', "7"), "malformed"),
    (GOOD.replace('"a"', '{"b": 1}'), "malformed"),
    (GOOD.replace('"username": "u"', '"username": 3'), "malformed"),
    ('{"data": {"id": "7"}, "includes": {"places": [{"geo": {"bbox": [NaN, 1, 2, 3]}}]}}', "malformed"),
    ('{"errors": []}', "missing_data"),
    ('{"data": {"id": null}}', "missing_id"),
    (" \t", "blank"),
]


def _messages(spark, values, start=0):
    rows = [(None, v, "t", 0, start + i, None) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)
    return messages.withColumn("timestamp", F.timestamp_seconds(F.col("offset") + 1_772_400_000))


def test_reasons_of_malformed_messages(spark):
    found = posts.classify(_messages(spark, [value for value, _ in CASES])).collect()
    assert {r["value"]: r["reason"] for r in found} == dict(CASES)


def test_rejects_are_kept_in_a_table_that_a_rerun_replaces(spark, tmp_path):
    _messages(spark, [value for value, _ in CASES]).write.parquet(f"{tmp_path}/post_messages.parquet")
    for _ in range(2):
        returned = post_reports.reject_invalid(spark, str(tmp_path), f"{tmp_path}/rejects")
        kept = spark.read.parquet(f"{tmp_path}/rejects").select(returned.columns)
        assert sorted(kept.collect()) == sorted(returned.collect())
        assert {r["value"]: r["reason"] for r in kept.collect()} == {v: reason for v, reason in CASES if reason}


@pytest.mark.parametrize("box,cell", [("1e10, 0, 1e10, 0", None), ("1.5, 2, 1.5, 2", (1, 2)), ("1, 2", None)])
def test_grid_cells(spark, box, cell):
    assert spark.range(1).select(geo.bbox_cell(F.lit(box))).first()[0] == cell
