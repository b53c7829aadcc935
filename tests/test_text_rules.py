"""Edge cases of the column rules, each on a small DataFrame built here."""

import pytest
from pyspark.sql import functions as F

from postlake.functions import geo, text, times
from postlake.operators import posts as post_ops


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "body, tags, retweet, mention, joined",
    [
        ("RT @bob: hi #Spark #data", ["Spark", "data"], True, "bob", "Spark, data"),
        ("hi @bob and @eve", [], False, "bo", ""),
        ("rt @bob: x", [], False, "bob", ""),
        (" RT @a", [], False, "", ""),
        ("RT @", [], True, None, ""),
        ("a@b.com", [], False, "b.co", ""),
        ("#a, #b#c x#y ##d # z", ["a,", "b#c", "y", "#d"], False, None, "a,, b#c, y, #d"),
        ("#A #a #A", ["A", "a", "A"], False, None, "A, a, A"),
        ("#café\n#日本語\t#x", ["café", "日本語", "x"], False, None, "café, 日本語, x"),
        ("#e\u000bf #g\u00a0h", ["e", "g\u00a0h"], False, None, "e, g\u00a0h"),
        ("", [], False, None, ""),
        (None, [], False, None, ""),
    ],
)
def test_text_rules(spark, body, tags, retweet, mention, joined):
    row = (
        spark.createDataFrame([(body,)], "t string")
        .select(
            text.hashtags(F.col("t")).alias("tags"),
            text.is_retweet(F.col("t")).alias("rt"),
            text.first_mention(F.col("t")).alias("m"),
        )
        .select("*", text.join_hashtags(F.col("tags")).alias("j"))
        .first()
    )
    assert row["tags"] == tags
    assert row["rt"] is retweet
    assert row["m"] == mention
    assert row["j"] == joined


@pytest.mark.parametrize(
    "created, expected",
    [
        ("2022-09-20T12:34:56.999Z", 1663677296000),
        ("2022-09-20T12:34:56Z", 1663677296000),
        ("2022-09-20T14:34:56.000+02:00", 1663677296000),
        ("2022-09-20T18:04:56.123456+05:30", 1663677296000),
        ("1969-12-31T23:59:59.500Z", -1000),
        ("2022-09-20T12:34:56", None),
        ("2022", None),
        ("2022-09-20", None),
        ("next tuesday", None),
        (None, None),
    ],
)
def test_timestamp_ms(spark, created, expected):
    assert _one(spark, times.timestamp_ms, created) == expected


def test_split_undoes_join(spark):
    tags = [["a,", "b#c"], [], ["x"]]
    df = spark.createDataFrame([(t,) for t in tags], "tags array<string>")
    back = df.select(text.split_hashtags(text.join_hashtags(F.col("tags"))).alias("b")).collect()
    assert [r["b"] for r in back] == tags


def _classify(spark, values):
    rows = [("k", v, "t", 0, i, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    return {r["offset"]: r for r in post_ops.classify(df).collect()}


def test_reject_reasons(spark):
    # Made-up records for this test, several of them deliberately corrupted.
    values = [
        '{"data":{"id":"1","text":"hi","created_at":"2022-09-20T12:34:56Z"},"extra":1}',
        '{"data":',
        "null",
        '[{"data":{"id":"1"}}]',
        '{"data":{"id":"1"},"includes":{"places":[{"geo":{"bbox":"x"}}]}}',
        '{"errors":[{"title":"disconnect"}]}',
        '{"data":{"text":"hi"}}',
        '{"data":{"id":""}}',
        '{"data":{"id":"1"}}',
        " \t\r\n",
        '\ufeff{"data":{"id":"1","created_at":"2022-09-20T12:34:56Z"}}',
        '{"data":{"id":"1","created_at":"2022-09-20T12:34:56Z"}} trailing',
    ]
    expected = [
        None, "malformed", "malformed", "malformed", "malformed", "missing_data",
        "missing_id", "missing_id", "bad_created_at", "blank", "malformed", "malformed",
    ]
    got = _classify(spark, values)
    assert [got[i]["reason"] for i in range(len(values))] == expected


def test_empty_values_are_dropped(spark):
    # Made-up records for this test.
    got = _classify(spark, ["", None, '{"data":{"id":"1","created_at":"2022-09-20T12:34:56Z"}}'])
    assert sorted(got) == [2]


@pytest.mark.parametrize(
    "users, author, expected",
    [
        ('[{"id":"2","username":"bob"},{"id":"1","username":"ann"}]', "1", "ann"),
        ('[{"id":"1","username":"first"},{"id":"1","username":"second"}]', "1", "first"),
        ('[{"id":"1"},{"id":"1","username":"second"}]', "1", None),
        ('[{"id":"01","username":"bob"}]', "1", None),
        ("[]", "1", None),
        ("null", "1", None),
        ('[null,{"id":"1","username":"ann"}]', "1", "ann"),
    ],
)
def test_author_username(spark, users, author, expected):
    # A made-up envelope for this test.
    author_json = "null" if author is None else f'"{author}"'
    value = (
        f'{{"data":{{"id":"9","author_id":{author_json},"created_at":"2022-09-20T12:34:56Z"}},'
        f'"includes":{{"users":{users}}}}}'
    )
    assert _classify(spark, [value])[0]["username"] == expected


@pytest.mark.parametrize(
    "places, expected",
    [
        ('[{"geo":{"bbox":[-74.25,40.5,-73,41]}},{"geo":{"bbox":[1,2,3,4]}}]', "-74.25, 40.5, -73.0, 41.0"),
        ('[{},{"geo":{"bbox":[1,2,3,4]}}]', None),
        ('[{"geo":{"bbox":[0.0005,null]}}]', "5.0E-4, null"),
        ('[{"geo":{"bbox":[]}}]', ""),
        ("[null]", None),
        ("[]", None),
        ('[{"geo":{"bbox":[12345678.5, 0.001]}}]', "1.23456785E7, 0.001"),
    ],
)
def test_geo_bbox(spark, places, expected):
    # A made-up envelope for this test.
    value = f'{{"data":{{"id":"9","created_at":"2022-09-20T12:34:56Z"}},"includes":{{"places":{places}}}}}'
    assert _classify(spark, [value])[0]["geo_bbox"] == expected


def test_bbox_cell(spark):
    rows = ["-74.25, 40.5, -73.0, 41.0", "1, 2, 3", "a, b, c, d", None, "-0.5, -0.5, 0.25, 0.25"]
    df = spark.createDataFrame([(r,) for r in rows], "g string")
    cells = [r["c"] for r in df.select(geo.bbox_cell(F.col("g")).alias("c")).collect()]
    assert cells[0]["cell_lon"] == -74 and cells[0]["cell_lat"] == 40
    assert cells[1] is None and cells[2] is None and cells[3] is None
    assert (cells[4]["cell_lon"], cells[4]["cell_lat"]) == (-1, -1)
