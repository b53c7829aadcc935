"""Declared schemas.  Nothing is ever inferred from the data."""

from pyspark.sql import types as T

# One record consumed from the post topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The texts of a post and of an included user that the ingest reads.
DATA_FIELDS = ("id", "author_id", "text", "lang", "source", "created_at")
USER_FIELDS = ("id", "username")

# As variants, texts keep their JSON type; read as strings, numbers and objects would pass for text.
_DATA = T.StructType([T.StructField(name, T.VariantType()) for name in DATA_FIELDS])
_USER = T.StructType([T.StructField(name, T.VariantType()) for name in USER_FIELDS])
_PLACE = T.StructType(
    [T.StructField("geo", T.StructType([T.StructField("bbox", T.ArrayType(T.DoubleType()))]))]
)
_INCLUDES = T.StructType(
    [
        T.StructField("users", T.ArrayType(_USER)),
        T.StructField("places", T.ArrayType(_PLACE)),
    ]
)

CORRUPT_FIELD = "_corrupt"

# The parts of the JSON envelope that the ingest reads; unknown fields are ignored.
_ENVELOPE = T.StructType([T.StructField("data", _DATA), T.StructField("includes", _INCLUDES)])
# A list of envelopes, and the text that could not be parsed as one.
FRAMED_ENVELOPE_SCHEMA = T.StructType(
    [T.StructField("values", T.ArrayType(_ENVELOPE)), T.StructField(CORRUPT_FIELD, T.StringType())]
)

# The same without places, so that a message with unreadable ones can still be read.
PLACELESS_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "values",
            T.ArrayType(
                T.StructType([T.StructField("data", _DATA), T.StructField("includes", T.StructType([_INCLUDES["users"]]))])
            ),
        ),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)
PLACES_TYPE = _INCLUDES["places"].dataType

# Flat post row, in column order.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("geo_bbox", T.StringType()),
    ]
)
POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# Position of a version in write order: arrival time, then topic position.
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version_time", T.TimestampType()),
        T.StructField("version_partition", T.IntegerType()),
        T.StructField("version_offset", T.LongType()),
    ]
)
VERSION_COLUMNS = [f.name for f in VERSION_SCHEMA.fields]

# One exported row of the legacy key-value store: a row key and two families of text cells.
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField(
            "tweet_info",
            T.StructType(
                [
                    T.StructField("text", T.StringType()),
                    T.StructField("hashtags", T.StringType()),
                    T.StructField("is_retweet", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "general_info",
            T.StructType(
                [
                    T.StructField("username", T.StringType()),
                    T.StructField("timestamp_ms", T.StringType()),
                    T.StructField("lang", T.StringType()),
                    T.StructField("source", T.StringType()),
                    T.StructField("geo_bbox", T.StringType()),
                ]
            ),
        ),
    ]
)

# The nine typed columns of the SQL table over the store and over current posts.
SQL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("geo_bbox", T.StringType()),
    ]
)

# Typed batch inserts made through the SQL table.
BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("geo_bbox", T.StringType()),
        T.StructField("load_seq", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# One line of a JSON-lines file in the landing folder.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Offset commits of consumer groups.
OFFSET_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
    ]
)

# Reject table rows: the raw record and why it could not become a post.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Free prose used to exercise the text rules outside the feed.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)
