"""From raw feed records to post rows and rejects.

A record is validated and enriched in one projection over the parsed value:

    drop_empty -> parse (once, in a generator) -> classify (reason or post columns)

`valid_deliveries` keeps the records with no reason.  Both are narrow
transformations, so batch and streaming inputs share them and an ingest
needs no shuffle.  `build_posts` and `reject_invalid` additionally collapse
re-read copies (same partition and offset) into one row each.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake import schemas
from postlake.functions import geo, text, times

# Reasons a non-empty record cannot become a post, in the order they are tested.
REJECT_REASONS = ("blank", "malformed", "missing_data", "missing_id", "bad_created_at")

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
DELIVERY_KEY = ["partition", "offset"]
BUILD_POSTS_COLUMNS = DELIVERY_KEY + schemas.POST_COLUMNS


def drop_empty(messages: DataFrame) -> DataFrame:
    """Records whose value is present and has at least one character (not trimmed)."""
    return messages.where(F.length("value") > 0)


def _with_envelope(messages: DataFrame, read_places: bool = True) -> DataFrame:
    """Add `_parsed`: whether each JSON value is `corrupt`, and its `data` and `includes`.

    The value is parsed between brackets and before a closing null.  So whatever follows the
    first JSON object shows up as a parse error or as a wrong number of members.  Sitting in a
    generator, the parse cannot be copied into later expressions on the parsed fields, so
    each value is parsed exactly once.
    """
    framed = F.concat(F.lit('{"values":['), F.col("value"), F.lit(",null]}"))
    schema = schemas.FRAMED_ENVELOPE_SCHEMA if read_places else schemas.PLACELESS_ENVELOPE_SCHEMA
    parsed = F.from_json(framed, schema, JSON_OPTIONS)
    typed = F.transform(F.array(parsed), lambda found: _typed(found, read_places))
    return messages.select("*", F.explode(typed).alias("_parsed"))


def _typed(parsed: Column, read_places: bool) -> Column:
    values = parsed.getField("values")
    envelope = F.get(values, 0)
    data, includes = envelope.getField("data"), envelope.getField("includes")
    users = includes.getField("users")
    one_object = (F.size(values) == 2) & envelope.isNotNull() & F.get(values, 1).isNull()
    well_typed = _all_text(data, schemas.DATA_FIELDS) & F.coalesce(
        F.forall(users, lambda user: _all_text(user, schemas.USER_FIELDS)), F.lit(True)
    )
    fits = parsed.getField(schemas.CORRUPT_FIELD).isNull() & F.coalesce(one_object, F.lit(False)) & well_typed
    users = F.transform(users, lambda user: _as_text(user, schemas.USER_FIELDS))
    places = includes.getField("places") if read_places else F.lit(None).cast(schemas.PLACES_TYPE)
    return F.struct(
        (~fits).alias("corrupt"),
        _as_text(data, schemas.DATA_FIELDS).alias("data"),
        F.when(includes.isNotNull(), F.struct(users.alias("users"), places.alias("places"))).alias("includes"),
    )


def _all_text(variants: Column, fields: tuple[str, ...]) -> Column:
    """Whether every field of a struct of variants is text, null or absent."""
    kinds = [F.schema_of_variant(variants.getField(field)) for field in fields]
    return functools.reduce(operator.and_, [kind.isNull() | kind.isin("STRING", "VOID") for kind in kinds])


def _as_text(variants: Column, fields: tuple[str, ...]) -> Column:
    texts = [F.try_variant_get(variants.getField(field), "$", "string").alias(field) for field in fields]
    return F.when(variants.isNotNull(), F.struct(*texts))


def parse_envelope(messages: DataFrame) -> DataFrame:
    """Add `corrupt`, `data` and `includes` parsed from the JSON `value`.

    `corrupt` is true when the value is not one JSON object (blank, truncated, an
    array, a leading byte-order mark, trailing text) or a declared field has the
    wrong JSON type.  Fields that aren't declared may hold anything.
    """
    return _with_envelope(messages).select(*messages.columns, "_parsed.corrupt", "_parsed.data", "_parsed.includes")


def author_username(users: Column, author_id: Column) -> Column:
    """Username of the first included user whose id equals the author id, else null.

    Later users with the same id are never tried, and nothing outside the
    message is consulted, so rows are never multiplied.
    """
    return F.get(F.filter(users, lambda u: u.getField("id") == author_id), 0).getField("username")


def post_columns(data: Column, includes: Column) -> list[Column]:
    """The enriched post fields of one parsed envelope, in POST_COLUMNS order."""
    body = data.getField("text")
    return [
        data.getField("id").alias("id"),
        data.getField("author_id").alias("author_id"),
        author_username(includes.getField("users"), data.getField("author_id")).alias("username"),
        body.alias("text"),
        text.is_retweet(body).alias("is_retweet"),
        text.hashtags(body).alias("hashtags"),
        times.timestamp_ms(data.getField("created_at")).alias("timestamp_ms"),
        data.getField("lang").alias("lang"),
        data.getField("source").alias("source"),
        geo.geo_bbox(includes.getField("places")).alias("geo_bbox"),
    ]


def reject_reason(value: Column, corrupt: Column, data: Column, timestamp_ms: Column) -> Column:
    """The first reason that applies, or null for a record that becomes a post."""
    post_id = data.getField("id")
    return (
        F.when(text.is_blank(value), F.lit("blank"))
        .when(corrupt, F.lit("malformed"))
        .when(data.isNull(), F.lit("missing_data"))
        .when(post_id.isNull() | (post_id == ""), F.lit("missing_id"))
        .when(timestamp_ms.isNull(), F.lit("bad_created_at"))
    )


def classify(messages: DataFrame, keep_empty: bool = False, read_places: bool = True) -> DataFrame:
    """Every non-empty record with its input columns, `reason` and the post columns.

    Post columns are meaningful only where `reason` is null.  With `keep_empty`,
    null and empty values are kept too, with the reason 'empty'.  Without
    `read_places`, included places count as absent, whatever they hold.  Copies of a
    record are kept; callers decide whether to collapse them.  Everything is one
    projection over the parsed envelope.
    """
    data = F.col("_parsed.data")
    fields = post_columns(data, F.col("_parsed.includes"))
    created = times.timestamp_ms(data.getField("created_at"))
    reason = reject_reason(F.col("value"), F.col("_parsed.corrupt"), data, created)
    if keep_empty:
        reason = F.when(F.coalesce(F.length("value"), F.lit(0)) == 0, F.lit("empty")).otherwise(reason)
    source = messages if keep_empty else drop_empty(messages)
    return _with_envelope(source, read_places).select(
        *[F.col(c) for c in messages.columns], reason.alias("reason"), *fields
    )


def valid_deliveries(messages: DataFrame) -> DataFrame:
    """Post rows of every valid record, with the record's input columns kept.

    Re-read copies (same partition and offset) are not collapsed here; latest-
    version reads collapse them for free because copies are identical.
    """
    return classify(messages).where(F.col("reason").isNull()).select(*messages.columns, *schemas.POST_COLUMNS)


def build_posts(messages: DataFrame) -> DataFrame:
    """One flat post row per valid (partition, offset); copies count once."""
    return (
        valid_deliveries(messages)
        .select(*BUILD_POSTS_COLUMNS)
        .dropDuplicates(DELIVERY_KEY)
    )


def reject_invalid(messages: DataFrame) -> DataFrame:
    """One row per non-empty (partition, offset) that cannot become a post, with its reason."""
    return (
        classify(messages)
        .where(F.col("reason").isNotNull())
        .select("value", "partition", "offset", "reason")
        .dropDuplicates(DELIVERY_KEY)
    )


def post_fields(messages: DataFrame) -> DataFrame:
    """id, author id, source, text and lang exactly as sent, for every parseable record."""
    parsed = parse_envelope(drop_empty(messages)).where(~F.col("corrupt"))
    data = F.col("data")
    return parsed.select(
        "partition",
        "offset",
        *[data.getField(c).alias(c) for c in ("id", "author_id", "source", "text", "lang")],
    ).dropDuplicates(DELIVERY_KEY)
