"""Creation-time rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted creation time: date, 'T', time to the second, an optional fraction of
# 1 to 9 digits, then 'Z' or a +HH:MM / -HH:MM offset.
CREATED_AT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def timestamp_ms(created_at: Column) -> Column:
    """Whole epoch seconds of an ISO-8601 instant, times 1000; null when not accepted.

    The fraction of a second is discarded before conversion, which rounds toward
    minus infinity for instants before 1970 as well.  The zone is honoured.
    """
    whole_seconds = F.concat(
        created_at.substr(1, 19), F.regexp_extract(created_at, _ZONE_PATTERN, 1)
    )
    instant = F.try_to_timestamp(whole_seconds, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(created_at.rlike(CREATED_AT_PATTERN), F.unix_seconds(instant) * F.lit(1000))


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_hour(ms: Column) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a timestamp."""
    return F.timestamp_seconds(F.floor(ms / F.lit(3_600_000)) * F.lit(3600))


def epoch_ms(ts: Column) -> Column:
    """A timestamp as whole epoch milliseconds, rounded down."""
    return F.unix_millis(ts)
