"""Parse and format UTC timestamps independently of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    format_string,
    hour,
    lit,
    minute,
    regexp_substr,
    second,
    timestamp_add,
    translate,
    unix_micros,
    year,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_RFC_3339 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def midnight(day: str) -> datetime:
    """Return the start of the UTC day given as ``YYYY-MM-DD``."""
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, or return null. A plain cast would also accept bare dates and local times."""
    return regexp_substr(translate(text, "tz", "TZ"), lit(_RFC_3339)).try_cast(
        "timestamp"
    )


def format_rfc3339(timestamp: Column | str) -> Column:
    """Format a timestamp as RFC 3339 in UTC, e.g. ``2024-01-10T12:00:00Z``."""
    return concat(
        translate(_to_utc_timestamp_ntz(timestamp).cast("string"), " ", "T"), lit("Z")
    )


def format_asctime(timestamp: Column | str) -> Column:
    """Format a timestamp as asctime in UTC, e.g. ``Wed Jan  3 12:00:00 2024``."""
    utc_timestamp = _to_utc_timestamp_ntz(timestamp)
    fields = (extract(utc_timestamp) for extract in (F.day, hour, minute, second, year))
    return format_string(
        "%s %2d %02d:%02d:%02d %d",
        date_format(utc_timestamp.cast("date"), "EEE MMM"),
        *fields
    )


def utc_date(timestamp: Column | str) -> Column:
    """Format a timestamp's UTC date as ``YYYY-MM-DD``."""
    return _to_utc_timestamp_ntz(timestamp).cast("date").cast("string")


def _to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
