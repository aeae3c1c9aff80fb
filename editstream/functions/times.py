"""Timestamp expressions that operate in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    sequence,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Components of an ISO 8601 extended-format timestamp. Seconds and UTC offset are optional.
_ISO_MINUTE_PATTERN = r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)"
_ISO_SECONDS_PATTERN = r"(:\d\d(?:\.\d+)?)"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"

# Normalize the basic format (with or without seconds) and decimal commas to match these patterns.
_ISO_EXTENDED_REPLACEMENTS = (
    (r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?!:)", "$1-$2-$3T$4:$5"),
    (",", "."),
)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index, counted from the epoch, of the bucket of `width` containing `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def time_bucket_to_timestamp(bucket_index: Column, width: timedelta) -> Column:
    """Convert a bucket index to the bucket's start timestamp."""
    return timestamp_micros(bucket_index.cast("bigint") * to_micros(width))


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket of `width` containing `timestamp`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def truncate_to_minute(timestamp: Column | str) -> Column:
    return time_bucket_start(timestamp, MINUTE)


def truncate_to_hour(timestamp: Column | str) -> Column:
    return time_bucket_start(timestamp, HOUR)


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(interval))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def time_buckets_between(
    start: Column | str, end: Column | str, width: timedelta
) -> Column:
    """Return the indices of all buckets overlapping the inclusive range, for range joins."""
    return sequence(time_bucket_index(start, width), time_bucket_index(end, width))


def get_cutoff_time(as_of: datetime | None, minutes: float) -> datetime:
    """Return the time `minutes` before `as_of` (default: now). Naive datetimes are read as UTC."""
    as_of = as_of or datetime.now(UTC)
    return as_of.replace(tzinfo=as_of.tzinfo or UTC).astimezone(UTC) - minutes * MINUTE


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because Spark's cast also accepts a bare year or time of day.
    """
    strict_pattern = (
        rf"{_ISO_MINUTE_PATTERN}{_ISO_SECONDS_PATTERN}{_ISO_ZONE_PATTERN}\z"
    )
    lenient_pattern = (
        rf"{_ISO_MINUTE_PATTERN}{_ISO_SECONDS_PATTERN}?{_ISO_ZONE_PATTERN}?\z"
    )
    extended = reduce(
        lambda acc, rule: regexp_replace(acc, *rule), _ISO_EXTENDED_REPLACEMENTS, text
    )
    parts = (
        regexp_replace(
            regexp_extract(extended, lenient_pattern, group_index), r"^$", default
        )
        for group_index, default in enumerate(("", ":00", "Z"), start=1)
    )
    normalized = when(text.rlike(strict_pattern), text).when(
        extended.rlike(lenient_pattern), concat(*parts)
    )
    return try_to_timestamp(normalized)


def _to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ in UTC, truncated to the second."""
    seconds = expr("INTERVAL '1' SECOND") * time_bucket_index(timestamp, SECOND)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds


def format_iso_timestamp(timestamp: Column | str, zone: str = "+00:00") -> Column:
    """Format as ISO 8601 in UTC with suffix `zone`, adding six fractional digits if nonzero."""
    fraction = pmod(unix_micros(timestamp), lit(to_micros(SECOND)))
    return concat(
        replace(_to_utc_timestamp_ntz(timestamp).cast("string"), lit(" "), lit("T")),
        when(fraction == 0, "").otherwise(concat(lit("."), lpad(fraction, 6, "0"))),
        lit(zone),
    )


def clock_label(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Format `timestamp` as 24-hour HH:mm:ss in the given time zone."""
    local_time = _to_utc_timestamp_ntz(timestamp)
    if zone != "UTC":
        local_time = convert_timezone(lit("UTC"), lit(zone), local_time)
    return right(local_time.cast("string"), lit(8))
