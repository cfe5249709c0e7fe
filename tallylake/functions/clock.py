"""UTC date and time arithmetic with microsecond precision, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from tallylake.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket_index(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket of the given length that contains a timestamp."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def time_bucket_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned time bucket."""
    return timestamp_seconds(time_bucket_index(timestamp, seconds) * seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket_index(timestamp, HOUR), lit(24))


def make_utc_timestamp(date: ColumnOrName, hour: int = 0) -> Column:
    """Build the timestamp for the start of the given UTC hour on a date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * DAY + hour * HOUR)


def iso_weekday(date: ColumnOrName) -> Column:
    """Return the ISO weekday of a date, from 1 for Monday to 7 for Sunday."""
    return weekday(date) + 1


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from ``start`` to ``end``, unrounded."""
    return (unix_micros(end) - unix_micros(start)) / (MINUTE * MICROS_PER_SECOND)


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column in UTC rather than driver-local time, or None if it has no values."""
    micros = df.agg(unix_micros(F.max(column))).first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because a plain cast also accepts partial values such as ``2026`` or ``10:30``.
    """
    text = as_column(text)
    text_with_offset = when(
        text.rlike(_DATETIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text
    ).when(text.rlike(_DATETIME_PATTERN + r"\z"), concat(text, lit("Z")))
    return text_with_offset.try_cast("timestamp_ltz")
