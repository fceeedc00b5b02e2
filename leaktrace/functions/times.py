"""Date and timestamp expressions. Log timestamps have no time zone, and the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_date,
    minute,
    second,
    substring,
    try_to_date,
    when,
)

from leaktrace.functions import as_column

DAY_FORMAT = "yyyyMMdd"
_DAY_REGEX = r"\A(?!0000)[0-9]{8}\z"
_TIMESTAMP_REGEX = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_to_date(day: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date; null if invalid."""
    return try_to_date(day, DAY_FORMAT)


def int_to_date(day_int: Column | str) -> Column:
    """Convert a :func:`day_to_int` value to a date; null if invalid. Cheaper than string parsing on raw log rows."""
    day_int = as_column(day_int)
    year = (day_int / 10000).cast("int")
    month = (day_int / 100).cast("int") % 100
    day = day_int % 100
    date = date_add(make_date(year, month, lit(1)), day - 1)
    return when(month.between(1, 12), when(dayofmonth(date) == day, date))


def format_day(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return date_format(as_column(timestamp).cast("date"), DAY_FORMAT)


def day_to_int(day: Column | str) -> Column:
    """Cast a day to an order-preserving integer. ``min`` and ``max`` on strings would force a sort aggregate."""
    return as_column(day).try_cast("int")


def earliest_day(day: Column | str) -> Column:
    """Return the earliest ``yyyyMMdd`` day in a group."""
    return lpad(F.min(day_to_int(day)).cast("string"), 8, "0")


def latest_day(day: Column | str) -> Column:
    """Return the latest ``yyyyMMdd`` day in a group."""
    return lpad(F.max(day_to_int(day)).cast("string"), 8, "0")


def is_valid_day(text: Column | str) -> Column:
    """Return true for a valid eight-digit ``yyyyMMdd`` date and false for anything else, including null."""
    return when(as_column(text).rlike(_DAY_REGEX), day_to_date(text)).isNotNull()


def parse_timestamp_strict(text: Column | str) -> Column:
    """Parse a timestamp in exactly the format ``yyyy-MM-dd HH:mm:ss``; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_REGEX), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def interval_since_epoch(timestamp: Column | str) -> Column:
    """Return the interval since the Unix epoch, which unlike a timestamp can be negated and divided."""
    return as_column(timestamp) - expr(_EPOCH)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing a timestamp, for buckets ``bucket_seconds`` wide."""
    return floor(interval_since_epoch(timestamp).cast("bigint") / bucket_seconds)


def time_bucket_start(bucket: Column | str, bucket_seconds: int) -> Column:
    """Return the start timestamp of a :func:`time_bucket`."""
    return expr(_EPOCH) + (as_column(bucket) * bucket_seconds).cast("interval second")


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of seconds since midnight."""
    return hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)


def format_time_of_day(seconds: Column | str) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``, rounding down."""
    return substring(time_bucket_start(floor(seconds), 1).cast("string"), -8, 8)
