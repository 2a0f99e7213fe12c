"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.types import TimestampType

from creditloom.columns import column, quoted

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# A date, optionally followed by a time with optional fractional seconds and UTC offset.
ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"


def parse_iso_time(name: str) -> Column:
    """Parse ISO 8601 strings as timestamps, returning null for invalid input. Values without an offset are UTC.

    Spark's cast rejects invalid dates, times and offsets but accepts partial values such as a bare year, so the
    format is validated first. Nearly all values are whole-second UTC timestamps, so a fast path checks their
    separators, which is much cheaper than matching the full regex.
    """
    text = f"CAST({quoted(name)} AS STRING)"
    trimmed = f"trim({text})"

    def byte_in(position: int, *allowed: str) -> str:
        return f"substr(binary({text}), {position}, 1) IN ({', '.join(f'binary({char!r})' for char in allowed)})"

    separators = (
        byte_in(5, "-"),
        byte_in(8, "-"),
        byte_in(11, "T", " "),
        byte_in(14, ":"),
        byte_in(17, ":"),
    )
    last_digit = f"substr(binary({text}), 19, 1) BETWEEN binary('0') AND binary('9')"
    is_fast_path = " AND ".join(
        [
            *separators,
            last_digit,
            byte_in(20, "", "Z"),
            byte_in(21, ""),
            f"{text} >= '0001'",
        ]
    )
    with_zone = f"""CASE WHEN {is_fast_path} THEN left({text}, 19) || 'Z'
        WHEN {trimmed} NOT RLIKE r'{ISO_TIME}' THEN NULL
        WHEN length({trimmed}) = 10 THEN {trimmed} || 'T00:00:00Z'
        WHEN endswith({trimmed}, 'Z') OR substr({trimmed}, -6, 1) IN ('+', '-') THEN {trimmed}
        ELSE {trimmed} || 'Z' END"""
    return expr(f"try_cast({with_zone} AS TIMESTAMP_LTZ)")


def parse_formatted_time(name: str, pattern: str) -> Column:
    """A column of text in a zoneless ``pattern``, such as ``MM/dd/yyyy HH:mm:ss``, as UTC instants or nulls."""
    text = trim(column(name))
    timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return when(year(utc_date(timestamp)).between(1, 9999), timestamp)


def to_instant(df: DataFrame, name: str, fallback_format: str | None = None) -> Column:
    """Parse a column as ISO 8601 timestamps, then try ``fallback_format`` if given. Timestamp columns pass through."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return column(name)
    if fallback_format is None:
        return parse_iso_time(name)
    return coalesce(parse_iso_time(name), parse_formatted_time(name, fallback_format))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of day of a timestamp."""
    return (
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding down. The result is negative if ``end`` is earlier."""
    elapsed = unix_micros(end) - unix_micros(start)
    day = lit(MICROS_PER_DAY)
    return call_function("div", elapsed - pmod(elapsed, day), day)
