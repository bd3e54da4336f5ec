"""Timestamp and calendar functions that are independent of the session time zone and locale."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    element_at,
    floor,
    least,
    lit,
    nullif,
    regexp_extract,
    rint,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

# The largest epoch that fits in a nanosecond timestamp. Current epochs given in milliseconds exceed it.
MAX_EPOCH_SECONDS = 9_223_372_036

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_MICROS = 1_000_000
_ISO_DATETIME = r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)? ?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def to_epoch_seconds(dt: datetime) -> float:
    """Convert a datetime to epoch seconds, treating naive datetimes as UTC."""
    return (dt if dt.tzinfo else dt.replace(tzinfo=UTC)).timestamp()


def is_valid_epoch(seconds: Column) -> Column:
    """Return whether the epoch is valid: false for null, NaN, infinite and out-of-range values. Never null."""
    return seconds.isNotNull() & seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to microseconds within the same second. Null if invalid."""
    whole_seconds = floor(seconds)
    micros = least(
        rint((seconds - whole_seconds) * _MICROS).cast("bigint"), lit(_MICROS - 1)
    )
    return when(
        is_valid_epoch(seconds), timestamp_micros(whole_seconds * _MICROS + micros)
    )


def iso_to_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time and offset (default UTC) as a timestamp. Null if unparseable."""

    def extract(group: int, default: str) -> Column:
        return coalesce(
            nullif(regexp_extract(text, _ISO_DATETIME, group), lit("")), lit(default)
        )

    normalized = concat(
        extract(1, "?"),
        lit(" "),
        extract(2, "00:00"),
        extract(3, ":00"),
        extract(4, "Z"),
    )
    return normalized.try_cast("timestamp")


def to_local_timestamp(timestamp: Column, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in `time_zone`, returned as a `timestamp_ntz`."""
    unix_epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), unix_epoch)
    return (
        utc_ntz
        if time_zone == "UTC"
        else convert_timezone(lit("UTC"), lit(time_zone), utc_ntz)
    )


def to_local_date(timestamp: Column, time_zone: str = "UTC") -> Column:
    return to_local_timestamp(timestamp, time_zone).cast("date")


def creation_date() -> Column:
    """Return the UTC date of the `created_datetime` column."""
    return to_local_date(col("created_datetime"))


def weekday_name(weekday: Column) -> Column:
    """Return the English name of an ISO weekday number (1 = Monday)."""
    return element_at(lit(list(WEEKDAYS)), weekday.cast("int"))


def month_name(month: Column) -> Column:
    return element_at(lit(list(MONTHS)), month)
