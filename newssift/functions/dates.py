"""Date parsing, validation and formatting. All functions use UTC, regardless of the session time zone.

Invalid input returns null or false instead of raising, even in ANSI mode.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from newssift.functions.binding import built_once

# Feed fetch runs start at 00:00, 06:00, 12:00 and 18:00 UTC.
RUN_INTERVAL = timedelta(hours=6)
RUN_SECONDS = int(RUN_INTERVAL.total_seconds())

_SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000

_LOOSE_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_LOOSE_MINUTE = rf"{_LOOSE_DATE}[T ]\d\d?:\d\d?"
_LOOSE_SECOND = rf"{_LOOSE_MINUTE}:\d\d?(?:\.\d+)?"

# The date separator is optional in these patterns; a backreference ensures it is used consistently.
_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_MONTH_DAY = (
    r"(?:0[1-9]|1[0-2])\k<dash>(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])\k<dash>(?:29|30)"
    r"|(?:0[13578]|1[02])\k<dash>31"
)
_WEEK_DAY = r"W(?:0[1-9]|[1-4]\d|5[0-3])(?:\k<dash>[1-7])?"
_ISO_DATE = rf"(?!0000)(?:\d{{4}}(?<dash>-?)(?:{_MONTH_DAY}|{_WEEK_DAY})|{_LEAP_YEAR}(?:-02-29|0229))"
_ISO_SECOND = r"[0-5]\d(?:[.,]\d+)?"
_ISO_TIME = (
    rf"(?:[01]\d|2[0-3])(?::[0-5]\d(?::{_ISO_SECOND})?|[0-5]\d(?:{_ISO_SECOND})?)?"
)
_ISO_DATE_TIME = rf"\A{_ISO_DATE}(?:[T ]{_ISO_TIME}(?:Z|[+-]{_ISO_TIME})?)?\z"


@built_once
def is_iso_date(column: str) -> Column:
    """Check whether the entire string is a valid ISO 8601 date or datetime in extended, basic or week format."""
    text = F.col(column)
    # 28 December always falls in the last ISO week of the year.
    last_week = F.weekofyear(
        F.make_date(F.substring(text, 1, 4).try_cast("int"), F.lit(12), F.lit(28))
    )
    return F.coalesce(
        text.rlike(_ISO_DATE_TIME) & (~text.contains("W53") | (last_week == 53)),
        F.lit(False),
    )


@built_once
def read_instant(column: str) -> Column:
    """Parse a year-month-day string as a timestamp, returning null if it is invalid.

    The offset defaults to UTC and the time to midnight. Unlike :func:`is_iso_date`, this accepts surrounding
    whitespace and single-digit fields, but not basic-format or week dates.
    """

    def matches_format(pattern: str) -> Column:
        return F.col(column).rlike(rf"\A\s*{pattern}\s*\z")

    suffix = (
        F.when(matches_format(rf"{_LOOSE_SECOND}(?:Z|[+-]\d\d:\d\d)"), "")
        .when(matches_format(_LOOSE_SECOND), "Z")
        .when(matches_format(_LOOSE_MINUTE), ":00Z")
        .when(matches_format(_LOOSE_DATE), "T00:00:00Z")
    )
    return F.concat(F.btrim(column, F.lit(" \t\n\r\f\v")), suffix).try_cast("timestamp")


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def run_number(timestamp: Column | str) -> Column:
    """Return the sequential index of the six-hour run containing the timestamp."""
    return period_number(timestamp, RUN_INTERVAL)


def run_start(run_index: Column) -> Column:
    """Return the start timestamp of the given run."""
    return F.timestamp_seconds(run_index * RUN_SECONDS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function(
        "div",
        micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND)),
        F.lit(_MICROS_PER_SECOND),
    )


def is_within_duration(
    start: Column | str, end: Column | str, duration: timedelta
) -> Column:
    """Check whether ``end`` is at most ``duration`` after ``start``. Uses elapsed time, so DST has no effect."""
    return F.unix_micros(end) - F.unix_micros(start) <= duration // timedelta(
        microseconds=1
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with no offset, including six fractional digits unless all are zero."""

    def format_field(prefix: str, value: Column, width: int = 2) -> Column:
        return F.concat(F.lit(prefix), F.lpad(value.cast("string"), width, "0"))

    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))
    micros = F.pmod(F.unix_micros(timestamp), F.lit(_MICROS_PER_SECOND))
    return F.concat(
        utc_date(timestamp).cast("string"),
        format_field("T", F.floor(second_of_day / 3600)),
        format_field(":", F.floor(second_of_day / 60) % 60),
        format_field(":", second_of_day % 60),
        F.when(micros > 0, format_field(".", micros, 6)).otherwise(""),
    )


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to timezone-aware UTC. Naive datetimes are assumed to be in UTC."""
    return (
        moment.replace(tzinfo=timezone.utc)
        if moment.tzinfo is None
        else moment.astimezone(timezone.utc)
    )


def format_utc_datetime(moment: datetime) -> str:
    """Format a Python datetime to match :func:`format_iso_timestamp`."""
    return in_utc(moment).replace(tzinfo=None).isoformat()
