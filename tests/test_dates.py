from datetime import date, datetime, timedelta, timezone
from email.utils import format_datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newssift.functions.dates import (
    is_iso_date,
    format_iso_timestamp,
    read_instant,
    seconds_between,
    utc_date,
)
from newssift.functions.written_dates import feed_date_to_iso, extract_first_date
from tests.support import evaluate_expression, create_df, rows, utc

OFFSETS = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
DATETIME_LISTS = st.lists(
    st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30), timezones=OFFSETS),
    min_size=50,
)


def test_is_iso_date_accepts_all_supported_formats(spark):
    valid = [
        "2026-06-18T08:54:53",
        "2026-06-18T08:54:53Z",
        "2026-06-18 08:54",
        "2026-06-18T08Z",
        "20260618",
        "20260618T085453,5+0530",
        "2026-W25",
        "2026W254",
        "2026-W25-4T23:59:59.123456789-02",
        "0001-01-01",
    ]
    assert evaluate_expression(spark, is_iso_date("x"), valid) == dict.fromkeys(
        valid, True
    )


def test_is_iso_date_returns_false_for_invalid_or_null_input(spark):
    invalid = [
        None,
        "",
        "2026-18-06",
        "18 juin 2026",
        "2026",
        "2026-6-1",
        "2026-0618",
        "2026-W254",
        " 2026-06-18",
        "2026-06-18\n",
        "2026-06-18Z",
        "2026-06-18t08:54",
        "2026-06-18T24:00",
        "2026-06-18T08:54:60",
        "2026-06-18T08:5453",
        "2026-06-18T08:54.5",
        "0000-01-01",
        "abcdW53",
        "２０２６-06-18",
    ]
    assert evaluate_expression(spark, is_iso_date("x"), invalid) == dict.fromkeys(
        invalid, False
    )


def test_calendar_validation_matches_python(spark):
    def is_valid_date(text):
        try:
            return bool(date.fromisoformat(text))
        except ValueError:
            return False

    years = [1900, 2000, 2020, 2023, 2024, 2026, 2100]
    days = [
        f"{y}{s}{m:02}{s}{d:02}"
        for y in years
        for m in range(14)
        for d in range(33)
        for s in ("-", "")
    ]
    weeks = [
        f"{y}{s}W{w:02}{s}{d}"
        for y in years
        for w in (0, 1, 52, 53, 54)
        for d in range(9)
        for s in ("-", "")
    ]
    assert evaluate_expression(spark, is_iso_date("x"), days + weeks) == {
        text: is_valid_date(text) for text in days + weeks
    }


def test_read_instant_parses_supported_formats(spark):
    expected = {
        "2024-01-02T00:30:00+02:00": utc("2024-01-01T22:30"),
        "\t2025-3-9 2:30\n": utc("2025-03-09T02:30"),
        "2025-03-09": utc("2025-03-09"),
        "2025-03-09T01:02:03.123456789012Z": utc("2025-03-09T01:02:03.123456"),
        "2025-03-09T01:02:03.5": utc("2025-03-09T01:02:03.500"),
        "1970-01-01T00:00:00+18:00": utc("1969-12-31T06:00"),
        "0001-01-01": utc("0001-01-01"),
    }
    assert evaluate_expression(spark, read_instant("x"), expected) == expected


def test_read_instant_returns_null_for_unparseable_dates(spark):
    unparseable = [
        None,
        "",
        "hier",
        "2025",
        "12:00",
        "20250309",
        "2025-W10-7",
        "2025-02-29",
        "0000-01-01",
    ]
    times = [
        "24:00:00",
        "10:00:60",
        "10",
        "10:00Z",
        "10:00:00+18:01",
        "10:00:00+0100",
        "10:00:00.",
        "10:00:00 CET",
    ]
    unparseable += [f"2025-03-09T{time}" for time in times]
    assert evaluate_expression(spark, read_instant("x"), unparseable) == dict.fromkeys(
        unparseable
    )


@given(DATETIME_LISTS)
def test_timestamps_round_trip_through_iso_format(spark, timestamps):
    instant = read_instant("x")
    df = create_df(spark, "x string", [(ts.isoformat(),) for ts in timestamps])
    utc_timestamps = [ts.astimezone(timezone.utc) for ts in timestamps]
    assert rows(
        df.select(
            instant, utc_date(instant), format_iso_timestamp(instant), is_iso_date("x")
        )
    ) == [
        (ts, ts.date(), ts.replace(tzinfo=None).isoformat(), True)
        for ts in utc_timestamps
    ]


def test_seconds_between_floors_to_whole_seconds(spark):
    start = utc("2025-03-09T06:59:59.750")
    expected = {
        start + timedelta(seconds=delta): floored
        for delta, floored in [(0.5, 0), (-0.5, -1), (-1, -1), (7200, 7200)]
    }
    assert (
        evaluate_expression(
            spark, seconds_between(F.lit(start), "x"), expected, "timestamp"
        )
        == expected
    )


def test_feed_dates_preserve_local_time_and_offset(spark):
    expected = {
        "Tue, 02 Jan 2024 00:30:00 +0200": "2024-01-02T00:30:00+02:00",
        "2 Jan 2024 12:00 GMT": "2024-01-02T12:00:00+00:00",
        "\n fri,02 JANUARY 24 12:00:00 est ": "2024-01-02T12:00:00-05:00",
        "02 Jan 69 12:00:00 +0000": "1969-01-02T12:00:00+00:00",
        "02 May 68 12:00:00 PDT": "2068-05-02T12:00:00-07:00",
        "02 Jan 2024 12:00:00 -0000": "2024-01-02T12:00:00",
        "02 Jan 2024 12:00:00 CET": "2024-01-02T12:00:00",
        "02 Jan 2024 12:00:00 Europe/Paris": "2024-01-02T12:00:00",
        "02 Jan 2024 12:00:00 GMT+1": "2024-01-02T12:00:00",
        "02 Jan 2024 12:00:00 +0100 (CET)": "2024-01-02T12:00:00+01:00",
        "09 Mar 2025 02:30:00": "2025-03-09T02:30:00",
    }
    unparseable = [
        None,
        "",
        "31 Feb 2024 12:00:00 +0000",
        "02 Jan 2024 12:00:60",
        "02 Jan 2024",
        "2 avril 2024 12:00",
    ]
    expected |= dict.fromkeys(
        [
            *unparseable,
            "2024-01-02T12:00:00Z",
            "00 Jan 2024 12:00",
            "02 Jan 2024 12:00 +2400",
        ]
    )
    assert (
        evaluate_expression(spark, feed_date_to_iso(F.col("x")), expected) == expected
    )


@given(DATETIME_LISTS)
def test_feed_date_parsing_matches_email_utils(spark, timestamps):
    expected = {
        format_datetime(ts): ts.isoformat(timespec="seconds") for ts in timestamps
    }
    assert (
        evaluate_expression(spark, feed_date_to_iso(F.col("x")), expected) == expected
    )


def test_extract_first_date_uses_only_leftmost_match(spark):
    expected = {
        "Le 1er AOÛT 2024, puis le 3 mars 2025": date(2024, 8, 1),
        "(December 5, 2024)": date(2024, 12, 5),
        "le 31 février 2025 ou le 3 mars 2025": None,
        "n°123 mars 2025, x3 mars 2025, 3 mars 20250, 4 mars 2025": date(2025, 3, 4),
        "3  mars 2025, 3 fevrier 2025, May 3 2025": None,
        "3 mars 0000": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, extract_first_date(F.col("x")), expected) == expected
    )
