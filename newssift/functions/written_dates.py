"""Parse dates with month names from RSS items and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newssift.functions.binding import bind
from newssift.functions.text import literal_map

ENGLISH_MONTHS = "january february march april may june july august september october november december".split()
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()

# UTC offsets for the time zone abbreviations found in email-style dates.
ZONE_OFFSETS = {
    "ut": "+00:00",
    "utc": "+00:00",
    "gmt": "+00:00",
    "z": "+00:00",
    "ast": "-04:00",
    "est": "-05:00",
    "cst": "-06:00",
    "mst": "-07:00",
    "pst": "-08:00",
    "adt": "-03:00",
    "edt": "-04:00",
    "cdt": "-05:00",
    "mdt": "-06:00",
    "pdt": "-07:00",
}

# Two-digit years at or above this value are interpreted as 19xx.
_CENTURY_PIVOT = 69

_SHORT_MONTHS = [name[:3] for name in ENGLISH_MONTHS]
_FEED_DATE = (
    r"\s*+(?:[^\s,]++\s*+,\s*+)?([0-9]{1,2})"
    rf"\s++({'|'.join(ENGLISH_MONTHS + _SHORT_MONTHS)})"
    r"\s++((?!0000)[0-9]{4}|[0-9]{2})"
    r"\s++((?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)"
    r"\s*+([+-](?:[01][0-9]|2[0-3])[0-5][0-9]|(?<=\s)\p{L}\S*+)?\s*+"
    r"(?:\([^()]*+\)\s*+)?"
)

_DAY = "(?:1er|[0-9]{1,2})"
_MONTH = f"(?:{'|'.join(ENGLISH_MONTHS + FRENCH_MONTHS)})"
_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"
_DATE_IN_TEXT = rf"(?iu)(?<!{_LETTER_OR_DIGIT})(?:{_DAY} {_MONTH}|{_MONTH} {_DAY},) [0-9]{{4}}(?!{_LETTER_OR_DIGIT})"


def feed_date_to_iso(text: Column) -> Column:
    """Convert an RFC 2822 date to an ISO 8601 string with the same local time and offset, or null if it is invalid.

    The offset is omitted if the time zone is ``-0000``, unknown or missing. A parenthesized comment after the time
    zone is ignored.
    """

    def format_iso(parts: Column) -> Column:
        day, month, year, time, zone = (F.get(parts, i) for i in range(5))
        century = (
            F.when(F.length(year) == 4, "")
            .when(year >= str(_CENTURY_PIVOT), "19")
            .otherwise("20")
        )
        date = _calendar_date(
            F.concat(century, year),
            _position_in(_SHORT_MONTHS, F.substring(month, 1, 3)),
            day,
        )
        return F.concat(
            date.cast("string"), F.lit("T"), F.rpad(time, 8, ":00"), _offset(zone)
        )

    # Non-date input matches the second alternative, which leaves all five capture groups empty.
    parts = F.regexp_replace(
        F.lower(text), rf"(?sU)\A(?:{_FEED_DATE}|.*)\z", "$1 $2 $3 $4 $5"
    )
    return bind(F.split(parts, " "), format_iso)


def extract_first_date(text: Column) -> Column:
    """Extract the first date of the form "8 mars 2025" or "March 8, 2025". Return null if it is missing or invalid."""

    def parse_date(date_text: Column) -> Column:
        position = _position_in(
            ENGLISH_MONTHS + FRENCH_MONTHS, F.regexp_extract(date_text, r"\p{L}{3,}", 0)
        )
        month = F.when(position > 12, position - 12).otherwise(position)
        return _calendar_date(
            F.substring(date_text, -4, 4),
            month,
            F.regexp_extract(date_text, "[0-9]+", 0),
        )

    return bind(
        F.lower(F.regexp_extract(text, _DATE_IN_TEXT, 0)),
        lambda match: F.when(match != "", parse_date(match)),
    )


def _position_in(names: list[str], name: Column) -> Column:
    return F.find_in_set(name, F.lit(",".join(names)))


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    return F.when(
        year != "0000",
        F.concat_ws("-", year, month.cast("string"), day).try_cast("date"),
    )


def _offset(zone: Column) -> Column:
    numeric_offset = F.concat(
        F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)
    )
    is_numeric = F.substring(zone, 1, 1).isin("+", "-") & (zone != "-0000")
    return F.coalesce(
        F.when(is_numeric, numeric_offset),
        F.try_element_at(literal_map(ZONE_OFFSETS), zone),
        F.lit(""),
    )
