"""Shared fragments for the plans' DuckDB reference SQL, written for readability over performance."""

ARTICLE_COLUMNS = "source, title, summary, event_date, publish_date"
MODEL_INPUT = "coalesce(title, 'None') || '. ' || coalesce(summary, 'None')"
MISSING_FIELD = "(coalesce(title, '') = '' OR coalesce(summary, '') = '' OR coalesce(source, '') = '')"
SHORT_TITLE = "coalesce(length(title) < 5, false)"
HEADLINE = r"trim(regexp_replace(lower(title), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')"
CALL_SUCCEEDED = "coalesce(http_status = 200 AND json_valid(body), false)"

_TIME_PATTERN = (
    r"([01]\d|2[0-3])(:[0-5]\d|[0-5]\d|(:[0-5]\d:[0-5]\d|[0-5]\d[0-5]\d)([.,]\d+)?)?"
)
_DATE_PATTERN = r"(\d{4}-\d\d-\d\d|\d{8}|\d{4}-W\d\d(-[1-7])?|\d{4}W\d\d[1-7]?)"
VALID_DATE = f"""coalesce(
    regexp_full_match(event_date, '{_DATE_PATTERN}([T ]{_TIME_PATTERN}(Z|[+-]{_TIME_PATTERN})?)?') AND left(event_date, 4) <> '0000'
    AND CASE
        WHEN contains(event_date, 'W') THEN try_cast(replace(event_date, '-', '')[6:7] AS INT)
            BETWEEN 1 AND week(try_cast(left(event_date, 4) || '-12-28' AS DATE))
        ELSE try_strptime(replace(event_date, '-', '')[1:8], '%Y%m%d') IS NOT NULL
    END, false)"""


def utc(timestamp_expr: str) -> str:
    """Return SQL that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def slot(timestamp_expr: str) -> str:
    """Return SQL that truncates a timestamp to the start of its six-hour schedule interval."""
    return f"time_bucket(INTERVAL 6 HOUR, {timestamp_expr})"


def words(text_expr: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return (
        rf"list_transform(regexp_extract_all({text_expr}, '\pL+'), lambda w: lower(w))"
    )


def parse_timestamp_sql(text_expr: str) -> str:
    """Return SQL that parses a date string to a UTC timestamp, or null if it is invalid."""
    pattern = (
        r"^[\t-\r ]*(\d{4})-(\d\d?)-(\d\d?)"
        r"(?:[T ](2[0-3]|[01]?\d):([0-5]?\d)(?::([0-5]?\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):([0-5]\d))?)?)?[\t-\r ]*$"
    )
    parts = f"regexp_extract({text_expr}, '{pattern}', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'sign', 'oh', 'om'])"
    return f"""list_transform([{parts}], lambda p: CASE WHEN p.y > '0000' AND p.oh || p.om <= '1800' THEN
        try_cast(p.y || '-' || p.mo || '-' || p.d AS DATE)
        + to_seconds(('0' || p.h)::INT * 3600 + ('0' || p.mi)::INT * 60 + ('0' || p.s)::INT)
        + to_microseconds(rpad(p.f, 6, '0')::INT)
        - to_minutes(if(p.sign = '-', -1, 1) * (('0' || p.oh)::INT * 60 + ('0' || p.om)::INT)) END)[1]"""


def with_date_partitions_sql(relation: str) -> str:
    """Return a subquery that adds ``event_time`` and the year, month and day partition columns."""
    return f"""(
        SELECT *, year(event_time)::INT AS "year", month(event_time)::INT AS "month", day(event_time)::INT AS "day"
        FROM (SELECT *, {parse_timestamp_sql("event_date")} AS event_time FROM {relation}))"""


def with_translation_sql(relation: str) -> str:
    """Return a subquery that adds ``text`` and the stub translator's ``text_en`` and ``translation_failed``."""
    return rf"""(
        SELECT * EXCLUDE (entries), if(length(text) >= 5000, text, array_to_string(list_transform(
            regexp_extract_all(text, '\pL+|\PL+'), lambda piece: coalesce(entries[lower(piece)], piece)), '')
        ) AS text_en, length(text) >= 5000 AS translation_failed
        FROM (SELECT *, {MODEL_INPUT} AS text, (SELECT map(list(word), list(english)) FROM glossary) AS entries
              FROM {relation}))"""


def classified(relation: str) -> str:
    """Return a subquery that adds the stub model's ``verdict`` and ``model_failed``."""
    score_expr = f"coalesce(list_sum(list_transform({words('text_en')}, lambda t: weights[t])), 0)"
    return f"""(
        SELECT * EXCLUDE (weights), length(text_en) <= 1000 AND {score_expr} > 0 AS verdict,
               length(text_en) > 1000 AS model_failed
        FROM (SELECT *, (SELECT map(list(term), list(weight)) FROM model_terms) AS weights FROM {with_translation_sql(relation)}))"""


def audit_counts_sql(cutoff: str) -> str:
    """Return the SELECT list for the five audit counts."""
    return f"""
        count(*) AS total_records,
        count(*) FILTER (event_date >= '{cutoff}') AS records_last_24h,
        count(*) FILTER ({MISSING_FIELD}) AS missing_fields_records,
        count(*) FILTER ({SHORT_TITLE}) AS short_titles_records,
        count(*) FILTER (NOT {VALID_DATE}) AS invalid_dates_records"""


# Values that aren't valid UTF-8 are decoded character by character from hex, replacing invalid sequences with U+FFFD.
MESSAGE_TEXT = """coalesce(try(decode(value)), array_to_string(list_transform(
    regexp_extract_all(hex(value), '(?:C[2-9A-F]|D.)[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|..'),
    lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), ''))"""
MESSAGES = f"""(
    SELECT message_id, {utc("sent_at")} AS sent_at, value, object IS NULL AS malformed,
           object ->> 'source' AS source, object ->> 'title' AS title, object ->> 'summary' AS summary,
           object ->> 'event_date' AS event_date, object ->> 'publish_date' AS publish_date
    FROM (
        SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS object
        FROM (SELECT *, try_cast({MESSAGE_TEXT} AS JSON) AS document FROM raw_news)))"""

PUBLISHED_ARTICLES = f"(SELECT *, {parse_timestamp_sql('publish_date')} AS published_at FROM news_articles)"
