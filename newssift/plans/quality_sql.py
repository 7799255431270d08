"""DuckDB reference SQL for the data quality plans, assuming their default arguments."""

from newssift.operators.audit import DEFECT_MESSAGES, SILENT_MODEL_MESSAGE
from newssift.plans.common_sql import (
    MESSAGES,
    MISSING_FIELD,
    PUBLISHED_ARTICLES,
    SHORT_TITLE,
    VALID_DATE,
    audit_counts_sql,
    parse_timestamp_sql,
)

_CUTOFF = "2025-03-31T00:00:00"
_COUNTS = f"{audit_counts_sql(_CUTOFF)}, count(*) FILTER (is_fake) AS fake_records"
_IS_SILENT_MODEL = "(total_records > 10 AND fake_records = 0)"
_STATUS = (
    f"if({_IS_SILENT_MODEL} OR {' + '.join(DEFECT_MESSAGES)} > 0, 'WARNING', 'SUCCESS')"
)
_DEFECTS = ", ".join(
    f"if({name} > 0, printf('{message}', {name}), NULL)"
    for name, message in DEFECT_MESSAGES.items()
)
_AUDIT = f"""(
    SELECT *, {_IS_SILENT_MODEL} AS silent_model,
           list_filter([{_DEFECTS}, if({_IS_SILENT_MODEL}, '{SILENT_MODEL_MESSAGE}', NULL)], lambda a: a IS NOT NULL) AS found
    FROM (SELECT {_COUNTS}, count(*) FILTER (NOT is_fake) AS real_records,
                 count(*) FILTER (is_fake IS NULL) AS unscored_records
          FROM news_articles))"""

QUALITY_REPORT = f"""
SELECT * EXCLUDE (found), len(found)::INT AS anomaly_count, coalesce(array_to_string(found, ' '), '') AS anomalies,
       {_STATUS} AS status
FROM {_AUDIT}
"""

TOTAL_RECORDS = "SELECT count(*) AS total_records FROM news_articles"
RECORDS_LAST_24H = f"SELECT count(*) AS records_last_24h FROM news_articles WHERE event_date >= '{_CUTOFF}'"
MISSING_FIELDS_RECORDS = f"SELECT count(*) AS missing_fields_records FROM news_articles WHERE {MISSING_FIELD}"
SHORT_TITLES_RECORDS = (
    f"SELECT count(*) AS short_titles_records FROM news_articles WHERE {SHORT_TITLE}"
)
INVALID_DATES_RECORDS = f"SELECT count(*) AS invalid_dates_records FROM news_articles WHERE NOT {VALID_DATE}"
SILENT_MODEL_ALERT = f"SELECT total_records, fake_records, silent_model FROM {_AUDIT}"
ANOMALY_LIST = f"SELECT unnest(range(len(found)))::INT AS position, unnest(found) AS anomaly FROM {_AUDIT}"

IS_FAKE_DISTRIBUTION = """
SELECT CASE WHEN is_fake THEN 'True' WHEN NOT is_fake THEN 'False' ELSE 'None' END AS label, count(*) AS records
FROM news_articles GROUP BY ALL
"""

QUALITY_FLAGS = f"""
SELECT *, coalesce(event_date >= '{_CUTOFF}', false) AS is_recent, {MISSING_FIELD} AS has_missing_field,
       {SHORT_TITLE} AS has_short_title, NOT {VALID_DATE} AS has_invalid_date
FROM news_articles
"""

VALIDATE_ISO_DATES = f"SELECT event_date, {VALID_DATE} AS is_valid, count(*) AS records FROM news_articles GROUP BY ALL"

QUALITY_BY_SOURCE = f"""
SELECT *, {_IS_SILENT_MODEL} AS silent_model, {_STATUS} AS status FROM (SELECT source, {_COUNTS} FROM news_articles GROUP BY ALL)
"""

QUALITY_BY_DAY = f"""
SELECT * EXCLUDE (records_last_24h), {_IS_SILENT_MODEL} AS silent_model, {_STATUS} AS status
FROM (SELECT year, month, day, {_COUNTS} FROM news_lake GROUP BY ALL)
"""

INGEST_LAG = f"""
WITH lags AS (
    SELECT source, floor((epoch_us(min(sent_at)) - epoch_us(min(published_at))) / 1e6)::BIGINT AS lag
    FROM (SELECT *, {parse_timestamp_sql("publish_date")} AS published_at FROM {MESSAGES})
    WHERE published_at IS NOT NULL GROUP BY source, title, publish_date)
SELECT source, count(*) AS articles, count(*) FILTER (lag < 0) AS future_dated, count(*) FILTER (lag > 21600) AS late,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_s,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_s
FROM lags GROUP BY source
"""

STALE_SOURCES = f"""
SELECT source, category, max(published_at) AS last_published,
       count(*) FILTER (published_at >= TIMESTAMP '2025-03-31') AS records_last_24h,
       CASE WHEN last_published IS NULL THEN 'never' WHEN records_last_24h > 0 THEN 'active' ELSE 'stale' END AS state
FROM outlets LEFT JOIN (FROM {PUBLISHED_ARTICLES} WHERE published_at <= TIMESTAMP '2025-04-01') USING (source)
GROUP BY source, category
"""
