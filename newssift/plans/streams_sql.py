"""DuckDB reference queries for the stream plans: their final output with default arguments, computed in one batch."""

from newssift.plans.common_sql import (
    ARTICLE_COLUMNS,
    HEADLINE,
    MESSAGE_TEXT,
    MESSAGES,
    audit_counts_sql,
    classified,
    with_date_partitions_sql,
    slot,
)

TOPIC_STREAM_SCAN = (
    f"SELECT message_id, sent_at, {MESSAGE_TEXT} AS value FROM {MESSAGES}"
)

ENRICH_STREAM = f"SELECT {ARTICLE_COLUMNS}, verdict AS is_fake, year, month, day FROM {with_date_partitions_sql(classified(MESSAGES))}"

SINK_COUNTS_BY_SOURCE = f"""
SELECT source, count(*) AS table_rows, count(*) AS lake_rows,
       count(*) FILTER (verdict) AS table_fake, count(*) FILTER (verdict) AS lake_fake
FROM {classified(MESSAGES)} GROUP BY source
"""

STREAM_DROP_REPEATS = (
    f"SELECT DISTINCT {ARTICLE_COLUMNS} FROM {MESSAGES} WHERE NOT malformed"
)

STREAM_ARTICLE_UPSERT = f"""
SELECT {ARTICLE_COLUMNS}, min(sent_at) OVER article AS first_seen, sent_at AS last_seen, count(*) OVER article AS sightings
FROM {MESSAGES} WHERE source <> '' AND title <> ''
WINDOW article AS (PARTITION BY source, title)
QUALIFY row_number() OVER (PARTITION BY source, title ORDER BY sent_at DESC, message_id DESC) = 1
"""

STREAM_QUALITY_METRICS = f"""
SELECT *, if(missing_fields_records + short_titles_records + invalid_dates_records > 0, 'WARNING', 'SUCCESS') AS status
FROM (SELECT {audit_counts_sql("2025-04-07T00:00:00")}, count(*) FILTER (malformed) AS malformed_records FROM {MESSAGES})
"""

STREAM_VERDICT_WINDOWS = f"""
SELECT {slot("sent_at")} AS window_start, source, count(*) AS messages, count(*) FILTER (verdict) AS fake_messages,
       count(*) FILTER (model_failed) AS model_failures, count(*) > 10 AND NOT bool_or(verdict) AS silent_model
FROM {classified(MESSAGES)} GROUP BY window_start, source
"""

STREAM_SCRAPE_SESSIONS = f"""
WITH pauses AS (
    SELECT source, sent_at, sent_at - lag(sent_at) OVER (PARTITION BY source ORDER BY sent_at) AS pause
    FROM {MESSAGES}),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 120 SECOND) OVER (PARTITION BY source ORDER BY sent_at) AS burst
    FROM pauses)
SELECT source, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS messages
FROM numbered GROUP BY source, burst
"""

STREAM_KNOWN_FAKES = f"""
WITH known AS (
    SELECT {HEADLINE} AS headline, count(*) FILTER (is_fake) AS fake_records, count(*) AS stored_records
    FROM news_articles WHERE length(headline) >= 20 GROUP BY ALL HAVING bool_or(is_fake))
SELECT * FROM (SELECT message_id, source, {HEADLINE} AS headline FROM {MESSAGES}) JOIN known USING (headline)
"""

STREAM_CORROBORATION = f"""
WITH sent AS (
    SELECT {HEADLINE} AS headline, source, sent_at FROM {MESSAGES} WHERE length(headline) >= 20 AND source <> '')
SELECT DISTINCT headline, a.source AS source_a, b.source AS source_b
FROM sent AS a JOIN sent AS b USING (headline)
WHERE a.source < b.source AND b.sent_at BETWEEN a.sent_at - INTERVAL 24 HOUR AND a.sent_at + INTERVAL 24 HOUR
"""
