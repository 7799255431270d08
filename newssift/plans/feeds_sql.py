"""DuckDB reference SQL for the feed plans. Extractors have no SQL equivalent and are tested against other parsers."""

from newssift.plans.common_sql import slot, utc

MISSED_FETCHES = f"""
WITH fetches AS (SELECT *, {slot(utc("fetched_at"))} AS run FROM feed_payloads),
runs AS (SELECT unnest(generate_series(min(run), max(run), INTERVAL 6 HOUR)) AS run FROM fetches),
missed AS (
    SELECT feed_id, run FROM feeds, runs
    EXCEPT SELECT feed_id, run FROM fetches WHERE http_status = 200 AND octet_length(body) > 0),
stretches AS (
    SELECT *, run - to_hours(6 * row_number() OVER (PARTITION BY feed_id ORDER BY run)) AS stretch FROM missed)
SELECT feed_id, min(run) AS gap_start, max(run) + INTERVAL 6 HOUR AS gap_end, count(*) AS missed_runs
FROM stretches GROUP BY feed_id, stretch
"""
