"""DuckDB reference SQL for the lake plans, assuming their default arguments."""

from newssift.plans.common_sql import (
    ARTICLE_COLUMNS,
    MESSAGES,
    classified,
    with_date_partitions_sql,
)

_LAKE_ARTICLES = f"(SELECT {ARTICLE_COLUMNS} FROM news_lake)"

LAKE_SCAN = "SELECT * FROM news_lake WHERE year * 10000 + month * 100 + day BETWEEN 20241225 AND 20250107"

LAKE_APPEND = f"""
SELECT year, month, day, count(*) FILTER (was_there) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (is_fake) AS fake_after
FROM (
    SELECT year, month, day, is_fake, true AS was_there FROM news_lake
    UNION ALL SELECT year, month, day, verdict, false FROM {with_date_partitions_sql(classified(MESSAGES))})
GROUP BY ALL
"""

LAKE_COMPACTION = f"""
WITH refiled AS (
    SELECT origin, [year, month, day] AS destination, (origin IS DISTINCT FROM destination)::INT AS moved
    FROM {with_date_partitions_sql("(SELECT event_date, [year, month, day] AS origin FROM news_lake)")}),
entries (folder, was_there, moved_out, moved_in, is_there) AS (
    SELECT origin, 1, moved, 0, 0 FROM refiled UNION ALL SELECT destination, 0, 0, moved, 1 FROM refiled)
SELECT folder[1] AS "year", folder[2] AS "month", folder[3] AS "day", sum(was_there)::BIGINT AS rows_before,
       sum(moved_out)::BIGINT AS moved_out, sum(moved_in)::BIGINT AS moved_in, sum(is_there)::BIGINT AS rows_after
FROM entries GROUP BY ALL
"""

LAKE_BACKFILL = f"""
WITH lacking AS (SELECT {ARTICLE_COLUMNS} FROM news_articles EXCEPT ALL FROM {_LAKE_ARTICLES}),
verdicts AS (SELECT [{ARTICLE_COLUMNS}] AS article, bool_or(is_fake) AS is_fake FROM news_articles GROUP BY ALL)
SELECT {ARTICLE_COLUMNS}, is_fake, year, month, day
FROM {with_date_partitions_sql("lacking")} JOIN verdicts ON article IS NOT DISTINCT FROM [{ARTICLE_COLUMNS}]
"""

REPROCESS_HISTORY = f"SELECT {ARTICLE_COLUMNS}, verdict AS is_fake, year, month, day FROM {with_date_partitions_sql(classified(_LAKE_ARTICLES))}"

LAKE_COMMIT = f"""
SELECT stage, year, month, day, count(*) AS records, count(*) FILTER (is_fake) AS fake_records
FROM (SELECT 'stopped' AS stage, * FROM news_lake
      UNION ALL SELECT unnest(['committed', 'expired']), * FROM ({REPROCESS_HISTORY}))
GROUP BY ALL
"""

REPROCESS_DAYS = f"""
SELECT year, month, day, coalesce(year = 2025 AND month = 3, false) AS rewritten, count(*) AS records,
       count(*) FILTER (is_fake) AS fake_before,
       count(*) FILTER (if(year = 2025 AND month = 3, verdict, is_fake)) AS fake_after
FROM {classified("news_lake")} GROUP BY year, month, day
"""

REPROCESS_NEW_TEXTS = f"""
WITH articles AS (SELECT title, summary, true AS old FROM news_lake
                  UNION ALL SELECT title, summary, false FROM {MESSAGES}),
judged AS (SELECT text, old, verdict, model_failed, bool_or(old) OVER (PARTITION BY text) AS seen
           FROM {classified("articles")}),
runs AS (SELECT 1 AS run, *, true AS is_asked FROM judged WHERE old
         UNION ALL SELECT 2, *, model_failed OR NOT seen FROM judged)
SELECT run, count(*) AS records, count(*) FILTER (verdict) AS fake_records, count(DISTINCT text) AS texts,
       count(DISTINCT text) FILTER (is_asked) AS asked, count(DISTINCT text) FILTER (model_failed) AS failed
FROM runs GROUP BY run
"""
