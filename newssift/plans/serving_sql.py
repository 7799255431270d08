"""DuckDB reference queries for the serving table plans."""

from newssift.plans.analytics_sql import FACT_CHECK_MATCHES
from newssift.plans.common_sql import (
    CALL_SUCCEEDED,
    ARTICLE_COLUMNS,
    HEADLINE,
    MESSAGES,
    classified,
)

LAKE_AS_SERVING_ROWS = f"SELECT {ARTICLE_COLUMNS}, is_fake FROM news_lake"

SINK_RECONCILIATION = f"""
SELECT *, CASE WHEN lake_rows = 0 THEN 'missing_in_lake' WHEN table_rows = 0 THEN 'missing_in_table'
               WHEN table_rows <> lake_rows THEN 'count_differs'
               WHEN table_fake <> lake_fake THEN 'verdict_differs' END AS finding
FROM (
    SELECT {ARTICLE_COLUMNS}, count(*) FILTER (sink = 'table') AS table_rows, count(*) FILTER (sink = 'lake') AS lake_rows,
           count(*) FILTER (sink = 'table' AND is_fake) AS table_fake,
           count(*) FILTER (sink = 'lake' AND is_fake) AS lake_fake
    FROM (SELECT *, 'table' AS sink FROM news_articles UNION ALL SELECT {ARTICLE_COLUMNS}, is_fake, 'lake' FROM news_lake)
    GROUP BY ALL)
WHERE finding IS NOT NULL
"""

COLLAPSE_COPIES = f"""
SELECT {ARTICLE_COLUMNS}, avg(verdict::INT) >= 0.5 AS is_fake, count(*) AS copies, count(DISTINCT verdict) = 2 AS conflicting
FROM (SELECT {ARTICLE_COLUMNS}, is_fake AS verdict FROM news_articles) GROUP BY {ARTICLE_COLUMNS}
"""

ARTICLE_UPSERT = f"""
WITH stored AS (
    SELECT source, title, [summary, event_date, publish_date] AS old, is_fake AS old_verdict
    FROM news_articles WHERE source <> '' AND title <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY source, title ORDER BY
        publish_date DESC NULLS LAST, event_date DESC NULLS LAST, summary DESC NULLS LAST, is_fake DESC NULLS LAST)),
sent AS (
    SELECT source, title, [summary, event_date, publish_date] AS new, verdict
    FROM {classified(MESSAGES)} WHERE source <> '' AND title <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY source, title ORDER BY sent_at DESC, message_id DESC)),
merged AS (
    SELECT *, coalesce(new, old) AS details,
           CASE WHEN old IS NULL THEN 'inserted' WHEN details IS DISTINCT FROM old THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM stored FULL JOIN sent USING (source, title))
SELECT source, title, details[1] AS summary, details[2] AS event_date, details[3] AS publish_date,
       if(action = 'unchanged', old_verdict, verdict) AS is_fake, action
FROM merged
"""

VERDICT_REFRESH = f"""
SELECT source, is_fake AS old_is_fake, verdict AS new_is_fake, count(*) AS records
FROM {classified("news_articles")} GROUP BY ALL
"""

RESCORE_UNANSWERED = f"""
WITH suspects AS (
    SELECT source, title FROM model_calls
    WHERE request_id NOT IN (SELECT request_id FROM model_calls WHERE attempt IN (1, 2) AND {CALL_SUCCEEDED})),
marked AS (
    SELECT *, is_fake IS FALSE AND EXISTS (
        FROM suspects AS s WHERE s.source IS NOT DISTINCT FROM a.source AND s.title IS NOT DISTINCT FROM a.title
    ) AS rescored
    FROM news_articles AS a)
SELECT {ARTICLE_COLUMNS}, if(rescored, verdict, is_fake) AS is_fake, rescored FROM {classified("marked")}
"""

VERIFY_ARTICLES = f"""
WITH titles AS MATERIALIZED (
    SELECT source, title, category, {HEADLINE} AS headline, bool_or(is_fake) AS model_verdict
    FROM news_articles JOIN outlets USING (source) WHERE title <> '' AND category <> 'factcheck' GROUP BY ALL),
matches AS MATERIALIZED ({FACT_CHECK_MATCHES})
SELECT * EXCLUDE (category),
       CASE WHEN category = 'satire' THEN 'satire' WHEN fact_checks > 0 THEN 'disputed'
            WHEN model_verdict THEN 'flagged' WHEN other_outlets > 0 THEN 'corroborated'
            WHEN NOT model_verdict THEN 'passed' ELSE 'unchecked' END AS status
FROM (
    SELECT source, title, category, model_verdict,
           (SELECT count(*) FROM matches WHERE claim_source = own.source AND claim_title = own.title) AS fact_checks,
           (SELECT count(DISTINCT source) FROM titles WHERE category = 'press' AND source <> own.source
                AND headline = own.headline AND length(headline) >= 20) AS other_outlets
    FROM titles AS own)
"""
