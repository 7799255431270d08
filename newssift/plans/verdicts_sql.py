"""DuckDB reference queries for the classification and call log plans."""

from newssift.plans.common_sql import (
    CALL_SUCCEEDED,
    MESSAGES,
    MODEL_INPUT,
    classified,
    slot,
    with_translation_sql,
    utc,
)

MODEL_INPUTS = f"SELECT message_id, {MODEL_INPUT} AS text FROM {MESSAGES}"

TRANSLATE_ARTICLES = f"SELECT message_id, text, text_en, translation_failed FROM {with_translation_sql(MESSAGES)}"

CLASSIFY_ARTICLES = (
    f"SELECT message_id, verdict AS is_fake, model_failed FROM {classified(MESSAGES)}"
)

_CALLS = f"""(
    SELECT *, {CALL_SUCCEEDED} AS answered, CASE WHEN json_valid(body) THEN EXISTS (
        SELECT 1 FROM json_tree(try_cast(body AS JSON)) AS node
        WHERE NOT regexp_matches(node.fullkey, '^[$][.]text($|[.[])')
          AND ((node.atom ->> '$') ILIKE '%fake%' OR node.path <> '$' AND node.key ILIKE '%fake%')
    ) END AS is_fake
    FROM (SELECT DISTINCT * FROM model_calls))"""

DECODE_VERDICT = (
    f"SELECT request_id, attempt, is_fake FROM {_CALLS} WHERE http_status = 200"
)

CALL_MODEL = f"""
WITH calls AS {_CALLS}
SELECT request_id, if(one.answered, 1, 2) AS attempts,
       CASE WHEN one.answered THEN one.body WHEN two.answered THEN two.body END AS response,
       CASE WHEN one.answered OR two.answered THEN NULL WHEN two.http_status IS NULL THEN 'no_reply'
            WHEN two.http_status <> 200 THEN 'http_error' ELSE 'invalid_json' END AS error,
       CASE WHEN one.answered THEN one.is_fake WHEN two.answered THEN two.is_fake ELSE false END AS is_fake
FROM (SELECT DISTINCT request_id FROM calls)
LEFT JOIN (FROM calls WHERE attempt = 1) AS one USING (request_id)
LEFT JOIN (FROM calls WHERE attempt = 2) AS two USING (request_id)
"""

MODEL_OUTAGES = f"""
WITH calls AS (SELECT DISTINCT request_id, attempt, {slot(utc("called_at"))} AS run, {CALL_SUCCEEDED} AS ok FROM model_calls),
down AS (
    SELECT run, run - to_hours(6 * row_number() OVER (ORDER BY run)) AS stretch
    FROM calls GROUP BY run HAVING avg(ok::INT) < 0.5)
SELECT min(run) AS outage_start, max(run) + INTERVAL 6 HOUR AS outage_end, count(*) AS calls,
       count(*) FILTER (NOT ok) AS failed_calls, count(DISTINCT request_id) AS requests
FROM calls JOIN down USING (run) GROUP BY stretch
"""
