"""DuckDB reference SQL for the message plans."""

from newssift.plans.common_sql import (
    ARTICLE_COLUMNS,
    MESSAGES,
    MISSING_FIELD,
    SHORT_TITLE,
    VALID_DATE,
    with_date_partitions_sql,
)

MESSAGE_DECODE = f"SELECT message_id, {ARTICLE_COLUMNS}, malformed FROM {MESSAGES}"

MESSAGE_QUARANTINE = f"""
SELECT message_id, sent_at,
       CASE WHEN malformed THEN 'malformed' WHEN {MISSING_FIELD} THEN 'missing_field'
            WHEN {SHORT_TITLE} THEN 'short_title' WHEN NOT {VALID_DATE} THEN 'invalid_date' END AS reason,
       octet_length(value)::INT AS value_bytes
FROM {MESSAGES} WHERE reason IS NOT NULL
"""

DATE_PARTITIONS = f"SELECT message_id, event_date, event_time, year, month, day FROM {with_date_partitions_sql(MESSAGES)}"
