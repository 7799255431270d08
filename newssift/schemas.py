"""Explicit schemas. The package never uses schema inference."""

ARTICLE_FIELDS = ("source", "title", "summary", "event_date", "publish_date")
SERVING_FIELDS = (*ARTICLE_FIELDS, "is_fake")
PARTITION_FIELDS = ("year", "month", "day")
LAKE_FIELDS = (*SERVING_FIELDS, *PARTITION_FIELDS)

# Both dates are strings: feeds use inconsistent formats, and the audit needs the raw values.
ARTICLE_SCHEMA = "source string, title string, summary string, event_date string, publish_date string"
SERVING_SCHEMA = f"{ARTICLE_SCHEMA}, is_fake boolean"
LAKE_SCHEMA = f"{SERVING_SCHEMA}, year int, month int, day int"

OUTLET_SCHEMA = "source string, category string, lang string"
FEED_SCHEMA = "feed_id bigint, source string, kind string, url string, item_limit int"
PAYLOAD_SCHEMA = "payload_id bigint, feed_id bigint, fetched_at timestamp, http_status int, body binary"
MESSAGE_SCHEMA = "message_id bigint, sent_at timestamp, value binary"
MODEL_CALL_SCHEMA = (
    "request_id bigint, attempt int, called_at timestamp, source string, title string, "
    "http_status int, latency_ms int, body string"
)
GLOSSARY_SCHEMA = "word string, english string"
MODEL_TERM_SCHEMA = "term string, weight int"
MARKET_TERM_SCHEMA = "term string, sector string, direction int"
SECTOR_PRICE_SCHEMA = "sector string, closed_at timestamp, close_cents bigint"
