"""Publish articles to the topic and validate incoming messages."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift import sizing
from newssift.functions.text import digest
from newssift.operators.audit import with_rejection_reason
from newssift.operators.copies import get_earliest_articles
from newssift.operators.extract import decode_payloads, extract_articles
from newssift.operators.formats import FORMATS, FeedFormat
from newssift.operators.messages import decode_messages, encode_messages
from newssift.schemas import ARTICLE_SCHEMA, MESSAGE_SCHEMA
from newssift.sources.logs import ParquetLog
from newssift.sources.topic import Topic
from newssift.sources.workspace import materialize

ACCEPTED_SCHEMA = f"message_id bigint, sent_at timestamp, {ARTICLE_SCHEMA}"
QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"


def ingest_feeds(
    feeds: DataFrame,
    payloads: DataFrame,
    topic: Topic,
    load_id: str | None = None,
    formats: Sequence[FeedFormat] = FORMATS,
) -> int:
    """Publish all articles from the usable payloads, including duplicates, and return the message count."""
    articles = extract_articles(
        decode_payloads(sizing.repartition_evenly(payloads, "payload_id"), feeds),
        formats,
    )
    return publish_articles(articles, topic, load_id)


def publish_articles(
    articles: DataFrame, topic: Topic, load_id: str | None = None
) -> int:
    """Publish one message per row, for example to replay the lake, and return the message count."""
    return topic.publish(encode_messages(articles), load_id)


class PublishedArticleRegistry:
    """Tracks published articles so that re-scraped duplicates are not published again."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"payload_id bigint, item_pos int, {ARTICLE_SCHEMA}, article_key binary, run bigint, load_id string"
        self._table = ParquetLog(spark, path, schema)
        self._table.create()

    def read(self) -> DataFrame:
        """Return each published article with the ``payload_id`` and ``item_pos`` of its first occurrence."""
        return self._table.read().drop("article_key", "run", "load_id")

    def ingest_new_articles(
        self,
        feeds: DataFrame,
        payloads: DataFrame,
        topic: Topic,
        formats: Sequence[FeedFormat] = FORMATS,
    ) -> int:
        """Publish the articles that no previous run has published, and return their count.

        Articles are written to the registry first and published from there. If a run is interrupted between the two
        steps, the next run publishes its pending articles.
        """
        registry_df = self._table.read()
        last_run, last_load_id = registry_df.agg(
            F.max("run"), F.max_by("load_id", "run")
        ).first()
        recovered_count = self._publish(last_load_id, topic) if last_load_id else 0
        deduped_df = get_earliest_articles(
            extract_articles(decode_payloads(payloads, feeds), formats)
        )
        new_df = deduped_df.withColumn(
            "article_key", digest("source", "title", "summary")
        ).join(registry_df, "article_key", "anti")
        load_id = uuid.uuid4().hex
        self._table.append(
            new_df.withColumns(
                {"run": F.lit((last_run or 0) + 1), "load_id": F.lit(load_id)}
            )
        )
        return recovered_count + self._publish(load_id, topic)

    def _publish(self, load_id: str, topic: Topic) -> int:
        return publish_articles(
            self._table.read().filter(F.col("load_id") == load_id), topic, load_id
        )


def quarantine_messages(
    messages: DataFrame,
    accepted_log: ParquetLog,
    quarantine_log: ParquetLog,
    load_id: str | None = None,
) -> None:
    """Append valid messages to ``accepted_log`` as articles and the rest to ``quarantine_log``.

    Quarantined messages are stored with their raw bytes and a rejection reason.
    """
    validated_df = with_rejection_reason(decode_messages(messages))
    is_rejected = F.isnotnull("reason")
    validated_df = materialize(
        validated_df.withColumn("value", F.when(is_rejected, F.col("value"))),
        "screened",
    )
    accepted_log.append(validated_df.filter(~is_rejected), load_id)
    quarantine_log.append(validated_df.filter(is_rejected), load_id)
