"""Plans for writing, reading and validating topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.jobs import ingest
from newssift.operators.dating import with_date_partitions
from newssift.operators.messages import decode_messages, encode_messages
from newssift.schemas import ARTICLE_FIELDS, PARTITION_FIELDS
from newssift.sources.folders import ParquetTable
from newssift.sources.snapshot import Snapshot


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored article to a message string."""
    messages = encode_messages(Snapshot(spark, data_dir).table("news_articles"))
    return messages.select(F.col("value").cast("string").alias("message"))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake to an empty topic and return each message's raw text and parsed fields."""
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.new_topic()
    ingest.publish_articles(snapshot.spread("news_lake"), topic)
    return decode_messages(topic.read()).select(
        F.col("value").cast("string").alias("message"), *ARTICLE_FIELDS
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize each message into article fields, which are null for malformed messages."""
    decoded = decode_messages(Snapshot(spark, data_dir).spread("raw_news"))
    return decoded.select("message_id", *ARTICLE_FIELDS, "malformed")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all messages and return the quarantined ones with their rejection reason and size in bytes."""
    snapshot = Snapshot(spark, data_dir)
    accepted = ParquetTable(spark, snapshot.scratch("accepted"), ingest.ACCEPTED_SCHEMA)
    quarantine = ParquetTable(
        spark, snapshot.scratch("quarantine"), ingest.QUARANTINE_SCHEMA
    )
    ingest.quarantine_messages(snapshot.spread("raw_news"), accepted, quarantine)
    return quarantine.read().select(
        "message_id", "sent_at", "reason", F.octet_length("value").alias("value_bytes")
    )


def date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time and lake partition columns."""
    messages = with_date_partitions(
        decode_messages(Snapshot(spark, data_dir).spread("raw_news"))
    )
    return messages.select("message_id", "event_date", "event_time", *PARTITION_FIELDS)
