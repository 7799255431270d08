"""Plans for extracting articles from the snapshot's raw payloads and monitoring feed health."""

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.functions import text
from newssift.functions.dates import utc_date
from newssift.functions.markup import xml_to_text
from newssift.jobs import ingest
from newssift.operators import extract, freshness
from newssift.operators.formats import (
    FeedFormat,
    FrontPageFormat,
    RssFormat,
    WordPressFormat,
)
from newssift.operators.messages import decode_messages
from newssift.schemas import ARTICLE_FIELDS
from newssift.sources.snapshot import Snapshot


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload as decoded text, with its feed's source, kind and item limit."""
    decoded = _load_decoded_payloads(spark, data_dir)
    return decoded.select(
        "payload_id", "source", "kind", "item_limit", "fetched_at", "charset", "text"
    )


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payload into items, up to the feed's item limit, preserving their raw text."""
    return extract.explode_feed_items(_load_decoded_payloads(spark, data_dir)).select(
        "payload_id", "item_pos", "kind", "item.*"
    )


def rss_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract articles from each RSS payload, up to the item limit."""
    return _extract_feed_articles(spark, data_dir, RssFormat())


def wp_posts_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract posts from each WordPress payload, up to the item limit."""
    return _extract_feed_articles(spark, data_dir, WordPressFormat())


def html_article_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract headlines from each fact-checker's HTML page, up to the item limit."""
    return _extract_feed_articles(spark, data_dir, FrontPageFormat())


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract articles from all three feed formats in a single pass over the payloads, keeping duplicates."""
    return _extract_feed_articles(
        spark, data_dir, RssFormat(), WordPressFormat(), FrontPageFormat()
    )


def summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each RSS item's summary and the length of its full description."""
    items = extract.explode_feed_items(
        _load_decoded_payloads(spark, data_dir), [RssFormat()]
    )
    descriptions = items.filter(F.isnotnull("item.excerpt")).withColumn(
        "description", xml_to_text(F.col("item.excerpt"))
    )
    length = F.length("description").alias("description_length")
    return descriptions.select(
        "payload_id", "item_pos", length, text.summarize("description").alias("summary")
    )


def normalize_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize RSS item dates to ISO 8601, flagging those that fell back to the fetch time."""
    return extract.extract_feed_dates(_load_decoded_payloads(spark, data_dir))


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the articles from all payloads to an empty topic and read them back."""
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.new_topic()
    ingest.ingest_feeds(snapshot.table("feeds"), snapshot.payloads(), topic)
    return decode_messages(topic.read()).select(*ARTICLE_FIELDS)


def ingest_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in daily batches, skipping already published articles, and return each article's first occurrence."""
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.new_topic()
    registry = ingest.PublishedArticleRegistry(spark, snapshot.scratch("register"))
    fetched_at = F.col("fetched_at")
    for (day,) in sorted(
        snapshot.table("feed_payloads")
        .select(utc_date(fetched_at))
        .distinct()
        .collect()
    ):
        start = datetime.combine(day, time.min, timezone.utc)
        daily_payloads = snapshot.payloads().filter(
            (fetched_at >= start) & (fetched_at < start + timedelta(days=1))
        )
        registry.ingest_new_articles(snapshot.table("feeds"), daily_payloads, topic)
    return registry.read()


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure and article counts per feed."""
    snapshot = Snapshot(spark, data_dir)
    return freshness.compute_feed_health(snapshot.table("feeds"), snapshot.payloads())


def item_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of articles dropped by each feed's item limit and the limit needed to keep them all."""
    snapshot = Snapshot(spark, data_dir)
    return freshness.count_item_limit_losses(
        snapshot.table("feeds"), snapshot.payloads()
    )


def missed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's fetch gaps: consecutive scheduled runs that returned no data."""
    snapshot = Snapshot(spark, data_dir)
    return freshness.find_fetch_gaps(
        snapshot.table("feeds"), snapshot.table("feed_payloads")
    )


def _load_decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return extract.decode_payloads(snapshot.payloads(), snapshot.table("feeds"))


def _extract_feed_articles(
    spark: SparkSession, data_dir: str, *formats: FeedFormat
) -> DataFrame:
    articles = extract.extract_articles(
        _load_decoded_payloads(spark, data_dir), formats
    )
    return articles.select("payload_id", "item_pos", *ARTICLE_FIELDS)
