"""Deduplicate articles within a table, reconcile the two sinks, and detect changes over time.

Scrapers resend articles on every run, so any article may have a very large number of duplicates. These operators use
map-side partial aggregation to count duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import with_columns_no_pushdown
from newssift.functions.text import digest, is_non_empty
from newssift.operators.dating import with_date_partitions
from newssift.operators.skew import repeat_rows
from newssift.schemas import ARTICLE_FIELDS, LAKE_FIELDS, SERVING_FIELDS

# The current articles table holds one row per key; upserts update the value fields.
UPSERT_KEY = ("source", "title")
UPSERT_VALUE_FIELDS = ("summary", "event_date", "publish_date")


def deduplicate_with_majority_verdict(articles: DataFrame) -> DataFrame:
    """Return one row per article with its number of ``copies`` and their majority verdict. Ties resolve to fake."""
    fake_count = F.count_if("is_fake")
    real_count = F.count_if(~F.col("is_fake"))
    return articles.groupBy(*ARTICLE_FIELDS).agg(
        F.when(fake_count + real_count > 0, fake_count >= real_count).alias("is_fake"),
        F.count("*").alias("copies"),
        ((fake_count > 0) & (real_count > 0)).alias("conflicting"),
    )


def count_rows_by_sink(
    serving_df: DataFrame, lake_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count total and fake rows per group in the serving table and the lake, with one shuffle and no join."""
    in_table = F.col("in_table")
    is_fake = F.col("is_fake")
    return (
        _union_sinks(serving_df, lake_df)
        .groupBy(*by)
        .agg(
            F.count_if(in_table).alias("table_rows"),
            F.count_if(~in_table).alias("lake_rows"),
            F.count_if(in_table & is_fake).alias("table_fake"),
            F.count_if(~in_table & is_fake).alias("lake_fake"),
        )
    )


def find_sink_mismatches(serving_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Return the articles whose row count or fake count differs between the serving table and the lake."""
    mismatch_type = (
        F.when(F.col("lake_rows") == 0, "missing_in_lake")
        .when(F.col("table_rows") == 0, "missing_in_table")
        .when(F.col("table_rows") != F.col("lake_rows"), "count_differs")
        .when(F.col("table_fake") != F.col("lake_fake"), "verdict_differs")
    )
    return (
        count_rows_by_sink(serving_df, lake_df, ARTICLE_FIELDS)
        .withColumn("finding", mismatch_type)
        .filter(F.isnotnull("finding"))
    )


def find_rows_missing_from_lake(serving_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Return the rows to backfill so that the lake has at least as many rows per article as the serving table.

    They are marked fake if any of the article's rows in the serving table is.
    """
    in_table = F.col("in_table")
    articles = (
        _union_sinks(serving_df, lake_df)
        .groupBy(*ARTICLE_FIELDS)
        .agg(
            (F.count_if(in_table) - F.count_if(~in_table)).alias("lacking"),
            F.bool_or(F.when(in_table, F.col("is_fake"))).alias("is_fake"),
        )
    )
    return repeat_rows(
        with_date_partitions(articles).select(*LAKE_FIELDS, "lacking"), "lacking"
    )


def get_earliest_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate extracted articles by source, title and summary, keeping the earliest.

    Dates are not part of the deduplication key, since they may just be the fetch time.
    """
    occurrence = F.struct(
        "fetched_at", "payload_id", "item_pos", "event_date", "publish_date"
    )
    earliest = articles.groupBy("source", "title", "summary").agg(
        F.min(occurrence).alias("first")
    )
    return earliest.select("source", "title", "summary", "first.*").select(
        "payload_id", "item_pos", *ARTICLE_FIELDS
    )


def current_articles(articles: DataFrame) -> DataFrame:
    """Return the latest stored row for each source and title. Dates are compared as strings."""
    latest = F.max(F.struct("publish_date", "event_date", "summary", "is_fake")).alias(
        "newest"
    )
    grouped = articles.filter(_has_upsert_key()).groupBy(*UPSERT_KEY).agg(latest)
    return grouped.select(*UPSERT_KEY, "newest.*").select(*SERVING_FIELDS)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest decoded message per source and title, with first and last send times and a message count.

    Supports streaming input.
    """
    grouped = (
        messages.filter(_has_upsert_key())
        .groupBy(*UPSERT_KEY)
        .agg(
            F.max(F.struct("sent_at", "message_id", *UPSERT_VALUE_FIELDS)).alias(
                "latest"
            ),
            F.min("sent_at").alias("first_seen"),
            F.count("*").alias("sightings"),
        )
    )
    value_cols = [f"latest.{name}" for name in UPSERT_VALUE_FIELDS]
    return grouped.select(
        *UPSERT_KEY,
        *value_cols,
        "first_seen",
        F.col("latest.sent_at").alias("last_seen"),
        "sightings",
    )


def detect_article_changes(current_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the latest decoded messages that would insert or update a current article, each with its ``action``."""
    # Shuffle only a digest of the stored value fields.
    stored = current_df.select(
        *UPSERT_KEY, digest(*UPSERT_VALUE_FIELDS).alias("stored")
    )
    action = F.when(F.isnull("stored"), "inserted").when(
        F.col("stored") != digest(*UPSERT_VALUE_FIELDS), "updated"
    )
    joined = get_latest_messages(messages).join(stored, list(UPSERT_KEY), "left")
    return (
        with_columns_no_pushdown(joined, action=action)
        .filter(F.isnotnull("action"))
        .select(*ARTICLE_FIELDS, "action")
    )


def _has_upsert_key() -> Column:
    return is_non_empty("source") & is_non_empty("title")


def _union_sinks(serving_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    serving_rows = serving_df.select(*SERVING_FIELDS, F.lit(True).alias("in_table"))
    return serving_rows.unionByName(
        lake_df.select(*SERVING_FIELDS, F.lit(False).alias("in_table"))
    )
