"""Streaming queries that deduplicate the topic's messages into articles. Late messages are never dropped."""

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newssift.functions.text import digest
from newssift.operators.copies import UPSERT_KEY, get_latest_messages
from newssift.operators.messages import decode_messages
from newssift.schemas import ARTICLE_SCHEMA, ARTICLE_FIELDS
from newssift.sources.keyed import KeyedTable
from newssift.sources.topic import Topic
from newssift.streaming.runner import StreamRun


def start_deduplication(
    topic: Topic, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Append only the first occurrence of each article to ``output_path``. The state is 16 bytes per article."""
    articles = decode_messages(topic.read_stream()).where(~F.col("malformed"))
    keyed_df = articles.select(
        *ARTICLE_FIELDS, digest(*ARTICLE_FIELDS).alias("article_key")
    )
    deduplicated_df = keyed_df.where(
        _is_first_in_arrow_batch(F.col("article_key"))
    ).dropDuplicates(["article_key"])
    return run.append_to(deduplicated_df.drop("article_key"), output_path)


def current_article_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`start_upserting`, with one row per source and title."""
    schema = (
        f"{ARTICLE_SCHEMA}, first_seen timestamp, last_seen timestamp, sightings bigint"
    )
    return KeyedTable(spark, path, schema, UPSERT_KEY)


def start_upserting(topic: Topic, target: KeyedTable, run: StreamRun) -> StreamingQuery:
    """Upsert the latest message per source and title. An older, out-of-order message only counts as an occurrence."""
    updates = get_latest_messages(decode_messages(topic.read_stream()))
    return run.for_each_batch(
        updates,
        lambda batch: target.merge(batch.rows, batch.id, batch.stream_id),
        "update",
    )


def _is_first_in_arrow_batch(key: Column) -> Column:
    """Flag the first occurrence of each key within an Arrow batch, to drop duplicates before the shuffle.

    Streaming ``dropDuplicates`` shuffles every duplicate, and sends all duplicates of an article to a single task.
    """

    @F.pandas_udf("boolean")
    def is_first(keys: pd.Series) -> pd.Series:
        return ~keys.duplicated()

    return is_first.asNondeterministic()(key)
