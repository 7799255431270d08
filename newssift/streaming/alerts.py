"""Streaming queries that raise alerts on the headlines of incoming messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newssift.operators.corroboration import (
    DAILY_OCCURRENCE_SCHEMA,
    aggregate_daily_occurrences,
    find_unreported_pairs,
)
from newssift.operators.headlines import known_fakes, with_headline
from newssift.operators.messages import decode_messages
from newssift.operators.skew import skew_aware_join
from newssift.sources.logs import ParquetLog
from newssift.sources.topic import Topic
from newssift.sources.workspace import materialize, saved_for_retry
from newssift.streaming.runner import MicroBatch, StreamRun


def known_fake_alert_table(spark: SparkSession, path: str) -> ParquetLog:
    """Return the output table for :func:`start_known_fake_alerts`."""
    schema = "message_id bigint, source string, headline string, fake_records bigint, stored_records bigint"
    return ParquetLog(spark, path, schema)


def start_known_fake_alerts(
    topic: Topic, articles: DataFrame, alerts: ParquetLog, run: StreamRun
) -> StreamingQuery:
    """Emit one alert per message whose headline is flagged as fake in the stored ``articles`` as of query start."""
    fake_headlines = materialize(known_fakes(articles), "known-fakes")

    def write_alerts(batch: MicroBatch) -> None:
        alerts.append(
            skew_aware_join(batch.rows, fake_headlines, ["headline"]), batch.load_id
        )

    headlines = with_headline(decode_messages(topic.read_stream())).select(
        "message_id", "source", "headline"
    )
    return run.for_each_batch(headlines, write_alerts)


def corroboration_table(spark: SparkSession, path: str) -> ParquetLog:
    """Return the output table for :func:`start_corroboration`, partitioned by the headline's hash ``bucket``."""
    return ParquetLog(
        spark,
        path,
        "headline string, source_a string, source_b string, bucket int",
        ["bucket"],
    )


def start_corroboration(
    topic: Topic, reported_pairs: ParquetLog, run: StreamRun
) -> StreamingQuery:
    """Report each pair of sources that sent the same headline within a day of each other, once per headline.

    A stream-stream self-join would match every duplicate with every other. Instead, only each source's first and last
    occurrence of a headline per day and batch is stored, in a table under the checkpoint directory. Each batch prunes
    the history to the partitions within a day of its own, and the reported pairs to its headlines' buckets.
    """
    messages = topic.read_stream()
    history = ParquetLog(
        messages.sparkSession,
        f"{run.checkpoint}/sightings",
        DAILY_OCCURRENCE_SCHEMA,
        ["day"],
    )

    def report_new_pairs(batch: MicroBatch) -> None:
        occurrences = aggregate_daily_occurrences(decode_messages(batch.rows))
        with saved_for_retry(
            occurrences, f"{run.checkpoint}/prepared", f"batch-{batch.id}"
        ) as (new_occurrences, _):
            history.append(new_occurrences.hint("rebalance", "day"), batch.load_id)
            new_pairs = find_unreported_pairs(
                new_occurrences, history.read(), reported_pairs.read()
            )
            reported_pairs.append(new_pairs.hint("rebalance", "bucket"), batch.load_id)

    reported_pairs.create()
    return run.for_each_batch(messages, report_new_pairs)
