"""Streaming queries that monitor the topic. Each uses map-side aggregation and counts all late messages."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newssift.functions.dates import RUN_SECONDS, format_utc_datetime
from newssift.jobs.report import COUNTS, build_quality_summary, write_report
from newssift.operators.audit import (
    is_silent_model,
    quality_count_exprs,
    with_audit_status,
)
from newssift.operators.classify import classify
from newssift.operators.messages import decode_messages
from newssift.services.classifier import Classifier
from newssift.sources.keyed import KeyedTable
from newssift.sources.sessions import SessionTable
from newssift.sources.topic import Topic
from newssift.streaming.runner import MicroBatch, StreamRun


def start_quality_metrics(
    topic: Topic, as_of: datetime, report_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain running data quality counts over all messages, and overwrite the report after each batch.

    The count of recent rows is also a running total, so a restart reuses the ``as_of`` from the first start.
    """
    messages = topic.read_stream()
    as_of = datetime.fromisoformat(
        run.remember(messages.sparkSession, "as-of", format_utc_datetime(as_of))
    )
    totals = decode_messages(messages).agg(
        *quality_count_exprs(as_of), F.count_if("malformed").alias("malformed_records")
    )

    def update_report(batch: MicroBatch) -> None:
        audit_df = with_audit_status(batch.rows, silent_model=F.lit(False))
        data_quality = build_quality_summary(audit_df, [*COUNTS, "malformed_records"])
        write_report(batch.rows.sparkSession, data_quality, as_of, report_path)

    return run.for_each_batch(totals, update_report, "complete")


def verdict_window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for :func:`start_verdict_windows`, with one row per window and source."""
    schema = (
        "window_start timestamp, source string, "
        "messages bigint, fake_messages bigint, model_failures bigint, silent_model boolean"
    )
    return KeyedTable(spark, path, schema, ["window_start", "source"])


def start_verdict_windows(
    topic: Topic, classifier: Classifier, target: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Count predictions and model failures per source and six-hour window, and flag windows with no fake messages."""
    classified_df = classify(decode_messages(topic.read_stream()), classifier)
    window_counts = classified_df.groupBy(
        F.window("sent_at", f"{RUN_SECONDS} seconds"), "source"
    ).agg(
        F.count("*").alias("messages"),
        F.count_if("is_fake").alias("fake_messages"),
        F.count_if("model_failed").alias("model_failures"),
    )
    updates = window_counts.withColumns(
        {
            "window_start": F.col("window.start"),
            "silent_model": is_silent_model("messages", "fake_messages"),
        }
    )
    return run.for_each_batch(
        updates,
        lambda batch: target.merge(batch.rows, batch.id, batch.stream_id),
        "update",
    )


def start_scrape_sessions(
    topic: Topic, target: SessionTable, run: StreamRun
) -> StreamingQuery:
    """Sessionize each source's messages by send time. The query is stateless and append-only."""
    events = decode_messages(topic.read_stream()).select("source", "sent_at")
    return run.for_each_batch(
        events, lambda batch: target.append(batch.rows, batch.load_id)
    )
