"""Replay the snapshot through the streams. Each plan runs its stream to completion and returns the final output."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift import sizing
from newssift.functions.charsets import decode_utf8
from newssift.functions.dates import RUN_SECONDS
from newssift.functions.literals import literal_table
from newssift.jobs.cycle import PipelineRunner
from newssift.jobs.report import COUNTS, IncrementalAuditor, read_report
from newssift.operators.copies import count_rows_by_sink
from newssift.operators.messages import decode_messages
from newssift.schemas import ARTICLE_SCHEMA, ARTICLE_FIELDS, MESSAGE_SCHEMA
from newssift.sources.sessions import SessionTable
from newssift.sources.snapshot import Snapshot
from newssift.streaming import alerts, articles, enrichment, monitors
from newssift.streaming.runner import StreamRun

TOPIC_AS_OF = datetime(2025, 4, 8, tzinfo=timezone.utc)

_RUN_REPORT_SCHEMA = (
    "run_start timestamp, published bigint, total_records bigint, records_last_24h bigint, "
    "missing_fields_records bigint, short_titles_records bigint, invalid_dates_records bigint, "
    "fake_records bigint, status string"
)


def topic_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the beginning and return every message with its value decoded as UTF-8."""
    snapshot = Snapshot(spark, data_dir)
    archive_path = snapshot.scratch("archive")
    _create_stream_run(snapshot).append_to(
        snapshot.restore_topic().read_stream(), archive_path
    ).awaitTermination()
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(archive_path)
        .withColumn("value", decode_utf8(F.col("value")))
    )


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all messages into an empty serving table and an empty lake, and return the lake's rows."""
    _, lake_df = _run_enrichment_stream(Snapshot(spark, data_dir))
    return lake_df


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages to both sinks and return each sink's total and fake row counts per source."""
    return count_rows_by_sink(
        *_run_enrichment_stream(Snapshot(spark, data_dir)), by=["source"]
    )


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for each six-hour slot that has payloads, in order, and return one report row per run."""
    snapshot = Snapshot(spark, data_dir)
    runs = snapshot.landing().split_by_run()
    runner = PipelineRunner(
        snapshot.new_topic(),
        snapshot.restore_serving_table(),
        snapshot.new_lake(),
        snapshot.classifier(),
        snapshot.scratch("checkpoint"),
        f"{snapshot.scratch('report')}/quality.json",
        audits=IncrementalAuditor(
            datetime.fromtimestamp((slot + 1) * RUN_SECONDS, timezone.utc)
            for slot in runs
        ),
    )
    feeds_df = snapshot.table("feeds")
    reports = []
    for slot, landing in runs.items():
        run_start = datetime.fromtimestamp(slot * RUN_SECONDS, timezone.utc)
        published_count, report = runner.run(feeds_df, landing.read(), run_start)
        metrics = report.get("metrics", {})
        fake_count = metrics["is_fake_distribution"].get("True", 0) if metrics else None
        reports.append(
            (
                run_start.isoformat(),
                published_count,
                *map(metrics.get, COUNTS),
                fake_count,
                report["status"],
            )
        )
    return literal_table(spark, reports, _RUN_REPORT_SCHEMA)


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish articles as feed payloads arrive in the landing zone, and return the articles in the topic."""
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.restore_landing()
    topic = snapshot.new_topic()
    run = StreamRun(snapshot.scratch("checkpoint"))
    enrichment.start_ingestion(
        snapshot.table("feeds"), landing, topic, run
    ).awaitTermination()
    return decode_messages(topic.read()).select(*ARTICLE_FIELDS)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's articles, deduplicated."""
    snapshot = Snapshot(spark, data_dir)
    output_path = snapshot.scratch("articles")
    articles.start_deduplication(
        snapshot.restore_topic(), output_path, _create_stream_run(snapshot)
    ).awaitTermination()
    return spark.read.schema(ARTICLE_SCHEMA).parquet(output_path)


def stream_article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's messages and return the latest record for each source and title."""
    snapshot = Snapshot(spark, data_dir)
    current_table = articles.current_article_table(spark, snapshot.scratch("current"))
    articles.start_upserting(
        snapshot.restore_topic(), current_table, _create_stream_run(snapshot)
    ).awaitTermination()
    return current_table.read()


def stream_quality_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = TOPIC_AS_OF
) -> DataFrame:
    """Return the topic's cumulative data quality metrics from the stream's final report."""
    snapshot = Snapshot(spark, data_dir)
    path = f"{snapshot.scratch('report')}/quality.json"
    monitors.start_quality_metrics(
        snapshot.restore_topic(), as_of, path, _create_stream_run(snapshot)
    ).awaitTermination()
    return read_report(spark, path).select(*COUNTS, "malformed_records", "status")


def stream_verdict_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdict counts per source and six-hour window."""
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.restore_topic()
    window_table = monitors.verdict_window_table(spark, snapshot.scratch("windows"))
    monitors.start_verdict_windows(
        topic, snapshot.classifier(), window_table, _create_stream_run(snapshot)
    ).awaitTermination()
    return window_table.read()


def stream_scrape_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's messages and return one row per scrape session."""
    snapshot = Snapshot(spark, data_dir)
    session_table = SessionTable(spark, snapshot.scratch("sessions"))
    monitors.start_scrape_sessions(
        snapshot.restore_topic(), session_table, _create_stream_run(snapshot)
    ).awaitTermination()
    return session_table.read()


def stream_known_fakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each message whose headline is flagged as fake in the serving table."""
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.restore_topic()
    alert_table = alerts.known_fake_alert_table(spark, snapshot.scratch("alerts"))
    serving_df = snapshot.spread("news_articles")
    alerts.start_known_fake_alerts(
        topic, serving_df, alert_table, _create_stream_run(snapshot)
    ).awaitTermination()
    return alert_table.read()


def stream_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of sources that sent the same headline within 24 hours of each other."""
    snapshot = Snapshot(spark, data_dir)
    output_table = alerts.corroboration_table(spark, snapshot.scratch("corroborated"))
    alerts.start_corroboration(
        snapshot.restore_topic(), output_table, _create_stream_run(snapshot)
    ).awaitTermination()
    return output_table.read().drop("bucket")


def _run_enrichment_stream(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    topic = snapshot.restore_topic()
    table = snapshot.new_serving_table()
    lake = snapshot.new_lake()
    enrichment.start_enrichment(
        topic, table, lake, snapshot.classifier(), _create_stream_run(snapshot)
    ).awaitTermination()
    return table.checkout(), lake.read()


def _create_stream_run(snapshot: Snapshot) -> StreamRun:
    messages_df = snapshot.table("raw_news")
    num_partitions = min(
        sizing.estimate_task_count(messages_df), sizing.shuffle_partitions(messages_df)
    )
    return StreamRun(snapshot.scratch("checkpoint"), state_partitions=num_partitions)
