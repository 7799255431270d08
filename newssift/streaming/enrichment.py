"""Streaming queries that ingest articles from landed payloads into the topic, and write them on to the sinks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newssift.jobs.ingest import ingest_feeds
from newssift.operators.classify import enrich, with_model_input
from newssift.operators.messages import decode_messages
from newssift.operators.scoring import FAKE_THRESHOLD, TextScorer
from newssift.schemas import ARTICLE_SCHEMA, LAKE_FIELDS, SERVING_FIELDS
from newssift.services.classifier import Classifier
from newssift.session import temporary_settings
from newssift.sources.calls import CallLog
from newssift.sources.landing import Landing
from newssift.sources.topic import Topic
from newssift.streaming.fan_out import FanOutWriter, OnError, Sink
from newssift.streaming.runner import StreamRun

SCORED_ROW_SCHEMA = (
    f"message_id bigint, {ARTICLE_SCHEMA}, is_fake boolean, text string, score double"
)

# Most of a batch falls on a single day, which Spark would otherwise write to the lake in 64 MB shuffle partitions.
_PIECE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PIECE_SIZE = "16m"


def start_ingestion(
    feeds: DataFrame, landing: Landing, topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Publish the articles in each payload as it lands. No payload is published twice."""
    payloads = landing.read_stream()
    return run.for_each_batch(
        payloads, lambda batch: ingest_feeds(feeds, batch.rows, topic, batch.load_id)
    )


def start_enrichment(
    topic: Topic,
    table: Sink,
    lake: Sink,
    classifier: Classifier,
    run: StreamRun,
    on_error: OnError = "stop",
    calls: CallLog | None = None,
) -> StreamingQuery:
    """Classify every message once, and append it to the serving table and then to the lake.

    Duplicate, late and malformed messages are all written. Each batch's outcome is logged, and recorded in the
    checkpoint directory for :func:`newssift.streaming.fan_out.read_outcomes`. If ``calls`` is set, every attempt is
    logged before either sink is written, so that :func:`newssift.jobs.repair.repair_outage` finds all failed calls.
    """
    sinks = {"table": table, "lake": lake}
    columns = ["sent_at", *LAKE_FIELDS]
    if calls:
        sinks = {"calls": calls, **sinks}
        columns = [*columns, "message_id", "calls"]
    enriched_df = enrich(
        topic.read_stream(), classifier, with_calls=bool(calls)
    ).select(*columns)
    spark = enriched_df.sparkSession
    with temporary_settings(
        spark, {_PIECE_SETTING: spark.conf.get(_PIECE_SETTING, _PIECE_SIZE)}
    ):
        return run.for_each_batch(
            enriched_df, FanOutWriter(sinks, run.checkpoint, on_error)
        )


def start_scoring(
    topic: Topic, model_path: str, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Score every message with a saved model instead of the external services, and append it to ``output_path``.

    A restart must use the same model, so that identical texts keep getting the same score.
    """
    messages = topic.read_stream()
    scorer = TextScorer.load(messages.sparkSession, model_path)
    if (
        run.remember(messages.sparkSession, "model-version", scorer.version)
        != scorer.version
    ):
        raise ValueError(f"{run.checkpoint} belongs to another model than {model_path}")
    scored_df = scorer.score(with_model_input(decode_messages(messages)))
    predictions = scored_df.withColumn("is_fake", F.col("score") >= FAKE_THRESHOLD)
    return run.append_to(
        predictions.select("message_id", *SERVING_FIELDS, "text", "score"), output_path
    )
