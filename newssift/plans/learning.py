"""Plans for training models on the snapshot's lake."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from newssift.jobs import training
from newssift.operators import topics
from newssift.sources.snapshot import Snapshot
from newssift.streaming.enrichment import SCORED_ROW_SCHEMA, start_scoring
from newssift.streaming.runner import StreamRun

HOLDOUT_START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def train_fake_classifier(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a classifier on historical lake data and return its scores on the holdout set."""
    snapshot = Snapshot(spark, data_dir)
    model_path = snapshot.scratch("model")
    metrics_path = snapshot.scratch("figures")
    return training.train_and_evaluate(
        snapshot.table("news_lake"), holdout_start, model_path, metrics_path
    )


def stream_learned_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the whole lake, run streaming inference on the topic and return each message's score."""
    snapshot = Snapshot(spark, data_dir)
    model_path = snapshot.scratch("model")
    output_path = snapshot.scratch("scored")
    training.train_classifier(snapshot.table("news_lake"), model_path)
    run = StreamRun(snapshot.scratch("checkpoint"))
    start_scoring(
        snapshot.restore_topic(), model_path, output_path, run
    ).awaitTermination()
    return (
        spark.read.schema(SCORED_ROW_SCHEMA)
        .parquet(output_path)
        .select("message_id", "text", "score", "is_fake")
    )


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lake article a topic, shared across both languages, and that topic's market sector."""
    snapshot = Snapshot(spark, data_dir)
    lookup_tables = {
        name: snapshot.table(name) for name in ("glossary", "market_terms")
    }
    return topics.assign_topics(snapshot.table("news_lake"), **lookup_tables)
