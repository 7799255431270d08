"""Classify the snapshot's messages and analyze the previous model's call log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.operators import classify, model_log
from newssift.operators.messages import decode_messages
from newssift.services.classifier import Classifier
from newssift.services.standins import build_offline_model, build_offline_translator
from newssift.services.web import (
    HttpModel,
    HttpTranslator,
    KeepAliveTransport,
    Transport,
)
from newssift.sources.snapshot import Snapshot

log = logging.getLogger(__name__)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input text for each message."""
    decoded_df = decode_messages(Snapshot(spark, data_dir).spread("raw_news"))
    return classify.with_model_input(decoded_df).select("message_id", "text")


def translate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's text and translation, falling back to the original text if translation fails."""
    translator = build_offline_translator(Snapshot(spark, data_dir).table("glossary"))
    return classify.translate(model_input(spark, data_dir), translator)


def classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's verdict, defaulting to false if the model request fails."""
    snapshot = Snapshot(spark, data_dir)
    classified_df = classify.classify(
        decode_messages(snapshot.spread("raw_news")), snapshot.classifier()
    )
    return classified_df.select("message_id", "is_fake", "model_failed")


def classify_with_live_services(
    spark: SparkSession, data_dir: str, transport: Transport = KeepAliveTransport()
) -> DataFrame:
    """Classify messages using the web services, once per distinct text and with limited concurrency.

    Endpoints are read from ``spark.newssift.translator.url`` and ``spark.newssift.model.url``. The optional
    ``spark.newssift.maxConcurrentCalls`` defaults to one call per core. If ``spark.newssift.answers`` is set to a
    directory, an interrupted run resumes from the responses cached there. A service with no URL falls back to its
    offline stub, with a warning. The ``translator`` and ``model`` columns record which service versions were used.
    """
    snapshot = Snapshot(spark, data_dir)
    translator_url, model_url, max_calls = (
        spark.conf.get(f"spark.newssift.{name}", None)
        for name in ("translator.url", "model.url", "maxConcurrentCalls")
    )
    if not (translator_url and model_url):
        log.warning(
            "the translator or the model has no address, so its stand-in answers"
        )
    translator = translator_url and HttpTranslator(translator_url, transport=transport)
    model = model_url and HttpModel(model_url, transport=transport)
    classifier = Classifier(
        translator or build_offline_translator(snapshot.table("glossary")),
        model or build_offline_model(snapshot.table("model_terms")),
        max_concurrent_calls=int(max_calls or spark.sparkContext.defaultParallelism),
    )
    articles_df = decode_messages(snapshot.spread("raw_news")).select(
        "message_id", "title", "summary"
    )
    version_columns = {
        "translator": F.lit(classifier.translator.version),
        "model": F.lit(classifier.model.version),
    }
    classified_df = classify.classify(
        articles_df, classifier, spark.conf.get("spark.newssift.answers", None)
    )
    return classified_df.drop("title", "summary").withColumns(version_columns)


def decode_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the verdict from each logged response."""
    return model_log.decode_logged_verdicts(
        Snapshot(spark, data_dir).spread("model_calls")
    )


def call_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's attempt count and final response or error under the retry policy."""
    return model_log.resolve_request_outcomes(
        Snapshot(spark, data_dir).spread("model_calls")
    )


def model_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's outage periods, during which articles were stored as real by default."""
    return model_log.detect_outages(Snapshot(spark, data_dir).spread("model_calls"))


def approx_model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily model latency, showing how close calls came to the timeout."""
    return model_log.compute_daily_latency(
        Snapshot(spark, data_dir).table("model_calls")
    )
