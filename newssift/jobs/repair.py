"""Reclassify articles that defaulted to real news because the model call failed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.text import digest, build_model_input
from newssift.operators.classify import classify_with_calls, classify_distinct_texts
from newssift.operators.messages import decode_messages
from newssift.operators.model_log import find_failed_articles, find_failed_requests
from newssift.operators.skew import skew_aware_join
from newssift.schemas import ARTICLE_FIELDS, SERVING_FIELDS
from newssift.services.classifier import Classifier
from newssift.sources.calls import CallLog
from newssift.sources.lake import Lake
from newssift.sources.serving import ServingTable
from newssift.sources.workspace import materialize


def repair_outage(
    messages: DataFrame,
    call_log: CallLog,
    sinks: Sequence[ServingTable | Lake],
    classifier: Classifier,
) -> DataFrame:
    """Reclassify the messages recorded as failed in the enrichment call log, and update the sinks.

    The new calls are logged last, as additional attempts. An interrupted repair is therefore completed by the next
    run, and after a completed repair only requests that failed again are retried. Returns the retried messages with
    ``is_fake`` and ``model_failed``.
    """
    failed_requests = find_failed_requests(call_log.read()).withColumnRenamed(
        "request_id", "message_id"
    )
    articles = decode_messages(messages.join(failed_requests, "message_id")).drop(
        "value"
    )
    classified_df = materialize(classify_with_calls(articles, classifier), "repaired")
    for sink in sinks:
        flag_articles(sink, classified_df.filter("is_fake"))
    call_log.append(classified_df, earlier_attempts=F.col("attempts"))
    return classified_df.drop("calls", "attempts")


def rescore_unanswered(
    table: ServingTable, calls: DataFrame, classifier: Classifier
) -> DataFrame:
    """Reclassify rows stored as real whose source and title match a failed request in any model's call log.

    This does not need the original messages, so it also works after they have expired from the topic. Returns all
    table rows, with ``rescored`` set to true for the reclassified ones.
    """
    failed_articles = materialize(
        find_failed_articles(calls).withColumn("suspect", F.lit(True)), "suspects"
    )
    needs_rescore = F.isnotnull("suspect") & F.col("is_fake").eqNullSafe(False)
    marked_df = skew_aware_join(
        table.checkout(), failed_articles, ["source", "title"], "left"
    ).withColumn("rescored", needs_rescore)

    retry_df = materialize(
        marked_df.filter("rescored")
        .drop("is_fake")
        .withColumn("text_key", digest(build_model_input())),
        "asked",
    )
    classified_df = skew_aware_join(
        retry_df,
        classify_distinct_texts(retry_df, build_model_input(), classifier),
        ["text_key"],
    )
    flag_articles(table, classified_df.filter("is_fake"))
    return (
        marked_df.filter(~F.col("rescored"))
        .unionByName(classified_df, True)
        .select(*SERVING_FIELDS, "rescored")
    )


def flag_articles(sink: ServingTable | Lake, fake_articles: DataFrame) -> None:
    """Update the given articles from real to fake, rewriting only the affected parts of the sink."""
    keys_df = materialize(
        fake_articles.select(_article_key(), F.lit(False).alias("is_fake")).distinct(),
        "fakes",
    )
    if keys_df.isEmpty():
        return
    flags_df = keys_df.withColumn("flagged", F.lit(True))
    snapshot_df = sink.checkout(
        lambda df: skew_aware_join(
            df.select("*", _article_key()), keys_df, keys_df.columns, "semi"
        )
    )
    joined_df = skew_aware_join(
        snapshot_df.select("*", _article_key()), flags_df, keys_df.columns, "left"
    )
    sink.replace(
        snapshot_df, joined_df.withColumn("is_fake", F.coalesce("flagged", "is_fake"))
    )


def _article_key() -> Column:
    return digest(*ARTICLE_FIELDS).alias("article_key")
