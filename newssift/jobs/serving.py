"""Jobs that update the serving table and its derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newssift import sizing
from newssift.operators.classify import classify
from newssift.operators.copies import (
    UPSERT_KEY,
    detect_article_changes,
    deduplicate_with_majority_verdict,
    current_articles,
)
from newssift.operators.messages import decode_messages
from newssift.operators.verification import verify_articles
from newssift.schemas import SERVING_FIELDS, SERVING_SCHEMA
from newssift.services.classifier import Classifier
from newssift.sources.folders import ParquetTable
from newssift.sources.serving import ServingTable
from newssift.sources.workspace import materialize

DEDUPLICATED_SCHEMA = f"{SERVING_SCHEMA}, copies bigint, conflicting boolean"


def refresh_verdicts(table: ServingTable, classifier: Classifier) -> DataFrame:
    """Reclassify all rows, e.g. after a model change. Return ``records`` counts by source, old and new verdict."""
    existing_df = table.checkout()
    classified_df = classify(
        sizing.spread(existing_df).withColumn("old_is_fake", F.col("is_fake")),
        classifier,
    )
    refreshed_df = materialize(classified_df, "refreshed")
    table.replace(existing_df, refreshed_df)
    transitions = refreshed_df.groupBy(
        "source", "old_is_fake", F.col("is_fake").alias("new_is_fake")
    )
    return transitions.agg(F.count("*").alias("records"))


def write_current_articles(articles: DataFrame, target: ServingTable) -> None:
    """Overwrite ``target`` with the current articles, one row per source and title."""
    target.replace(target.checkout(), current_articles(articles))


def upsert_articles(
    target: ServingTable, messages: DataFrame, classifier: Classifier
) -> DataFrame:
    """Upsert messages into a table of current articles, classifying only new or changed rows.

    Returns the upserted rows with the ``action`` taken. Only files that contain an updated article are rewritten. The
    upsert is idempotent: replaying the same messages writes nothing.
    """
    target.create()
    changes_df = classify(
        detect_article_changes(target.read(), decode_messages(messages)), classifier
    )
    changes_df = materialize(changes_df.select(*SERVING_FIELDS, "action"), "changes")
    if not changes_df.isEmpty():
        existing_df = target.checkout(
            lambda df: df.join(changes_df, list(UPSERT_KEY), "semi")
        )
        target.replace(
            existing_df,
            existing_df.join(changes_df, list(UPSERT_KEY), "anti").unionByName(
                changes_df.drop("action")
            ),
        )
    return changes_df


def write_deduplicated(articles: DataFrame, target: ParquetTable) -> None:
    """Overwrite ``target`` with the deduplicated articles and their copy counts."""
    target.replace(target.checkout(), deduplicate_with_majority_verdict(articles))


def write_verified(
    articles: DataFrame, outlets: DataFrame, target: ParquetTable
) -> None:
    """Overwrite ``target`` with the articles, their verification status and the supporting evidence."""
    target.replace(target.checkout(), verify_articles(articles, outlets))
