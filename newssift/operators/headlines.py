"""Cross-source headline analysis: corroboration, first publisher and source trust scores.

A headline is a lowercased title with normalized whitespace. Short ones such as "Live" are dropped as uninformative.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newssift import sizing
from newssift.functions.binding import with_columns_no_pushdown
from newssift.functions.dates import is_within_duration
from newssift.functions.text import (
    MIN_HEADLINE_LENGTH,
    digest,
    normalize_title,
    is_non_empty,
)
from newssift.operators.dating import with_publish_time
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize, steps

CORROBORATION_WINDOW = timedelta(hours=24)

_NEUTRAL_PRIOR = 0.5


def with_headline(articles: DataFrame) -> DataFrame:
    """Add the normalized title as ``headline`` and drop rows where it is null or too short."""
    return with_columns_no_pushdown(articles, headline=normalize_title("title")).filter(
        F.length("headline") >= MIN_HEADLINE_LENGTH
    )


def known_fakes(articles: DataFrame) -> DataFrame:
    """Return headlines flagged at least once, with their flagged and total row counts."""
    counts = (
        with_headline(articles)
        .groupBy("headline")
        .agg(
            F.count_if("is_fake").alias("fake_records"),
            F.count("*").alias("stored_records"),
        )
    )
    return counts.filter(F.col("fake_records") > 0)


def find_corroborated_headlines(articles: DataFrame) -> DataFrame:
    """Return multi-source headlines with their first publisher and how many sources published them within a day."""
    dated = with_publish_time(
        with_headline(articles.filter(is_non_empty("source")))
    ).filter(F.isnotnull("published_at"))
    headline_sources = dated.groupBy("headline", "source").agg(
        F.min("published_at").alias("published_at"),
        F.bool_or("is_fake").alias("flagged"),
    )
    # Each headline now has one row per source, which bounds the window partition size.
    with_first_published = headline_sources.withColumn(
        "first_published", F.min("published_at").over(Window.partitionBy("headline"))
    )
    headlines = with_first_published.groupBy("headline").agg(
        F.min(
            F.when(F.col("published_at") == F.col("first_published"), F.col("source"))
        ).alias("first_source"),
        F.min("published_at").alias("first_published"),
        F.count("*").alias("sources"),
        F.count_if(
            is_within_duration("first_published", "published_at", CORROBORATION_WINDOW)
        ).alias("sources_24h"),
        F.count_if("flagged").alias("flagged_sources"),
    )
    return headlines.filter(F.col("sources") > 1)


def compute_source_trust(articles: DataFrame, iterations: int = 10) -> DataFrame:
    """Iteratively compute each source's ``trust`` (0 to 1) as the mean credibility of its distinct ``headlines``.

    A headline's credibility is the average of its prior (0 if ever flagged, 1 if scored and never flagged) and the mean
    trust of the sources that published it. All sources start at 0.5.
    """
    edges = _build_trust_edges(articles)
    # Partition by headline and cache, so each iteration shuffles only one partial sum per source and task.
    edges = (
        edges.repartition(sizing.estimate_task_count(edges), "group")
        .sortWithinPartitions("group")
        .persist()
    )
    try:
        with steps(articles.sparkSession) as checkpoint:
            trust = _aggregate_trust_by_source(
                edges.withColumn("support", F.lit(_NEUTRAL_PRIOR))
            )
            mean_trust = F.avg("trust").over(Window.partitionBy("group"))
            for _ in range(iterations - 1):
                edges_with_trust = skew_aware_join(
                    edges, checkpoint(trust.select("source", "trust")), ["source"]
                )
                trust = _aggregate_trust_by_source(
                    edges_with_trust.withColumn("support", mean_trust)
                )
            return materialize(trust, "trust")
    finally:
        edges.unpersist()


def _build_trust_edges(articles: DataFrame) -> DataFrame:
    """Build one edge per shared headline and source, plus one per source aggregating its exclusive headlines."""
    headline_sources = (
        with_headline(articles.filter(is_non_empty("source")))
        .groupBy("headline", "source")
        .agg(F.bool_or("is_fake").alias("flagged"))
    )
    headline_window = Window.partitionBy("headline")
    headline_priors = headline_sources.select(
        "source",
        F.when(F.count("*").over(headline_window) > 1, F.col("headline")).alias(
            "shared"
        ),
        F.coalesce(
            (~F.bool_or("flagged").over(headline_window)).cast("double"),
            F.lit(_NEUTRAL_PRIOR),
        ).alias("prior"),
    )
    edges = headline_priors.groupBy("source", "shared").agg(
        F.count("*").alias("headlines"), F.sum("prior").alias("priors")
    )
    group_key = digest("shared", F.when(F.isnull("shared"), F.col("source")))
    return materialize(
        edges.withColumn("group", group_key).drop("shared"), "trust-links"
    )


def _aggregate_trust_by_source(edges: DataFrame) -> DataFrame:
    credibility_sum = (F.col("priors") + F.col("headlines") * F.col("support")) / 2
    return edges.groupBy("source").agg(
        F.sum("headlines").alias("headlines"),
        (F.sum(credibility_sum) / F.sum("headlines")).alias("trust"),
    )
