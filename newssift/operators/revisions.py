"""Build the version history of titles that publishers changed between scrapes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newssift.functions.text import digest, is_non_empty
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize

_ARTICLE_KEY = ("source", "publish_date", "summary")
_SORT_KEY = ("sent_at", "message_id")


def build_headline_history(decoded: DataFrame) -> DataFrame:
    """Return one row per title version of each revised article, with its validity interval and message count.

    Articles are keyed by source, publish date and summary. Every change starts a new version (SCD Type 2), including a
    revert to an earlier title. To avoid sending all of an article's messages to one task, they are range-partitioned
    into chunks. Runs of the same title are found per chunk, and versions are numbered from one summary row per chunk.
    """
    title_runs = materialize(
        _aggregate_title_runs_by_chunk(_filter_to_revised_articles(decoded)), "streaks"
    )
    runs_with_offsets = title_runs.join(
        _compute_chunk_start_versions(title_runs), ["article", "chunk"]
    )
    version = (F.col("opening_version") + F.col("streak")).cast("int").alias("version")
    versions = runs_with_offsets.groupBy(
        "article", *_ARTICLE_KEY, version, "title"
    ).agg(
        F.min("valid_from").alias("valid_from"), F.sum("sightings").alias("sightings")
    )
    ends = versions.select(
        "article",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(ends, ["article", "version"], "left").select(
        *_ARTICLE_KEY, "version", "title", "valid_from", "valid_to", "sightings"
    )


def _filter_to_revised_articles(decoded: DataFrame) -> DataFrame:
    is_valid = (
        is_non_empty("source")
        & is_non_empty("title")
        & is_non_empty("summary")
        & is_non_empty("publish_date")
    )
    keyed = decoded.filter(is_valid).select(
        digest(*_ARTICLE_KEY).alias("article"), *_ARTICLE_KEY, "title", *_SORT_KEY
    )
    messages = materialize(keyed, "messages")
    title_counts = messages.groupBy("article").agg(
        F.count_distinct("title").alias("titles")
    )
    return skew_aware_join(
        messages,
        title_counts.filter(F.col("titles") > 1).select("article"),
        ["article"],
        "semi",
    )


def _aggregate_title_runs_by_chunk(messages: DataFrame) -> DataFrame:
    chunked = messages.repartitionByRange("article", *_SORT_KEY).withColumn(
        "chunk", F.spark_partition_id()
    )
    chunk_window = Window.partitionBy("article", "chunk").orderBy(*_SORT_KEY)
    return (
        chunked.withColumn(
            "changed", F.col("title") != F.lag("title").over(chunk_window)
        )
        .withColumn("streak", F.count_if("changed").over(chunk_window))
        .groupBy("article", "chunk", "streak", *_ARTICLE_KEY, "title")
        .agg(F.min("sent_at").alias("valid_from"), F.count("*").alias("sightings"))
    )


def _compute_chunk_start_versions(title_runs: DataFrame) -> DataFrame:
    """Compute each chunk's first version number, continuing the previous chunk's version if the title is unchanged."""
    chunks = title_runs.groupBy("article", "chunk").agg(
        F.min_by("title", "streak").alias("opening_title"),
        F.max_by("title", "streak").alias("closing_title"),
        F.max("streak").alias("changes"),
    )
    article_window = Window.partitionBy("article").orderBy("chunk")
    starts_new_version = ~F.col("opening_title").eqNullSafe(
        F.lag("closing_title").over(article_window)
    )
    version_counts = chunks.withColumn(
        "new_versions", starts_new_version.cast("int") + F.col("changes")
    )
    start_version = F.sum("new_versions").over(article_window) - F.col("changes")
    return version_counts.select(
        "article", "chunk", start_version.alias("opening_version")
    )
