"""Cluster headlines into stories, using shared summaries to link edited and syndicated articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newssift.functions.text import digest
from newssift.operators.graph import connected_components, merge_priority
from newssift.operators.headlines import with_headline
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize

# Shorter summaries are mostly boilerplate, which would link unrelated headlines.
MIN_LINKING_SUMMARY_LENGTH = 80


def cluster_stories(articles: DataFrame) -> DataFrame:
    """Assign each headline a ``story``, labelled by its minimum headline, with its headline and source counts."""
    link_key = F.when(
        F.length("summary") >= MIN_LINKING_SUMMARY_LENGTH, digest("summary")
    ).alias("link")
    deduped = with_headline(articles).select("headline", "source", link_key).distinct()
    nodes = materialize(deduped.withColumn("node", digest("headline")), "headlines")

    # Connect headlines that share a summary to one hub rather than pairwise, so edges don't outnumber rows.
    # The hub is the node they will all merge into in the first connected-components step.
    linked = nodes.filter(F.isnotnull("link")).select("link", "node")
    hubs = linked.groupBy("link").agg(
        F.min(merge_priority("node", step=0))["node"].alias("other")
    )
    components = connected_components(
        skew_aware_join(linked, hubs, ["link"]).select("node", "other")
    )

    members = skew_aware_join(nodes, components, ["node"], "left").select(
        "headline", "source", F.coalesce("component", "node").alias("component")
    )
    headlines = members.select("headline", "component").distinct()
    labels = headlines.groupBy("component").agg(
        F.min("headline").alias("story"), F.count("*").alias("story_headlines")
    )
    source_counts = members.groupBy("component").agg(
        F.count_distinct("source").alias("story_sources")
    )
    stories = materialize(labels.join(source_counts, "component"), "stories")
    return skew_aware_join(headlines, stories, ["component"]).drop("component")
