"""Find trending terms, frequent terms and terms associated with a fake verdict."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newssift import sizing
from newssift.functions.dates import read_instant
from newssift.functions.text import distinct_words, build_model_input, words
from newssift.operators.dating import with_publish_time
from newssift.operators.skew import top_n_per_group
from newssift.sources.workspace import materialize

MIN_TERM_EXAMPLES = 5

_BASELINE_DAYS = 7

# Tracking this many terms keeps the sketch's count error below 0.04% of all occurrences.
_MAX_TRACKED_TERMS = 10_000
_MIN_TERM_FREQUENCY = 0.0015


def find_trending_terms(
    articles: DataFrame, limit: int = 10, min_titles: int = 2
) -> DataFrame:
    """Return each day's top terms by ``lift``: the count of real titles with the term, relative to the prior week."""
    real_articles = with_publish_time(articles.filter(~F.col("is_fake"))).filter(
        F.isnotnull("publish_day")
    )
    titles = real_articles.select("publish_day", "title").distinct()
    counts = titles.select(
        "publish_day", F.explode(distinct_words("title")).alias("term")
    )
    counts = counts.groupBy("publish_day", "term").agg(F.count("*").alias("titles"))
    # Window partitions stay small: even the most common term has only one row per day at this point.
    baseline_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("publish_day"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    scored = (
        counts.withColumn(
            "titles_before", F.coalesce(F.sum("titles").over(baseline_window), F.lit(0))
        )
        .withColumn("lift", F.col("titles") / (F.col("titles_before") + 1))
        .filter(F.col("titles") >= min_titles)
    )
    top_terms = top_n_per_group(
        scored,
        ["publish_day"],
        [F.desc("lift"), F.desc("titles"), F.col("term")],
        limit,
    )
    return top_terms.select(
        "publish_day", "place", "term", "titles", "titles_before", "lift"
    )


def estimate_frequent_terms(articles: DataFrame) -> DataFrame:
    """Estimate counts for the terms that make up at least about 0.15% of the title words for each verdict.

    Only fixed-size sketches are shuffled, regardless of vocabulary size. They are merged in two stages so that no
    single task has to merge them all.
    """
    shard = (F.spark_partition_id() % sizing.shuffle_partitions(articles)).alias(
        "shard"
    )
    terms = articles.filter(F.isnotnull("is_fake")).select(
        "is_fake", shard, words("title").alias("terms")
    )
    shard_sketches = (
        terms.select("is_fake", "shard", F.explode("terms").alias("term"))
        .groupBy("is_fake", "shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {_MAX_TRACKED_TERMS})").alias(
                "sketch"
            ),
            F.count("*").alias("total_terms"),
        )
    )
    verdict_sketches = shard_sketches.groupBy("is_fake").agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TERMS})").alias("sketch"),
        F.sum("total_terms").alias("total_terms"),
    )
    top_k = math.ceil(2 / _MIN_TERM_FREQUENCY)
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "term", "approx_count"
    )
    candidates = verdict_sketches.select("is_fake", estimates, "total_terms")
    return candidates.filter(
        F.col("approx_count") >= _MIN_TERM_FREQUENCY * F.col("total_terms")
    )


def build_labelled_examples(articles: DataFrame) -> DataFrame:
    """Return one row per scored ``text`` with its ``label`` (fake if any copy is) and earliest valid ``event_time``."""
    return (
        articles.filter(F.isnotnull("is_fake"))
        .groupBy(build_model_input().alias("text"))
        .agg(
            F.bool_or("is_fake").alias("label"),
            F.min(read_instant("event_date")).alias("event_time"),
        )
    )


def count_examples_by_term(
    examples: DataFrame, distinct_terms: Column
) -> tuple[DataFrame, int, int]:
    """Return ``fake_examples`` and ``real_examples`` per ``term``, excluding rare terms, and both class totals."""
    # Append an empty sentinel term to every example to get the class totals in the same pass.
    terms = F.explode(F.array_append(distinct_terms, "")).alias("term")
    counts = (
        examples.select("label", terms)
        .groupBy("term")
        .agg(
            F.count_if("label").alias("fake_examples"),
            F.count_if(~F.col("label")).alias("real_examples"),
        )
    )
    is_total = F.col("term") == ""
    is_common = F.col("fake_examples") + F.col("real_examples") >= MIN_TERM_EXAMPLES
    counts = materialize(counts.filter(is_total | is_common), "term-counts")
    [(_, n_fake, n_real)] = counts.filter(is_total).collect() or [("", 0, 0)]
    return counts.filter(~is_total), n_fake, n_real


def compute_fake_term_weights(articles: DataFrame) -> DataFrame:
    """Compute the smoothed ``ratio`` of each term's frequency in fake examples to its frequency in real examples."""
    counts, n_fake, n_real = count_examples_by_term(
        build_labelled_examples(articles), distinct_words("text")
    )
    ratio = ((F.col("fake_examples") + 1) / (n_fake + 2)) / (
        (F.col("real_examples") + 1) / (n_real + 2)
    )
    return counts.withColumn("ratio", ratio)
