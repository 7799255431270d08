"""Dashboard and analytics queries over the serving table.

Article counts are computed after deduplication. An article counts as fake if any of its duplicates is flagged.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.dates import in_utc
from newssift.functions.markup import html_to_text
from newssift.functions.text import is_non_empty
from newssift.operators.audit import VERDICT_COUNT_COLUMNS, verdict_count_exprs
from newssift.operators.dating import with_publish_time
from newssift.operators.skew import (
    skew_aware_join,
    top_n_per_group,
    compute_value_ranks,
)
from newssift.sources.workspace import materialize

_TRAILING_DAYS = 7
_SHARE_BUCKET_WIDTH = 0.001
# A sketch of 2^14 registers has a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def filter_articles(
    articles: DataFrame,
    published_from: str | None = None,
    published_before: str | None = None,
    source: str | None = None,
    is_fake: bool | None = None,
) -> DataFrame:
    """Return rows matching all given filters. Dates are compared as strings so the predicates can use table indexes."""
    if published_from is not None:
        articles = articles.filter(F.col("publish_date") >= published_from)
    if published_before is not None:
        articles = articles.filter(F.col("publish_date") < published_before)
    if source is not None:
        articles = articles.filter(F.col("source") == source)
    if is_fake is not None:
        articles = articles.filter(F.col("is_fake") == is_fake)
    return articles


def clean_summaries(articles: DataFrame) -> DataFrame:
    """Return each distinct summary with its ``records`` count and its HTML-stripped ``plain_text``."""
    summaries = (
        articles.filter(F.isnotnull("summary"))
        .groupBy("summary")
        .agg(F.count("*").alias("records"))
    )
    return summaries.select(
        "summary", html_to_text(F.col("summary")).alias("plain_text"), "records"
    )


def build_verdict_cube(articles: DataFrame) -> DataFrame:
    """Count rows by verdict for each source and UTC publish month, including all subtotals."""
    month = F.date_format("publish_day", "yyyy-MM").alias("publish_month")
    monthly_counts = (
        with_publish_time(articles)
        .groupBy("source", month)
        .agg(F.count("*").alias("records"), *verdict_count_exprs())
    )
    count_cols = ["records", *VERDICT_COUNT_COLUMNS.values()]
    # Cube the pre-aggregated counts to avoid expanding the full table fourfold.
    cube = monthly_counts.cube("source", "publish_month").agg(
        (F.grouping("source") == 1).alias("all_sources"),
        (F.grouping("publish_month") == 1).alias("all_months"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    fake_share = F.try_divide(
        "fake_records", F.col("fake_records") + F.col("real_records")
    )
    return cube.select(
        "all_sources",
        "all_months",
        "source",
        "publish_month",
        *count_cols,
        fake_share.alias("fake_share"),
    )


def compute_daily_fake_trend(articles: DataFrame) -> DataFrame:
    """Compute the share of fake articles per publish day and over the 7-day rolling window ending on that day."""
    dated = with_publish_time(articles).filter(F.isnotnull("publish_day"))
    daily_counts = (
        _aggregate_verdicts(dated, "publish_day", "source", "title")
        .groupBy("publish_day")
        .agg(*_article_count_exprs())
    )
    # Explode each day's counts into the seven windows that include it to avoid a single-partition sort.
    exploded = daily_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(_TRAILING_DAYS - 1)))
    )

    def same_day_sum(count_col: str) -> Column:
        return F.sum(F.when(F.col("age") == 0, F.col(count_col)))

    trend = exploded.groupBy(F.date_add("publish_day", "age").alias("publish_day")).agg(
        same_day_sum("articles").alias("articles"),
        same_day_sum("fake_articles").alias("fake_articles"),
        (same_day_sum("fake_articles") / same_day_sum("articles")).alias("fake_share"),
        (F.sum("fake_articles") / F.sum("articles")).alias("fake_share_7d"),
    )
    return trend.filter(F.isnotnull("articles"))


def rank_sources_by_reliability(
    articles: DataFrame, outlets: DataFrame, min_articles: int = 11
) -> DataFrame:
    """Rank sources with at least ``min_articles`` scored articles by ascending fake share. Ties share a rank."""
    titles = _aggregate_verdicts(
        articles.filter(is_non_empty("source")), "source", "title"
    )
    counts = (
        titles.groupBy("source")
        .agg(*_article_count_exprs())
        .filter(F.col("articles") >= min_articles)
    )
    source_stats = materialize(
        counts.withColumn("fake_share", F.col("fake_articles") / F.col("articles")),
        "sources",
    )
    ranks = compute_value_ranks(source_stats, [], "fake_share", _SHARE_BUCKET_WIDTH)
    rank = (F.col("below") + 1).cast("int").alias("reliability_rank")
    ranked = source_stats.join(ranks, "fake_share").join(outlets, "source", "left")
    return ranked.select(
        "source", "category", "articles", "fake_articles", "fake_share", rank
    )


def evaluate_model_on_satire(articles: DataFrame, outlets: DataFrame) -> DataFrame:
    """Compute the model's flag rates on satire and press articles per language. Neither needs labelled data."""
    source_counts = (
        _aggregate_verdicts(articles, "source", "title", "summary")
        .groupBy("source")
        .agg(*_article_count_exprs())
    )
    categorized = source_counts.join(
        outlets.filter(F.col("category").isin("satire", "press")), "source"
    )
    flagged_count = F.col("fake_articles")
    total_count = F.col("articles")

    def category_sum(category: str, count: Column) -> Column:
        return F.sum(F.when(F.col("category") == category, count).otherwise(0))

    return categorized.groupBy("lang").agg(
        category_sum("satire", flagged_count).alias("satire_flagged"),
        category_sum("satire", total_count - flagged_count).alias("satire_passed"),
        category_sum("press", flagged_count).alias("press_flagged"),
        category_sum("press", total_count - flagged_count).alias("press_passed"),
        F.try_divide(
            category_sum("satire", flagged_count), category_sum("satire", total_count)
        ).alias("satire_recall"),
        F.try_divide(
            category_sum("press", flagged_count), category_sum("press", total_count)
        ).alias("press_flag_rate"),
    )


def get_verified_news(
    articles: DataFrame, outlets: DataFrame, as_of: datetime
) -> DataFrame:
    """Return press articles published by ``as_of`` that were scored and never flagged, with ``published_at``."""
    titles = (
        with_publish_time(articles.filter(is_non_empty("title")))
        .groupBy("source", "title")
        .agg(
            F.min("published_at").alias("published_at"),
            F.bool_or("is_fake").alias("flagged"),
        )
    )
    verified = titles.filter(
        ~F.col("flagged") & (F.col("published_at") <= in_utc(as_of))
    ).drop("flagged")
    return skew_aware_join(
        verified,
        outlets.filter(F.col("category") == "press").select("source"),
        ["source"],
        "semi",
    )


def get_latest_verified_news(
    articles: DataFrame, outlets: DataFrame, as_of: datetime, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` verified articles for each press outlet."""
    newest_first = [F.col("published_at").desc(), F.col("title")]
    latest = top_n_per_group(
        get_verified_news(articles, outlets, as_of), ["source"], newest_first, limit
    )
    return latest.select("source", "place", "title", "published_at")


def estimate_distinct_titles(articles: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct title counts, per source and overall, in one scan."""
    # Hash the title first because HLL sketches ignore empty strings.
    title_hash = F.when(F.isnotnull("title"), F.xxhash64("title"))
    per_source = articles.groupBy("source").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(title_hash, _HLL_LG_CONFIG_K).alias("sketch"),
    )
    overall = per_source.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    combined = per_source.withColumn("all_sources", F.lit(False)).unionByName(
        overall.withColumn("all_sources", F.lit(True)), allowMissingColumns=True
    )
    return combined.select(
        "all_sources",
        "source",
        "records",
        F.hll_sketch_estimate("sketch").alias("approx_titles"),
    )


def _aggregate_verdicts(articles: DataFrame, *key_cols: str) -> DataFrame:
    return (
        articles.filter(F.isnotnull("is_fake"))
        .groupBy(*key_cols)
        .agg(F.bool_or("is_fake").alias("is_fake"))
    )


def _article_count_exprs() -> list[Column]:
    return [
        F.count("*").alias("articles"),
        F.count_if("is_fake").alias("fake_articles"),
    ]
