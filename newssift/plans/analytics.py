"""Dashboards and analyses over the snapshot's stored articles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newssift.operators import (
    dashboards,
    dating,
    fact_checks,
    headlines,
    revisions,
    signals,
    stories,
    terms,
)
from newssift.operators.messages import decode_messages
from newssift.plans.quality import AS_OF
from newssift.sources.snapshot import Snapshot


def article_lookup(
    spark: SparkSession,
    data_dir: str,
    published_from: str | None = "2025-02-01",
    published_before: str | None = "2025-03-01",
    source: str | None = "Agence Azhebmere",
    is_fake: bool | None = False,
) -> DataFrame:
    """Return the stored articles that match the dashboard filters. Pass None to disable a filter."""
    articles = Snapshot(spark, data_dir).table("news_articles")
    return dashboards.filter_articles(
        articles, published_from, published_before, source, is_fake
    )


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the HTML left by RSS feeds from each stored summary."""
    return dashboards.clean_summaries(Snapshot(spark, data_dir).table("news_articles"))


def verdict_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate verdicts by source and publish month, with all subtotals."""
    return dashboards.build_verdict_cube(
        Snapshot(spark, data_dir).table("news_articles")
    )


def daily_fake_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and trailing seven-day share of fake news."""
    return dashboards.compute_daily_fake_trend(
        Snapshot(spark, data_dir).table("news_articles")
    )


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources from least to most frequently flagged as fake."""
    snapshot = Snapshot(spark, data_dir)
    return dashboards.rank_sources_by_reliability(
        snapshot.table("news_articles"), snapshot.table("outlets")
    )


def model_check_on_satire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model per language, using satire (fake) and press (real) articles as ground truth."""
    snapshot = Snapshot(spark, data_dir)
    return dashboards.evaluate_model_on_satire(
        snapshot.table("news_articles"), snapshot.table("outlets")
    )


def latest_verified_news(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each press outlet's ten latest articles that were classified as real and never flagged."""
    snapshot = Snapshot(spark, data_dir)
    return dashboards.get_latest_verified_news(
        snapshot.table("news_articles"), snapshot.table("outlets"), as_of
    )


def market_news_signal(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lexicon: DataFrame | None = None,
) -> DataFrame:
    """Detect unusual volume or sentiment in verified news for each day and market sector.

    ``lexicon`` defaults to the snapshot's ``market_terms`` table.
    """
    snapshot = Snapshot(spark, data_dir)
    verified = dashboards.get_verified_news(
        snapshot.table("news_articles"), snapshot.table("outlets"), as_of
    )
    return signals.compute_market_signals(
        verified, snapshot.table("market_terms") if lexicon is None else lexicon
    )


def market_signal_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest each sector's verified news sentiment against its returns up to three sessions later."""
    snapshot = Snapshot(spark, data_dir)
    verified = dashboards.get_verified_news(
        snapshot.table("news_articles"), snapshot.table("outlets"), as_of
    )
    return signals.backtest(
        verified, snapshot.table("market_terms"), snapshot.table("sector_prices")
    )


def corroborated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines published by multiple sources, and the source that published each first."""
    return headlines.find_corroborated_headlines(
        Snapshot(spark, data_dir).spread("news_articles")
    )


def fact_check_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match articles to the fact-checks that quote their titles."""
    snapshot = Snapshot(spark, data_dir)
    return fact_checks.match_fact_checks(
        snapshot.table("news_articles"), snapshot.table("outlets")
    )


def model_check_on_fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each source's fact-checked articles the model flagged independently."""
    return fact_checks.evaluate_model_on_fact_checks(
        fact_check_matches(spark, data_dir)
    )


def headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of titles that changed between messages."""
    return revisions.build_headline_history(
        decode_messages(Snapshot(spark, data_dir).spread("raw_news"))
    )


def extract_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's event date from the dates mentioned in its summary."""
    return dating.event_days(Snapshot(spark, data_dir).table("news_articles"))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten trending terms in real headlines."""
    return terms.find_trending_terms(Snapshot(spark, data_dir).table("news_articles"))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each headline to a story cluster."""
    return stories.cluster_stories(Snapshot(spark, data_dir).spread("news_articles"))


def source_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's trust score from the credibility of the headlines it publishes."""
    return headlines.compute_source_trust(
        Snapshot(spark, data_dir).spread("news_articles")
    )


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles in the data lake, per source and overall."""
    return dashboards.estimate_distinct_titles(
        Snapshot(spark, data_dir).table("news_lake")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent title terms in the data lake, separately for fake and real news."""
    return terms.estimate_frequent_terms(Snapshot(spark, data_dir).spread("news_lake"))


def fake_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how strongly each term in the data lake is associated with a fake verdict."""
    return terms.compute_fake_term_weights(Snapshot(spark, data_dir).table("news_lake"))
