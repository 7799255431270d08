"""Data freshness metrics: feed health, outlet activity and ingestion lag."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newssift.functions.dates import (
    RUN_SECONDS,
    in_utc,
    run_number,
    run_start,
    seconds_between,
)
from newssift.functions.text import digest
from newssift.operators.audit import RECENT_WINDOW
from newssift.operators.dating import with_publish_time
from newssift.operators.extract import (
    decode_payloads,
    extract_articles,
    offered_articles,
)
from newssift.operators.skew import compute_value_ranks
from newssift.services.classifier import HTTP_OK
from newssift.sources.workspace import materialize

_LAG_BUCKET_SECONDS = 3_600


def compute_feed_health(feeds: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count fetch failures, extraction failures and extracted articles for every listed feed."""
    extracted = extract_articles(decode_payloads(payloads, feeds), keep_barren=True)
    is_article = F.isnotnull("item_pos")
    is_first_in_payload = F.coalesce("item_pos", F.lit(0)) == 0
    count_exprs = {
        "payloads": F.count_if(is_first_in_payload),
        "http_errors": F.count_if(
            is_first_in_payload & ~F.col("http_status").eqNullSafe(HTTP_OK)
        ),
        "barren_payloads": F.count_if(~is_article),
        "articles": F.count_if(is_article),
        "distinct_titles": F.count_distinct("title"),
    }
    feed_stats = extracted.groupBy("feed_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(F.when(is_article, F.col("fetched_at"))).alias("last_good_fetch"),
    )
    return (
        feeds.select("feed_id", "source", "kind")
        .join(feed_stats, "feed_id", "left")
        .fillna(0, list(count_exprs))
    )


def count_item_limit_losses(feeds: DataFrame, payloads: DataFrame) -> DataFrame:
    """For each feed with articles, count those in its payloads and those that never fell within its item limit.

    Articles are silently lost when a feed publishes more than its limit between two fetches. ``needed_limit`` is the
    lowest limit that would have captured every article at least once.
    """
    feed_cols = ["feed_id", "source", "item_limit"]
    by_article = offered_articles(decode_payloads(payloads, feeds)).groupBy(
        *feed_cols, digest("title", "summary")
    )
    return (
        by_article.agg(F.min("item_pos").alias("best_position"))
        .groupBy(*feed_cols)
        .agg(
            F.count("*").alias("offered_articles"),
            F.count_if(F.col("best_position") >= F.col("item_limit")).alias(
                "lost_articles"
            ),
            (F.max("best_position") + 1).alias("needed_limit"),
        )
    )


def find_fetch_gaps(feeds: DataFrame, payloads: DataFrame) -> DataFrame:
    """Find each feed's consecutive six-hourly runs without a successful fetch.

    The search covers the range from the first to the last fetch across all feeds.
    """
    run = run_number("fetched_at")
    run_range = payloads.agg(
        F.struct(F.min(run).alias("first"), F.max(run).alias("last"))
    ).scalar()
    successful_fetches = payloads.filter(
        (F.col("http_status") == HTTP_OK) & (F.octet_length("body") > 0)
    )
    successful_runs = (
        successful_fetches.select("feed_id", run.alias("run"))
        .distinct()
        .join(feeds, "feed_id", "semi")
    )
    # Add a sentinel success before the first run so every gap follows a success. A feed has at most one row per run.
    padded_runs = successful_runs.unionByName(
        feeds.select("feed_id", (run_range["first"] - 1).alias("run"))
    )
    run_pairs = padded_runs.withColumn(
        "next_run", F.lead("run").over(Window.partitionBy("feed_id").orderBy("run"))
    )
    start = F.col("run") + 1
    end = F.coalesce("next_run", run_range["last"] + 1)
    gaps = run_pairs.select(
        "feed_id",
        run_start(start).alias("gap_start"),
        run_start(end).alias("gap_end"),
        (end - start).alias("missed_runs"),
    )
    return gaps.filter(F.col("missed_runs") > 0)


def compute_ingest_lag(decoded: DataFrame) -> DataFrame:
    """Summarize the lag from each article's publication to its first message by source, with exact percentiles."""
    dated = with_publish_time(decoded).filter(F.isnotnull("published_at"))
    lags = dated.groupBy("source", "title", "publish_date").agg(
        F.min(seconds_between("published_at", "sent_at")).alias("lag")
    )
    ranked = compute_value_ranks(
        materialize(lags.select("source", "lag"), "lags"),
        ["source"],
        "lag",
        _LAG_BUCKET_SECONDS,
    )

    def count_articles_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("equal")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * (F.col("below") + F.col("equal")) >= percent * F.col("in_group"),
                F.col("lag"),
            )
        )

    return ranked.groupBy("source").agg(
        F.sum("equal").alias("articles"),
        count_articles_if(F.col("lag") < 0).alias("future_dated"),
        count_articles_if(F.col("lag") > RUN_SECONDS).alias("late"),
        percentile(50).alias("median_lag_s"),
        percentile(95).alias("p95_lag_s"),
    )


def compute_source_activity(
    outlets: DataFrame, articles: DataFrame, as_of: datetime
) -> DataFrame:
    """Classify each outlet as ``active``, ``stale`` or ``never`` published, using publish times up to ``as_of``."""
    as_of_utc = in_utc(as_of)
    published = with_publish_time(articles).filter(F.col("published_at") <= as_of_utc)
    source_stats = published.groupBy("source").agg(
        F.max("published_at").alias("last_published"),
        F.count_if(F.col("published_at") >= as_of_utc - RECENT_WINDOW).alias(
            "records_last_24h"
        ),
    )
    outlet_stats = (
        outlets.select("source", "category")
        .join(source_stats, "source", "left")
        .fillna(0, ["records_last_24h"])
    )
    state = (
        F.when(F.isnull("last_published"), "never")
        .when(F.col("records_last_24h") > 0, "active")
        .otherwise("stale")
    )
    return outlet_stats.withColumn("state", state)
