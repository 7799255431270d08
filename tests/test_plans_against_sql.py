"""Compare each plan that has reference SQL against DuckDB's result on a full snapshot."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from newssift.plans import (
    analytics,
    analytics_sql,
    feeds,
    feeds_sql,
    lake,
    lake_sql,
    messages,
    messages_sql,
    quality,
    quality_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    verdicts,
    verdicts_sql,
)
from newssift.services.classifier import ServiceResponse
from newssift.session import temporary_settings
from newssift.sources.snapshot import Snapshot
from tests.support import collect_multiset

SQL_BY_QUERY = {
    feeds.missed_fetches: feeds_sql.MISSED_FETCHES,
    messages.message_decode: messages_sql.MESSAGE_DECODE,
    messages.message_quarantine: messages_sql.MESSAGE_QUARANTINE,
    messages.date_partitions: messages_sql.DATE_PARTITIONS,
    verdicts.model_input: verdicts_sql.MODEL_INPUTS,
    verdicts.translate_articles: verdicts_sql.TRANSLATE_ARTICLES,
    verdicts.classify_articles: verdicts_sql.CLASSIFY_ARTICLES,
    verdicts.decode_verdict: verdicts_sql.DECODE_VERDICT,
    verdicts.call_model: verdicts_sql.CALL_MODEL,
    verdicts.model_outages: verdicts_sql.MODEL_OUTAGES,
    lake.lake_scan: lake_sql.LAKE_SCAN,
    lake.lake_append: lake_sql.LAKE_APPEND,
    lake.lake_compaction: lake_sql.LAKE_COMPACTION,
    lake.lake_backfill: lake_sql.LAKE_BACKFILL,
    lake.lake_commit: lake_sql.LAKE_COMMIT,
    lake.reprocess_history: lake_sql.REPROCESS_HISTORY,
    lake.reprocess_days: lake_sql.REPROCESS_DAYS,
    lake.reprocess_new_texts: lake_sql.REPROCESS_NEW_TEXTS,
    serving.serving_projection: serving_sql.LAKE_AS_SERVING_ROWS,
    serving.serving_table_load: serving_sql.LAKE_AS_SERVING_ROWS,
    serving.sink_reconciliation: serving_sql.SINK_RECONCILIATION,
    serving.collapse_copies: serving_sql.COLLAPSE_COPIES,
    serving.article_upsert: serving_sql.ARTICLE_UPSERT,
    serving.verdict_refresh: serving_sql.VERDICT_REFRESH,
    serving.rescore_unanswered: serving_sql.RESCORE_UNANSWERED,
    serving.verify_articles: serving_sql.VERIFY_ARTICLES,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.total_records: quality_sql.TOTAL_RECORDS,
    quality.records_last_24h: quality_sql.RECORDS_LAST_24H,
    quality.missing_fields_records: quality_sql.MISSING_FIELDS_RECORDS,
    quality.short_titles_records: quality_sql.SHORT_TITLES_RECORDS,
    quality.invalid_dates_records: quality_sql.INVALID_DATES_RECORDS,
    quality.is_fake_distribution: quality_sql.IS_FAKE_DISTRIBUTION,
    quality.silent_model_alert: quality_sql.SILENT_MODEL_ALERT,
    quality.anomaly_list: quality_sql.ANOMALY_LIST,
    quality.quality_flags: quality_sql.QUALITY_FLAGS,
    quality.validate_iso_dates: quality_sql.VALIDATE_ISO_DATES,
    quality.quality_by_source: quality_sql.QUALITY_BY_SOURCE,
    quality.quality_by_day: quality_sql.QUALITY_BY_DAY,
    quality.ingest_lag: quality_sql.INGEST_LAG,
    quality.stale_sources: quality_sql.STALE_SOURCES,
    analytics.article_lookup: analytics_sql.ARTICLE_LOOKUP,
    analytics.verdict_cube: analytics_sql.VERDICT_CUBE,
    analytics.daily_fake_trend: analytics_sql.DAILY_FAKE_TREND,
    analytics.source_reliability: analytics_sql.SOURCE_RELIABILITY,
    analytics.model_check_on_satire: analytics_sql.MODEL_CHECK_ON_SATIRE,
    analytics.latest_verified_news: analytics_sql.LATEST_VERIFIED_NEWS,
    analytics.market_news_signal: analytics_sql.MARKET_NEWS_SIGNAL,
    analytics.market_signal_backtest: analytics_sql.MARKET_SIGNAL_BACKTEST,
    analytics.corroborated_headlines: analytics_sql.CORROBORATED_HEADLINES,
    analytics.fact_check_matches: analytics_sql.FACT_CHECK_MATCHES,
    analytics.model_check_on_fact_checks: analytics_sql.MODEL_CHECK_ON_FACT_CHECKS,
    analytics.headline_revisions: analytics_sql.HEADLINE_REVISIONS,
    analytics.extract_event_dates: analytics_sql.EXTRACT_EVENT_DATES,
    analytics.trending_terms: analytics_sql.TRENDING_TERMS,
    analytics.story_clusters: analytics_sql.STORY_CLUSTERS,
    analytics.source_trust: analytics_sql.SOURCE_TRUST,
    analytics.fake_term_weights: analytics_sql.FAKE_TERM_WEIGHTS,
    streams.topic_stream_scan: streams_sql.TOPIC_STREAM_SCAN,
    streams.enrich_stream: streams_sql.ENRICH_STREAM,
    streams.fan_out: streams_sql.SINK_COUNTS_BY_SOURCE,
    streams.stream_drop_repeats: streams_sql.STREAM_DROP_REPEATS,
    streams.stream_article_upsert: streams_sql.STREAM_ARTICLE_UPSERT,
    streams.stream_quality_metrics: streams_sql.STREAM_QUALITY_METRICS,
    streams.stream_verdict_windows: streams_sql.STREAM_VERDICT_WINDOWS,
    streams.stream_scrape_sessions: streams_sql.STREAM_SCRAPE_SESSIONS,
    streams.stream_known_fakes: streams_sql.STREAM_KNOWN_FAKES,
    streams.stream_corroboration: streams_sql.STREAM_CORROBORATION,
}


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Yield a future per selected plan. Plans run concurrently because a single plan leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_plan_matches_its_sql
    ]
    plans = [item.callspec.params["plan"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        plan: pool.submit(lambda plan_fn: plan_fn(spark, data_dir).toArrow(), plan)
        for plan in plans
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_QUERY)
def test_plan_matches_its_sql(runs, duck, plan):
    result = runs[plan].result()
    expected = duck.sql(SQL_BY_QUERY[plan]).to_arrow_table()
    assert result.column_names == expected.column_names
    assert collect_multiset(result) == collect_multiset(expected)


def test_live_classification_uses_and_reports_stubs_when_urls_are_unset(
    spark, data_dir, duck
):
    result_df = verdicts.classify_with_live_services(spark, data_dir)
    stub_df = result_df.filter(
        "translator LIKE 'stand-in %' AND model LIKE 'stand-in %'"
    ).drop("translator", "model")
    assert collect_multiset(stub_df) == collect_multiset(
        duck.sql(verdicts_sql.CLASSIFY_ARTICLES).to_arrow_table()
    )


def test_live_classification_uses_http_clients_when_urls_are_set(spark, data_dir, duck):
    stub_classifier = Snapshot(spark, data_dir).classifier()

    def mock_http_post(url, document, timeout_s):
        if url == "https://model.example":
            return stub_classifier.model.post(document, timeout_s)
        return ServiceResponse(
            200,
            json.dumps(
                {
                    "translatedText": stub_classifier.translator.translate(
                        json.loads(document)["q"]
                    )
                }
            ),
        )

    url_settings = {
        f"spark.newssift.{service}.url": f"https://{service}.example"
        for service in ("translator", "model")
    }
    with temporary_settings(spark, url_settings):
        result_df = verdicts.classify_with_live_services(
            spark, data_dir, mock_http_post
        )
    http_df = result_df.filter(
        "translator LIKE 'https:%' AND model LIKE 'https:%'"
    ).drop("translator", "model")
    assert collect_multiset(http_df) == collect_multiset(
        duck.sql(verdicts_sql.CLASSIFY_ARTICLES).to_arrow_table()
    )
