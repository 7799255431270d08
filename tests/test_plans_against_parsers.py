"""Compare plans that have no SQL equivalent against Python reference implementations on a full snapshot."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest

from newssift.plans import analytics, feeds, messages, quality, quality_sql, streams
from newssift.plans.common_sql import ARTICLE_COLUMNS, audit_counts_sql, classified
from newssift.schemas import ARTICLE_FIELDS
from tests import plain_extractors as plain
from tests.support import collect_multiset, rows


@pytest.fixture(scope="module")
def fetches(data_dir):
    return sorted(
        plain.read_fetches(data_dir),
        key=lambda fetch: (fetch.fetched_at, fetch.payload_id),
    )


@pytest.fixture(scope="module")
def rss_items(fetches):
    rss_fetches = [fetch for fetch in fetches if fetch.kind == "rss"]
    return [
        (fetch, *indexed_item)
        for fetch in rss_fetches
        for indexed_item in enumerate(
            plain.parse_rss_items(fetch.text, fetch.item_limit)
        )
    ]


def sightings(fetches, *kinds):
    selected_fetches = [fetch for fetch in fetches if fetch.kind in kinds or not kinds]
    return [
        (fetch.payload_id, position, *article)
        for fetch in selected_fetches
        for position, article in enumerate(fetch.articles)
    ]


def test_payload_scan(spark, data_dir, fetches):
    expected = [
        (f.payload_id, f.source, f.kind, f.item_limit, f.fetched_at, f.charset, f.text)
        for f in fetches
    ]
    assert collect_multiset(feeds.payload_scan(spark, data_dir)) == Counter(expected)


@pytest.mark.parametrize(
    ("plan", "kinds"),
    [
        (feeds.rss_extract, ["rss"]),
        (feeds.wp_posts_extract, ["wp"]),
        (feeds.html_article_extract, ["html"]),
        (feeds.union_feeds, ["rss", "wp", "html"]),
    ],
)
def test_extractors(spark, data_dir, fetches, plan, kinds):
    assert collect_multiset(plan(spark, data_dir)) == Counter(
        sightings(fetches, *kinds)
    )


def test_first_items(spark, data_dir, fetches):
    positions = feeds.first_items(spark, data_dir).select("payload_id", "item_pos")
    assert collect_multiset(positions) == Counter(row[:2] for row in sightings(fetches))


def test_summarize(spark, data_dir, rss_items):
    descriptions = [
        (fetch.payload_id, position, item.first_text("description"))
        for fetch, position, item in rss_items
    ]
    expected = [
        (*key, len(text), f"{text:.200}...")
        for *key, text in descriptions
        if text is not None
    ]
    assert collect_multiset(feeds.summarize(spark, data_dir)) == Counter(expected)


def test_normalize_feed_dates(spark, data_dir, rss_items):
    expected = Counter()
    for fetch, position, item in rss_items:
        raw_date = item.first_text("pubDate")
        parsed_date = plain.parse_feed_date(raw_date)
        expected[
            fetch.payload_id,
            position,
            raw_date,
            parsed_date or fetch.now,
            parsed_date is None,
        ] += 1
    assert collect_multiset(feeds.normalize_feed_dates(spark, data_dir)) == expected


@pytest.mark.parametrize("plan", [feeds.ingest_feeds, streams.stream_ingest_feeds])
def test_ingestion_publishes_every_article(spark, data_dir, fetches, plan):
    assert collect_multiset(plan(spark, data_dir)) == Counter(
        row[2:] for row in sightings(fetches)
    )


def test_ingest_new_articles(spark, data_dir, fetches):
    earliest_by_key = {row[2:5]: row for row in reversed(sightings(fetches))}
    assert collect_multiset(feeds.ingest_new_articles(spark, data_dir)) == Counter(
        earliest_by_key.values()
    )


def test_feed_health(spark, data_dir, fetches, duck):
    expected = Counter()
    for feed in duck.sql("SELECT feed_id, source, kind FROM feeds").fetchall():
        feed_fetches = [fetch for fetch in fetches if fetch.feed_id == feed[0]]
        titles = [article[1] for fetch in feed_fetches for article in fetch.articles]
        failure_counts = sum(fetch.http_status != 200 for fetch in feed_fetches), sum(
            not fetch.articles for fetch in feed_fetches
        )
        last_success_at = max(
            (fetch.fetched_at for fetch in feed_fetches if fetch.articles), default=None
        )
        expected[
            *feed,
            len(feed_fetches),
            *failure_counts,
            len(titles),
            len(set(titles)),
            last_success_at,
        ] += 1
    assert collect_multiset(feeds.feed_health(spark, data_dir)) == expected


def test_item_limit_losses(spark, data_dir, fetches):
    ingested_keys = defaultdict(set)
    positions = defaultdict(lambda: defaultdict(list))
    for fetch in fetches:
        feed = (fetch.feed_id, fetch.source, fetch.item_limit)
        ingested_keys[feed] |= {article[1:3] for article in fetch.articles}
        for position, article in [
            *enumerate(fetch.articles),
            *enumerate(replace(fetch, item_limit=10**6).articles),
        ]:
            positions[feed][article[1:3]].append(position)
    expected = [
        (
            *feed,
            len(positions_by_key),
            len(positions_by_key.keys() - ingested_keys[feed]),
            max(map(min, positions_by_key.values())) + 1,
        )
        for feed, positions_by_key in positions.items()
    ]
    assert collect_multiset(feeds.item_limit_losses(spark, data_dir)) == Counter(
        expected
    )


def test_landed_quality(spark, data_dir, fetches, duck):
    duck.register(
        "landed",
        pa.Table.from_pylist(
            [dict(zip(ARTICLE_FIELDS, row[2:])) for row in sightings(fetches)]
        ),
    )
    expected = duck.sql(f"""
        WITH news_articles AS (SELECT {ARTICLE_COLUMNS}, verdict AS is_fake FROM {classified("landed")})
        SELECT * EXCLUDE (records_last_24h) FROM ({quality_sql.QUALITY_BY_SOURCE})
    """)
    assert collect_multiset(
        quality.landed_quality(spark, data_dir)
    ) == collect_multiset(expected.to_arrow_table())


def test_scheduled_runs(spark, data_dir, fetches, duck):
    def get_slot_start(fetch):
        return fetch.fetched_at.replace(
            hour=fetch.fetched_at.hour // 6 * 6, minute=0, second=0, microsecond=0
        )

    slot_starts = sorted(set(map(get_slot_start, fetches)))
    published_rows = [
        dict(zip(ARTICLE_FIELDS, row), run=slot_starts.index(get_slot_start(fetch)))
        for fetch in fetches
        for row in fetch.articles
    ]
    duck.register("sent", pa.Table.from_pylist(published_rows))
    duck.sql(f"""
        CREATE OR REPLACE TABLE served AS
        SELECT {ARTICLE_COLUMNS}, verdict AS is_fake, run FROM {classified("sent")} UNION ALL SELECT *, -1 FROM news_articles
    """)
    expected = []
    for run, start in enumerate(slot_starts):
        cutoff = f"{start - timedelta(hours=18):%Y-%m-%dT%H:%M:%S}"
        counts_sql = f"count(*) FILTER (run = {run}), {audit_counts_sql(cutoff)}, count(*) FILTER (is_fake)"
        [metrics] = duck.sql(
            f"SELECT {counts_sql} FROM served WHERE run <= {run}"
        ).fetchall()
        expected.append(
            (start, *metrics, "WARNING" if any(metrics[3:6]) else "SUCCESS")
        )
    assert rows(streams.scheduled_runs(spark, data_dir)) == expected


def test_html_to_text(spark, data_dir, duck):
    def strip_html(summary):
        """Strip HTML, decoding only semicolon-terminated entities because summaries may be truncated mid-entity."""
        return plain.parse_html(re.sub(r"&(?!#?\w+;)", "&amp;", summary)).text()

    summaries = duck.sql(
        "SELECT summary, count(*) FROM news_articles WHERE summary NOT NULL GROUP BY ALL"
    ).fetchall()
    expected = [
        (summary, strip_html(summary), record_count)
        for summary, record_count in summaries
    ]
    assert collect_multiset(analytics.html_to_text(spark, data_dir)) == Counter(
        expected
    )


def test_message_encode(spark, data_dir, duck):
    parsed_rows = Counter(
        tuple(json.loads(text).values())
        for (text,) in rows(messages.message_encode(spark, data_dir))
    )
    assert parsed_rows == Counter(
        duck.sql(f"SELECT {ARTICLE_COLUMNS} FROM news_articles").fetchall()
    )


def test_topic_publish(spark, data_dir, duck):
    published_rows = rows(messages.topic_publish(spark, data_dir))
    assert Counter(row[1:] for row in published_rows) == Counter(
        duck.sql(f"SELECT {ARTICLE_COLUMNS} FROM news_lake").fetchall()
    )
    assert all(
        json.loads(text) == dict(zip(ARTICLE_FIELDS, fields))
        for text, *fields in published_rows
    )
