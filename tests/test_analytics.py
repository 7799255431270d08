"""Test analytics boundary conditions and compare distributed algorithms with brute-force implementations."""

import random
from datetime import date
from itertools import groupby, product
from statistics import mean

import pytest

from newssift.operators import copies, dashboards, freshness, headlines, terms
from newssift.operators.fact_checks import match_fact_checks
from newssift.operators.graph import connected_components
from newssift.operators.messages import decode_messages
from newssift.operators.revisions import build_headline_history
from newssift.operators.signals import (
    backtest,
    compute_market_signals,
    score_sector_sentiment,
)
from newssift.operators.stories import cluster_stories
from newssift.schemas import MARKET_TERM_SCHEMA, OUTLET_SCHEMA, SECTOR_PRICE_SCHEMA
from newssift.sources.snapshot import Snapshot
from tests.support import (
    april_timestamp,
    article,
    articles,
    collect_multiset,
    create_df,
    message,
    messages,
    rows,
    utc,
)

HOUR, DAY = 3600, 86_400
LEXICON = [
    ("oil", "energy", 0),
    ("wheat", "farming", 0),
    ("soars", None, 1),
    ("slumps", None, -1),
]


def at(offset_seconds):
    return april_timestamp(offset_seconds).isoformat()


@pytest.fixture
def outlets(spark):
    categories = {
        "Daily": "press",
        "Post": "press",
        "Spoof": "satire",
        "Checks": "factcheck",
    }
    records = [(source, category, "en") for source, category in categories.items()]
    return create_df(spark, OUTLET_SCHEMA, records)


def test_deduplication_uses_majority_verdict_and_breaks_ties_as_fake(spark):
    verdicts = {
        "tie": [True, False, None],
        "real": [True, False, False],
        "": [None],
        None: [True],
    }
    df = articles(
        spark,
        [
            article(title, is_fake=verdict)
            for title, votes in verdicts.items()
            for verdict in votes
        ],
    )
    deduplicated_df = copies.deduplicate_with_majority_verdict(df).select(
        "title", "is_fake", "copies", "conflicting"
    )
    expected = {
        ("tie", True, 3, True),
        ("real", False, 3, True),
        ("", None, 1, False),
        (None, True, 1, False),
    }
    assert set(rows(deduplicated_df)) == expected
    assert rows(copies.find_sink_mismatches(df, df)) == []


def test_article_filters_are_optional_and_never_match_null(spark):
    df = articles(spark, [article(), article(source=None, date=None, is_fake=None)])
    filters = [
        {},
        {"published_from": ""},
        {"published_before": "3"},
        {"source": "Daily"},
        {"is_fake": False},
    ]
    assert [dashboards.filter_articles(df, **kwargs).count() for kwargs in filters] == [
        2,
        1,
        1,
        1,
        1,
    ]


def test_trailing_week_window_uses_calendar_days(spark):
    verdicts = [(1, True), (1, False), (7, False), (8, False), (9, None)]
    days = [(f"2025-03-{day:02}", verdict) for day, verdict in verdicts]
    trend_df = dashboards.compute_daily_fake_trend(
        articles(spark, [article(date=day, is_fake=verdict) for day, verdict in days])
    )
    assert sorted(rows(trend_df)) == [
        (date(2025, 3, 1), 1, 1, 1.0, 1.0),
        (date(2025, 3, 7), 1, 0, 0.0, 0.5),
        (date(2025, 3, 8), 1, 0, 0.0, 0.0),
    ]


def test_source_activity_applies_utc_offsets_and_ignores_future_dates(spark, outlets):
    dates = {
        "Daily": "2025-03-30T23:00:00-01:00",
        "Post": "2025-03-31T00:59:59+01:00",
        "Spoof": "2025-04-01T00:00:01",
    }
    df = articles(
        spark, [article(source=source, date=text) for source, text in dates.items()]
    )
    activity_df = freshness.compute_source_activity(
        outlets, df, april_timestamp(0)
    ).select("source", "state")
    assert dict(rows(activity_df)) == {
        "Daily": "active",
        "Post": "stale",
        "Spoof": "never",
        "Checks": "never",
    }


def test_verified_news_excludes_articles_with_any_flagged_duplicate(spark, outlets):
    records = [
        article("flagged"),
        article("flagged", date=None, is_fake=True),
        article("unscored", is_fake=None),
    ]
    records += [article("b"), article("a"), article(source="Spoof")]
    records += [article("c"), article("c", date="2025-01-01", is_fake=None)]
    latest_df = dashboards.get_latest_verified_news(
        articles(spark, records), outlets, april_timestamp(0), limit=2
    )
    assert sorted(rows(latest_df.drop("published_at"))) == [
        ("Daily", 1, "a"),
        ("Daily", 2, "b"),
    ]


def test_corroboration_window_is_24_hours_across_dst_change(spark):
    dates = {
        "b": "2025-03-08T12:00",
        "a": "2025-03-08T12:00",
        "c": "2025-03-09T12:00",
        "d": "2025-03-09T12:00:01",
    }
    title = "Wheat  prices double overnight"
    df = articles(
        spark, [article(title, source, date=text) for source, text in dates.items()]
    )
    corroborated_df = headlines.find_corroborated_headlines(df)
    assert rows(corroborated_df) == [
        ("wheat prices double overnight", "a", utc("2025-03-08T12:00"), 4, 3, 0)
    ]


def test_headline_history_matches_sequential_reference(spark, no_broadcasts):
    rng = random.Random(2)
    # Skewed input: most messages belong to one article, and many have the same timestamp.
    events = [
        (rng.choice("aaaabc"), rng.randrange(9), n, rng.choice("xxxxxy"))
        for n in range(400)
    ]
    events += [("unrevised", 0, 400, "x"), ("unrevised", 1, 401, "x")]
    expected = []
    for summary in "abc":
        article_events = sorted(row for row in events if row[0] == summary)
        runs = [list(run) for _, run in groupby(article_events, key=lambda row: row[3])]
        start_times = [april_timestamp(run[0][1]) for run in runs] + [None]
        for n, run in enumerate(runs):
            expected.append(
                (
                    summary,
                    n + 1,
                    run[0][3],
                    start_times[n],
                    start_times[n + 1],
                    len(run),
                )
            )
    messages_df = messages(
        spark,
        [
            message(n, second, summary=summary, title=title)
            for summary, second, n, title in events
        ],
    )
    assert (
        sorted(
            rows(
                build_headline_history(decode_messages(messages_df)).drop(
                    "source", "publish_date"
                )
            )
        )
        == expected
    )


def test_fact_check_matching_agrees_with_brute_force(spark, outlets, no_broadcasts):
    rng = random.Random(3)

    def generate_titles(count, lengths):
        word_lists = (
            rng.sample("abcdefghi", rng.choice(lengths)) for _ in range(count)
        )
        return {" ".join(words): rng.randrange(12) * 42 * HOUR for words in word_lists}

    claims = generate_titles(150, [4, 5, 5, 6])
    checks = generate_titles(60, [4, 7, 8])
    records = [
        article(title.upper(), "Daily", date=at(second))
        for title, second in claims.items()
    ]
    records += [
        article(title, source, date=at(second))
        for title, second in checks.items()
        for source in ("Checks", "?")
    ]
    expected = [
        (claim.upper(), check)
        for claim, claim_time in claims.items()
        for check, check_time in checks.items()
        if len(claim.split()) >= 5
        and set(claim) <= set(check)
        and 0 <= check_time - claim_time <= 168 * HOUR
    ]
    assert len(expected) > 200
    matches_df = match_fact_checks(articles(spark, records * 2), outlets).select(
        "claim_title", "check_title"
    )
    assert sorted(rows(matches_df)) == sorted(expected)


def test_long_fact_checks_are_matched_without_truncation(spark, outlets, no_broadcasts):
    rng = random.Random(4)
    vocabulary = ["".join(letters) for letters in product("abcdefghijklmno", repeat=3)]
    checks = [
        " ".join(rng.sample(vocabulary, length)) for length in [2500] * 8 + [32, 33]
    ]
    claims = {
        " ".join(rng.sample(words, 5))
        for words in [vocabulary] * 2490 + [check.split() for check in checks]
    }
    records = [article(title, "Daily") for title in claims] + [
        article(title, "Checks") for title in checks
    ]
    check_tokens = {check: set(check.split()) for check in checks}
    expected = [
        (claim, check[:20])
        for claim in claims
        for check in checks
        if check_tokens[check].issuperset(claim.split())
    ]
    matches_df = match_fact_checks(articles(spark, records), outlets).selectExpr(
        "claim_title", "left(check_title, 20)"
    )
    assert sorted(rows(matches_df)) == sorted(expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges_df = create_df(
        spark,
        "node bigint, other bigint",
        [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)],
    )
    nodes_by_component = {}
    for node, component in sorted(rows(connected_components(edges_df))):
        nodes_by_component.setdefault(component, []).append(node)
    assert list(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1300)),
        [2000, 2001],
    ]


def test_only_long_summaries_link_headlines(spark, no_broadcasts):
    a, b, c, d = (letter * 20 for letter in "abcd")
    long_1 = "1" * 80
    long_2 = "2" * 80
    short = "3" * 79
    records = [
        article(c, "Post", long_1),
        article(b.upper(), None, long_1),
        article(b, "", long_2),
        article(a, "Post", long_2),
    ]
    records += [
        article(a, summary=short),
        article(d, None, short),
        article("no headline", "Other", long_1),
    ]
    stories_df = cluster_stories(articles(spark, records))
    assert sorted(rows(stories_df)) == [
        (a, a, 3, 3),
        (b, a, 3, 3),
        (c, a, 3, 3),
        (d, d, 1, 0),
    ]


@pytest.mark.parametrize("setup", ["spark", "no_broadcasts"])
def test_source_trust_matches_python_reference(spark, request, setup):
    request.getfixturevalue(setup)
    rng = random.Random(4)
    verdict_choices = [True, False, False, None]
    records = [
        (f"{rng.randrange(25):020}", rng.choice("aaabcde"), rng.choice(verdict_choices))
        for _ in range(50)
    ]
    edges = {row[:2] for row in records}

    def get_prior(headline):
        verdicts = {verdict for title, _, verdict in records if title == headline}
        return 0 if True in verdicts else 1 if False in verdicts else 0.5

    trust = {source: 0.5 for _, source in edges}
    for _ in range(10):
        credibility = {
            h: (get_prior(h) + mean(trust[s] for other, s in edges if other == h)) / 2
            for h, _ in edges
        }
        trust = {
            s: mean(credibility[h] for h, other in edges if other == s) for s in trust
        }
    df = articles(
        spark,
        [article(title, source, is_fake=verdict) for title, source, verdict in records],
    )
    assert dict(
        rows(headlines.compute_source_trust(df).drop("headlines"))
    ) == pytest.approx(trust, abs=1e-9)


def test_trending_terms_use_previous_seven_days_as_baseline(spark):
    titles = [
        ("oil wheat", -8),
        ("oil", -7),
        ("Oil wheat", 0),
        ("wheat, wheat and oil", 0),
    ]
    df = articles(
        spark, [article(title, date=at(days * DAY)) for title, days in titles] * 2
    )
    trending_df = terms.find_trending_terms(df).drop("publish_day")
    assert sorted(rows(trending_df)) == [(1, "wheat", 2, 0, 2.0), (2, "oil", 2, 1, 1.0)]


def test_sentiment_shift_triggers_same_day_signal_without_lookahead(spark):
    lexicon_df = create_df(spark, MARKET_TERM_SCHEMA, LEXICON)
    baseline_news = [
        (f"{commodity} {move}", day)
        for day in range(10)
        for commodity in ("Oil", "Wheat")
        for move in ("soars", "slumps")
    ]
    negative_news = [(f"Oil slumps by {n}%", 9) for n in range(18)]

    def compute_signals(news):
        records = [(title, april_timestamp(day * DAY)) for title, day in news]
        verified_df = create_df(spark, "title string, published_at timestamp", records)
        return compute_market_signals(verified_df, lexicon_df, alert_level=2)

    signals_df = compute_signals(baseline_news * 2 + negative_news)
    alerts_df = signals_df.filter("direction <> 'flat'").drop(
        "rising", "falling", "signal"
    )
    assert rows(alerts_df) == [(date(2025, 4, 10), "energy", 20, -0.9, 10.0, "down")]
    before_shift = "signal_day < '2025-04-10'"
    assert collect_multiset(signals_df.filter(before_shift)) == collect_multiset(
        compute_signals(baseline_news).filter(before_shift)
    )


def test_common_phrases_have_expected_sentiment_polarity(spark, data_dir):
    polarities = {
        "Oil prices plunge": -1,
        "Oil falls again": -1,
        "Oil rises again": 1,
        "Le pétrole chute": -1,
        "OIL": 0,
    }
    sentiment_df = score_sector_sentiment(
        create_df(spark, "title string", zip(polarities)),
        Snapshot(spark, data_dir).table("market_terms"),
    )
    assert set(rows(sentiment_df)) == {
        (title, "energy", polarity) for title, polarity in polarities.items()
    }


def test_backtest_detects_lag_between_news_and_prices(spark):
    moves = ["soars", "slumps", "slumps", "soars"]
    news = [
        (f"Oil {move}", april_timestamp((day + 1) * DAY))
        for day, move in enumerate(moves)
    ]
    closing_prices = [
        ("energy", april_timestamp(day * DAY), cents)
        for day, cents in enumerate([100, 100, 200, 100, 50, 100])
    ] * 2
    closing_prices += [
        ("energy", april_timestamp(DAY / 2), 0),
        ("space", april_timestamp(0), None),
    ]
    verified_df = create_df(spark, "title string, published_at timestamp", news)
    actual = rows(
        backtest(
            verified_df,
            create_df(spark, MARKET_TERM_SCHEMA, LEXICON),
            create_df(spark, SECTOR_PRICE_SCHEMA, closing_prices),
            1,
        )
    )
    assert {
        ("energy", 1, 4, 4, 4, 1.0),
        ("space", 0, 0, 0, 0, None),
        ("space", 1, 0, 0, 0, None),
    } < set(actual)
