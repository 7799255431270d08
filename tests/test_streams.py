"""Streaming tests covering restarts, batch replays, late messages and sink failures."""

import json
import os
import random

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from newssift.jobs.repair import repair_outage, rescore_unanswered
from newssift.operators.messages import decode_messages
from newssift.schemas import FEED_SCHEMA
from newssift.services.classifier import Classifier, ServiceResponse
from newssift.services.standins import GlossaryTranslator
from newssift.sources.calls import CallLog
from newssift.sources.lake import Lake
from newssift.sources.landing import Landing
from newssift.sources.serving import open_serving_table
from newssift.sources.sessions import SessionTable
from newssift.sources.topic import FolderTopic
from newssift.streaming import alerts, enrichment, monitors
from newssift.streaming.articles import (
    current_article_table,
    start_deduplication,
    start_upserting,
)
from newssift.streaming.fan_out import read_outcomes
from newssift.streaming.runner import StreamRun
from tests.support import (
    FailingSink,
    april_timestamp,
    article,
    articles,
    collect_multiset,
    get_data_file_mtimes,
    create_df,
    make_hoax_classifier,
    message,
    messages,
    rows,
)

SECONDS_PER_DAY = 86_400
HEADLINE = "wheat prices double overnight"


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def sinks(spark, tmp_path):
    return open_serving_table(spark, str(tmp_path)), Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def forget_commit(tmp_path):
    """Return a function that deletes batch 0's commit, simulating a crash after the write so a restart replays it."""

    def delete_first_commit():
        for name in ("0", ".0.crc"):
            (tmp_path / "checkpoint/commits" / name).unlink()

    return delete_first_commit


@pytest.fixture
def feed(spark, topic, forget_commit):
    """Return a function that restarts the stream for each batch and also replays the first batch."""

    def run_batches(start_query, first_batch, *later_batches):
        topic.restore(messages(spark, first_batch))
        start_query().awaitTermination()
        forget_commit()
        for batch in later_batches:
            topic.restore(messages(spark, batch))
            start_query().awaitTermination()

    return run_batches


def outcomes(spark, run):
    batch_outcomes = sorted(
        rows(
            read_outcomes(spark, run.checkpoint).select(
                "batch_id", "outcome", "rows.table", "rows.lake"
            )
        )
    )
    return [outcome[1:] for outcome in batch_outcomes]


def test_each_message_is_classified_once_for_both_sinks(
    spark, tmp_path, topic, sinks, run
):
    table, lake = sinks
    classifier = make_hoax_classifier(tmp_path / "log")
    topic.restore(
        messages(
            spark,
            [
                message(1, title="hoax", summary=""),
                (2, april_timestamp(0), b"made up: not JSON"),
            ],
        )
    )
    enrichment.start_enrichment(topic, table, lake, classifier, run).awaitTermination()
    assert classifier.model.asked() == ["None. None", "hoax. "]
    hoax_article = article("hoax", summary="", is_fake=True)
    null_article = article(None, None, None, None)
    assert collect_multiset(table.read()) == {hoax_article: 1, null_article: 1}
    assert collect_multiset(lake.read()) == {
        (*hoax_article, 2025, 3, 10): 1,
        (*null_article, None, None, None): 1,
    }
    assert not list((tmp_path / "checkpoint/prepared").iterdir())


def test_batch_replay_is_idempotent(topic, sinks, run, feed):
    feed(
        lambda: enrichment.start_enrichment(topic, *sinks, make_hoax_classifier(), run),
        [message(1)],
        [message(2)],
    )
    assert [sink.read().count() for sink in sinks] == [2, 2]


def test_partially_written_batch_resumes_with_same_verdicts(spark, topic, sinks, run):
    class NondeterministicModel:
        def post(self, request, timeout_s):
            return ServiceResponse(
                200, random.SystemRandom().choice(['"fake"', '"real"'])
            )

    table, lake = sinks
    classifier = Classifier(GlossaryTranslator({}), NondeterministicModel())
    topic.restore(messages(spark, [message(n, title=f"title {n}") for n in range(60)]))
    with pytest.raises(StreamingQueryException, match="the sink is down"):
        enrichment.start_enrichment(
            topic, table, FailingSink(), classifier, run
        ).awaitTermination()
    assert outcomes(spark, run) == [("lake_failed", 60, 0)]
    for _ in range(2):
        enrichment.start_enrichment(
            topic, table, lake, classifier, run
        ).awaitTermination()
    assert outcomes(spark, run) == [("written", 60, 60)]
    assert table.read().count() == 60
    assert collect_multiset(
        lake.read().drop("year", "month", "day")
    ) == collect_multiset(table.read())


def test_worker_crash_causes_no_data_loss_or_duplicates(spark, topic, sinks, run):
    class CrashingModel:
        def post(self, request, timeout_s):
            if "title 7" in request and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return ServiceResponse(200, '"fake"')

    topic.restore(messages(spark, [message(n, title=f"title {n}") for n in range(20)]))
    enrichment.start_enrichment(
        topic, *sinks, Classifier(GlossaryTranslator({}), CrashingModel()), run
    ).awaitTermination()
    for sink in sinks:
        assert collect_multiset(sink.read().select("title", "is_fake")) == {
            (f"title {n}", True): 1 for n in range(20)
        }


def test_stream_can_continue_after_sink_failure_and_skips_empty_batches(
    spark, topic, sinks, run
):
    table, lake = sinks
    steps = [
        ([message(1)], FailingSink(), lake),
        ([], FailingSink(), FailingSink()),
        ([message(2)], table, lake),
    ]
    for batch, *batch_sinks in steps:
        topic.restore(messages(spark, batch))
        enrichment.start_enrichment(
            topic, *batch_sinks, make_hoax_classifier(), run, "continue"
        ).awaitTermination()
    assert outcomes(spark, run) == [
        ("table_failed", 0, 0),
        ("empty", 0, 0),
        ("written", 1, 1),
    ]
    assert [sink.read().count() for sink in sinks] == [1, 1]


def test_landing_files_are_published_exactly_once_even_when_late(
    spark, tmp_path, topic, run, forget_commit
):
    feeds_df = create_df(
        spark, FEED_SCHEMA, [(1, "Daily", "rss", "https://daily.example", 30)]
    )
    feed_dir = tmp_path / "landing/1"
    feed_dir.mkdir(parents=True)

    def write_and_ingest(title, fetched_at):
        (feed_dir / f"{title}.xml").write_text(f"<item><title>{title}</title></item>")
        os.utime(feed_dir / f"{title}.xml", (0, fetched_at.timestamp()))
        enrichment.start_ingestion(
            feeds_df, Landing(spark, str(feed_dir.parent), "files"), topic, run
        ).awaitTermination()

    write_and_ingest("a", april_timestamp(30 * SECONDS_PER_DAY))
    forget_commit()
    write_and_ingest("b", april_timestamp(0))
    assert sorted(rows(decode_messages(topic.read()).select("title"))) == [
        ("a",),
        ("b",),
    ]


def test_duplicates_are_dropped_regardless_of_event_time_gap(
    spark, topic, run, output, feed
):
    reformatted_json = json.dumps(
        json.loads(message(0)[2]) | {"extra": 1}, indent=2
    ).encode()
    first_batch = [
        message(1, 900 * SECONDS_PER_DAY),
        message(2),
        message(3, summary=None),
        (4, april_timestamp(0), b"[]"),
    ]
    feed(
        lambda: start_deduplication(topic, output, run),
        first_batch,
        [(5, april_timestamp(0), reformatted_json), message(6, summary="")],
    )
    assert collect_multiset(spark.read.parquet(output).select("summary")) == {
        ("A summary...",): 1,
        (None,): 1,
        ("",): 1,
    }


def test_upsert_never_overwrites_newer_message_with_older(
    spark, topic, run, output, feed
):
    target = current_article_table(spark, output)
    second_batch = [
        message(9, 1, summary="older"),
        message(1, 5, summary="lower id"),
        message(3, title=""),
    ]
    feed(
        lambda: start_upserting(topic, target, run),
        [message(2, 5, summary=None)],
        second_batch,
    )
    assert rows(target.read()) == [
        (*article(summary=None)[:5], april_timestamp(1), april_timestamp(5), 3)
    ]


def test_quality_totals_persist_across_restarts(tmp_path, topic, run, feed):
    path = tmp_path / "report.json"
    second_batch = [
        message(2, title="abc", date="2025-04-01T00:00:00"),
        (3, april_timestamp(0), None),
    ]
    feed(
        lambda: monitors.start_quality_metrics(
            topic, april_timestamp(SECONDS_PER_DAY), str(path), run
        ),
        [message(1)],
        second_batch,
    )
    report = json.loads(path.read_text())["data_quality"]
    assert (report["status"], list(report["metrics"].values())) == (
        "WARNING",
        [3, 1, 1, 1, 1, 1],
    )


def test_late_message_is_counted_in_its_event_time_window(
    spark, topic, run, output, feed
):
    target = monitors.verdict_window_table(spark, output)
    first_batch = [
        *(message(n, source=None) for n in range(10)),
        message(10, 30 * SECONDS_PER_DAY, title="hoax"),
    ]
    late_batch = [
        message(11, SECONDS_PER_DAY / 4 - 0.001, source=None, title="hoax " * 300)
    ]
    feed(
        lambda: monitors.start_verdict_windows(
            topic, make_hoax_classifier(), target, run
        ),
        first_batch,
        late_batch,
    )
    assert sorted(rows(target.read())) == [
        (april_timestamp(0), None, 11, 0, 1, True),
        (april_timestamp(30 * SECONDS_PER_DAY), "Daily", 1, 1, 0, False),
    ]


def test_late_message_merges_two_sessions(spark, topic, run, output, feed):
    target = SessionTable(spark, output)
    first_batch = [
        message(1, 0),
        message(2, 240),
        message(3, 360.001),
        (4, april_timestamp(0), None),
    ]
    feed(
        lambda: monitors.start_scrape_sessions(topic, target, run),
        first_batch,
        [message(5, 120), (6, april_timestamp(0), None)],
    )
    assert collect_multiset(target.read()) == {
        ("Daily", april_timestamp(0), april_timestamp(240), 3): 1,
        ("Daily", april_timestamp(360.001), april_timestamp(360.001), 1): 1,
        (None, april_timestamp(0), april_timestamp(0), 2): 1,
    }


def test_each_message_matching_known_fake_alerts_once(spark, topic, run, output, feed):
    target = alerts.known_fake_alert_table(spark, output)
    known_fakes = [article(HEADLINE, is_fake=True), article("Live", is_fake=True)]
    stored_df = articles(spark, [*known_fakes, article(HEADLINE.upper())])
    second_batch = [
        message(2, title=f" {HEADLINE}\n", source=None),
        message(3, title="Live"),
    ]
    feed(
        lambda: alerts.start_known_fake_alerts(topic, stored_df, target, run),
        [message(1, title=HEADLINE)],
        second_batch,
    )
    assert sorted(rows(target.read())) == [
        (1, "Daily", HEADLINE, 1, 2),
        (2, None, HEADLINE, 1, 2),
    ]


def test_corroboration_matches_brute_force_pairwise_comparison(
    spark, topic, run, output, feed
):
    rng = random.Random(1)
    events = [("a", 0), ("b", SECONDS_PER_DAY), ("c", -SECONDS_PER_DAY - 0.001)]
    events += [
        (f"s{rng.randrange(30)}", rng.randrange(80) * SECONDS_PER_DAY / 4)
        for _ in range(45)
    ]
    rng.shuffle(events)
    batch = [
        message(n, second, source=source, title=HEADLINE)
        for n, (source, second) in enumerate(events)
    ]
    target = alerts.corroboration_table(spark, output)
    feed(
        lambda: alerts.start_corroboration(topic, target, run),
        batch[:20],
        [message(99)],
        batch[20:47],
        batch[47:],
    )
    expected_pairs = {
        (HEADLINE, a, b)
        for a, time_a in events
        for b, time_b in events
        if a < b and abs(time_a - time_b) <= SECONDS_PER_DAY
    }
    assert sorted(rows(target.read().drop("bucket"))) == sorted(expected_pairs)


def test_late_message_reads_only_adjacent_date_partitions(
    spark, tmp_path, topic, run, output
):
    target = alerts.corroboration_table(spark, output)

    def run_batch(source, days):
        topic.restore(
            messages(
                spark,
                [
                    message(day, day * SECONDS_PER_DAY, source=source, title=HEADLINE)
                    for day in days
                ],
            )
        )
        alerts.start_corroboration(topic, target, run).awaitTermination()

    run_batch("a", [0, 10, 20])
    mtimes_before = get_data_file_mtimes(tmp_path / "output")
    _, middle_day_file, _ = sorted(
        (tmp_path / "checkpoint/sightings").glob("*/day=*/*.parquet")
    )
    middle_day_file.write_bytes(b"made up: damaged, so that reading it would fail")
    run_batch("b", [0, 30])
    assert rows(target.read().drop("bucket")) == [(HEADLINE, "a", "b")]
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path / "output").items()


def test_session_append_does_not_rewrite_existing_files(spark, tmp_path, output):
    target = SessionTable(spark, output)
    schema = "source string, sent_at timestamp"
    target.append(
        create_df(
            spark, schema, [("a", april_timestamp(hour * 3600)) for hour in range(100)]
        )
    )
    mtimes_before = get_data_file_mtimes(tmp_path / "output")
    target.append(create_df(spark, schema, [("a", april_timestamp(60))]))
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path / "output").items()
    assert (target.read().count(), spark.read.parquet(output).count()) == (100, 101)


def test_outage_is_repaired_from_stream_call_log(spark, tmp_path, topic, sinks, run):
    class UnavailableModel:
        def post(self, request, timeout_s):
            return ServiceResponse(503, "later")

    call_log, (table, lake) = CallLog(spark, str(tmp_path / "calls")), sinks
    topic.restore(messages(spark, [message(0, title="answered", date="2025-01-01")]))
    enrichment.start_enrichment(
        topic, *sinks, make_hoax_classifier(), run, calls=call_log
    ).awaitTermination()
    pre_outage_files = [set(sink.read().inputFiles()) for sink in sinks]
    titles = ["hoax", "hoax", "plain", "hoax " * 300]
    topic.restore(
        messages(
            spark,
            [message(n, title=title, summary="") for n, title in enumerate(titles, 1)],
        )
    )
    failing_classifier = Classifier(GlossaryTranslator({}), UnavailableModel())
    enrichment.start_enrichment(
        topic, *sinks, failing_classifier, run, calls=call_log
    ).awaitTermination()
    assert collect_multiset(call_log.read().select("attempt", "http_status")) == {
        (1, 200): 1,
        (1, 503): 4,
        (2, 503): 4,
    }

    table_copy = open_serving_table(spark, str(tmp_path), "copy")
    table_copy.append(table.read())
    rescore_unanswered(table_copy, call_log.read(), make_hoax_classifier())
    first_repair_df, second_repair_df = (
        repair_outage(topic.read(), call_log, sinks, make_hoax_classifier())
        for _ in range(2)
    )
    assert (
        first_repair_df.count(),
        rows(second_repair_df.select("message_id", "model_failed")),
    ) == (4, [(4, True)])
    assert sorted(
        rows(call_log.read().filter("request_id = 4").select("attempt"))
    ) == list(zip(range(1, 7)))
    assert (
        rows(table.read().filter("is_fake").select("title")) == [("hoax",)] * 2
        and table.read().count() == 5
    )
    assert (
        collect_multiset(lake.read().drop("year", "month", "day"))
        == collect_multiset(table.read())
        == collect_multiset(table_copy.read())
    )
    assert all(
        files < set(sink.read().inputFiles())
        for files, sink in zip(pre_outage_files, sinks)
    )
