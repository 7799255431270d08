"""Tests for batch job outputs, preservation of existing data, and idempotency."""

import gzip
import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from newssift.jobs import ingest, repair, reprocess, serving
from newssift.jobs.cycle import PipelineRunner
from newssift.jobs.fetch import HttpClient, fetch_feeds, open_fetch_log
from newssift.jobs.lake import append_backlog, backfill_lake, compact_lake
from newssift.operators.classify import open_verdict_cache
from newssift.operators.dating import count_partition_moves
from newssift.operators.messages import decode_messages
from newssift.schemas import FEED_SCHEMA, MODEL_CALL_SCHEMA, PAYLOAD_SCHEMA
from newssift.services.standins import TermWeightModel
from newssift.services.web import FeedResponse
from newssift.sources.lake import Lake, Month
from newssift.sources.landing import Landing
from newssift.sources.logs import ParquetLog
from newssift.sources.serving import open_serving_table
from newssift.sources.topic import FolderTopic
from tests.support import (
    FailingSink,
    april_timestamp,
    article,
    articles,
    collect_multiset,
    get_data_file_mtimes,
    create_df,
    make_hoax_classifier,
    lake_rows,
    message,
    messages,
    physical_plan,
    rows,
)

SECONDS_PER_HOUR = 3600
MARCH = (2025, 3, 10)
FEBRUARY = (2025, 2, 1)
NOWHERE = (None, None, None)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def table(spark, tmp_path):
    return open_serving_table(spark, str(tmp_path))


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def feeds(spark):
    return create_df(
        spark, FEED_SCHEMA, [(1, "Daily", "rss", "https://daily.example", 30)]
    )


def fetched(spark, titles_by_second):
    def build_body(titles):
        return "".join(
            f"<item><title>{title}</title></item>" for title in titles
        ).encode()

    return create_df(
        spark,
        PAYLOAD_SCHEMA,
        [
            (-second, 1, april_timestamp(second), 200, build_body(titles))
            for second, titles in titles_by_second.items()
        ],
    )


def test_article_is_published_once_across_reruns_and_failures(
    spark, tmp_path, feeds, topic
):
    registry = ingest.PublishedArticleRegistry(spark, str(tmp_path / "register"))
    first_batch = fetched(spark, {2: "ab", 1: "bb"})
    second_batch = fetched(spark, {3: "ac"})
    assert [
        registry.ingest_new_articles(feeds, first_batch, topic) for _ in range(2)
    ] == [2, 0]
    with pytest.raises(ConnectionError):
        registry.ingest_new_articles(
            feeds, second_batch, FailAfterFirstLoadTopic(topic)
        )
    assert registry.ingest_new_articles(feeds, second_batch, topic) == 1
    assert sorted(rows(decode_messages(topic.read()).select("title"))) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    earliest_articles = registry.read().select("title", "payload_id", "item_pos")
    assert sorted(rows(earliest_articles)) == [("a", -2, 0), ("b", -1, 0), ("c", -3, 1)]


class FailAfterFirstLoadTopic:
    def __init__(self, topic):
        self.turns = iter([topic, FailingSink()])

    def publish(self, values, load_id):
        return next(self.turns).publish(values, load_id)


def test_fetch_writes_one_payload_per_feed_and_retries_unresponsive_feeds(
    spark, tmp_path
):
    landing_path = str(tmp_path / "landing")
    attempt_marker = tmp_path / "tried"

    def stub_download(url):
        if "slow" in url and not attempt_marker.exists():
            attempt_marker.touch()
            return FeedResponse(None, None)
        return (
            FeedResponse(None, None)
            if "down" in url
            else FeedResponse(503, url.encode())
        )

    urls = ["https://up.example", "https://down.example", "https://slow.example"]
    feeds_df = create_df(
        spark, FEED_SCHEMA, [(n, "Daily", "rss", url, 30) for n, url in enumerate(urls)]
    )
    for load_id in ("morning", "morning", "noon"):
        fetch_feeds(
            feeds_df, landing_path, load_id, HttpClient(stub_download), timedelta(0)
        )
    payloads = Landing(spark, landing_path).read()
    expected_responses = {
        (0, 503, urls[0].encode()): 2,
        (1, None, None): 2,
        (2, 503, urls[2].encode()): 2,
    }
    assert (
        collect_multiset(payloads.drop("payload_id", "fetched_at"))
        == expected_responses
        and len(collect_multiset(payloads.select("payload_id"))) == 6
    )
    attempts = open_fetch_log(spark, landing_path).read().select("feed_id", "attempts")
    assert collect_multiset(attempts) == {(0, 1): 2, (1, 2): 2, (2, 2): 1, (2, 1): 1}


def test_each_message_is_either_accepted_or_quarantined(spark, tmp_path):
    accepted = ParquetLog(spark, str(tmp_path / "accepted"), ingest.ACCEPTED_SCHEMA)
    quarantine = ParquetLog(
        spark, str(tmp_path / "quarantine"), ingest.QUARANTINE_SCHEMA
    )
    invalid_messages = [
        (1, april_timestamp(0), b"\xff{"),
        message(2, title="", date="x"),
        message(3, title="abc", date="x"),
    ]
    invalid_messages.append(message(4, date="x"))
    ingest.quarantine_messages(
        messages(spark, [message(0), *invalid_messages]), accepted, quarantine
    )
    assert rows(accepted.read()) == [(0, april_timestamp(0), *article()[:5])]
    reasons = ["malformed", "missing_field", "short_title", "invalid_date"]
    assert sorted(rows(quarantine.read())) == [
        (*row, reason) for row, reason in zip(invalid_messages, reasons)
    ]


def test_pipeline_processes_only_its_slot_and_is_idempotent(
    spark, tmp_path, feeds, topic, table, lake
):
    runner = PipelineRunner(
        topic,
        table,
        lake,
        make_hoax_classifier(),
        str(tmp_path / "checkpoint"),
        str(tmp_path / "report.json"),
    )
    payloads = fetched(
        spark,
        {
            0: [],
            6 * SECONDS_PER_HOUR: ["A hoax", "x"],
            12 * SECONDS_PER_HOUR: ["A hoax"],
        },
    )
    results = [
        runner.run(feeds, payloads, april_timestamp(hours * SECONDS_PER_HOUR))
        for hours in (0, 6, 6, 12)
    ]
    assert [
        (published, report["metrics"]["total_records"], report["status"])
        for published, report in results
    ] == [
        (0, 0, "SUCCESS"),
        (2, 2, "WARNING"),
        (0, 2, "WARNING"),
        (1, 3, "WARNING"),
    ]
    assert collect_multiset(
        lake.read().drop("year", "month", "day")
    ) == collect_multiset(table.read())


def test_slot_rerun_publishes_only_late_or_failed_articles(
    spark, tmp_path, feeds, topic, table, lake
):
    runner = PipelineRunner(
        topic,
        table,
        lake,
        make_hoax_classifier(),
        str(tmp_path / "checkpoint"),
        str(tmp_path / "report.json"),
    )
    early = {5: "a"}
    late = {5: "a", 1: "bc"}
    latest = {5: "a", 1: "bc", 9: "d"}
    assert runner.run(feeds, fetched(spark, early), april_timestamp(0)).published == 1
    with pytest.raises(ConnectionError):
        replace(runner, topic=FailAfterFirstLoadTopic(topic)).run(
            feeds, fetched(spark, late), april_timestamp(0)
        )
    assert [
        runner.run(feeds, fetched(spark, latest), april_timestamp(0)).published
        for _ in range(2)
    ] == [3, 0]
    assert sorted(rows(table.read().select("title"))) == list(zip("abcd"))


def test_pipeline_audits_only_after_successful_ingest(
    spark, tmp_path, feeds, table, lake
):
    runner = PipelineRunner(
        FailingSink(),
        table,
        lake,
        make_hoax_classifier(),
        f"{tmp_path}/checkpoint",
        f"{tmp_path}/report.json",
    )
    with pytest.raises(ConnectionError):
        runner.run(feeds, fetched(spark, {0: "a"}), april_timestamp(0))
    with pytest.raises(ValueError, match="a slot starts"):
        runner.run(feeds, fetched(spark, {0: "a"}), april_timestamp(SECONDS_PER_HOUR))
    assert not (tmp_path / "report.json").exists()


def test_reprocessing_overwrites_target_lake_and_preserves_source(
    spark, tmp_path, lake
):
    lake.append(
        lake_rows(
            spark,
            [article("hoax") + NOWHERE] * 2 + [article(date="", is_fake=True) + MARCH],
        )
    )
    mtimes_before = get_data_file_mtimes(tmp_path / "lake")
    target = Lake(spark, str(tmp_path / "lake-2"))
    target.append(lake_rows(spark, [article("left by a stopped run") + FEBRUARY]))
    expected = {article("hoax", is_fake=True) + MARCH: 2, article(date="") + NOWHERE: 1}
    for cache_path in (None, None, str(tmp_path / "memory")):
        reprocess.reprocess_history(lake, target, make_hoax_classifier(), cache_path)
        assert collect_multiset(target.read()) == expected
    assert get_data_file_mtimes(tmp_path / "lake") == mtimes_before


@pytest.mark.parametrize("remembering", [False, True])
def test_reprocessed_lake_is_compressed_and_accepts_uncompressed_appends(
    spark, tmp_path, lake, remembering
):
    existing_rows = [article(f"title {n}") + MARCH for n in range(500)]
    lake.append(lake_rows(spark, existing_rows))
    target = Lake(spark, f"{tmp_path}/new")
    reprocess.reprocess_history(
        lake,
        target,
        make_hoax_classifier(),
        f"{tmp_path}/memory" if remembering else None,
    )
    compressed_bytes = b"".join(
        (tmp_path / "new" / name).read_bytes()
        for name in get_data_file_mtimes(tmp_path / "new")
    )
    assert (
        len(compressed_bytes)
        < sum(path.stat().st_size for path in (tmp_path / "lake").rglob("part-*")) / 4
    )
    titles = [
        json.loads(line)["title"]
        for line in gzip.decompress(compressed_bytes).splitlines()
    ]
    assert sorted(titles) == sorted(row[1] for row in existing_rows)
    new_row = article("later") + MARCH
    target.append(lake_rows(spark, [new_row]))
    assert len(list((tmp_path / "new").rglob("part-*.json"))) == 1
    assert sorted(rows(target.read(Month(2025, 3)))) == sorted(
        [*existing_rows, new_row]
    )


@pytest.mark.parametrize("target", ["lake", "lake/inner", "."])
def test_reprocessing_rejects_overlapping_source_and_target(
    spark, tmp_path, lake, target
):
    with pytest.raises(ValueError, match="apart"):
        reprocess.reprocess_history(
            lake, Lake(spark, str(tmp_path / target)), make_hoax_classifier()
        )


@pytest.mark.parametrize("change", ["rows", "model"])
def test_retry_reclassifies_when_rows_or_model_change(spark, lake, change):
    lake.append(lake_rows(spark, [article("hoax") + MARCH]))
    classifier = make_hoax_classifier()
    with reprocess.shared_by_tries(spark) as reprocess_cached:
        first_attempt_df = reprocess_cached(lake.read(), classifier)
        lake.stage(first_attempt_df)
        if change == "rows":
            lake.append(lake_rows(spark, [article("hoax") + FEBRUARY]))
        else:
            classifier = replace(classifier, model=TermWeightModel({}))
        reprocess.reprocess_in_place(lake, classifier, reprocess_cached)
    expected = (
        [article("hoax", is_fake=True) + MARCH] * 2
        if change == "rows"
        else [article("hoax") + MARCH]
    )
    assert rows(lake.read()) == expected
    assert not first_attempt_df.storageLevel.useDisk


def test_reprocess_days_rewrites_only_selected_partitions(spark, tmp_path, lake):
    lake.append(
        lake_rows(
            spark, [article("hoax") + partition for partition in (FEBRUARY, NOWHERE)]
        )
    )
    other_partition_mtimes = get_data_file_mtimes(tmp_path / "lake")
    lake.append(lake_rows(spark, [article("hoax", date="2020-01-01") + MARCH] * 2))
    for month in (Month(2025, 3), Month(2025, 3), Month(1999, 1)):
        reprocess.reprocess_days(lake, month, make_hoax_classifier())
        verdicts = collect_multiset(
            lake.read().select("is_fake", "year", "month", "day")
        )
        assert verdicts == {
            (True, *MARCH): 2,
            (False, *FEBRUARY): 1,
            (False, *NOWHERE): 1,
        }
    lake.expire(timedelta(0))
    assert (
        other_partition_mtimes.items() < get_data_file_mtimes(tmp_path / "lake").items()
    )


def test_classifies_only_new_and_failed_texts_until_model_changes(
    spark, tmp_path, lake
):
    too_long = "hoax " * 300

    def run_and_get_model_inputs(run_id, version, titles):
        classifier = make_hoax_classifier(tmp_path / f"log-{run_id}", version)
        input_df = articles(spark, [article(title, summary="") for title in titles])
        reprocess.reprocess_new_texts(
            input_df, lake, classifier, str(tmp_path / "memory")
        )
        output_rows = rows(lake.read().select("title", "is_fake"))
        assert sorted(output_rows) == sorted(
            (title, title == "hoax") for title in titles
        )
        return [text.removesuffix(". ") for text in classifier.model.asked()]

    assert run_and_get_model_inputs(1, "old", ["hoax", "hoax", too_long]) == [
        too_long,
        too_long,
        "hoax",
    ]
    assert run_and_get_model_inputs(2, "old", ["hoax", too_long, "new"]) == [
        too_long,
        too_long,
        "new",
    ]
    assert run_and_get_model_inputs(3, "retrained", ["hoax", "new"]) == ["hoax", "new"]


def test_reprocessing_with_large_verdict_cache_reads_input_once(
    spark, tmp_path, lake, no_broadcasts
):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(title):
        read_count.add(1)
        return title

    input_df = articles(
        spark, [article("hoax")] * 90 + [article(f"title {n}") for n in range(10)]
    )
    input_df = input_df.withColumn("title", count_reads("title"))
    for run in (1, 2):
        reprocess.reprocess_new_texts(
            input_df, lake, make_hoax_classifier(), f"{tmp_path}/memory"
        )
        assert read_count.value == 100 * run
        assert collect_multiset(lake.read().select("is_fake")) == {
            (True,): 90,
            (False,): 10,
        }


@pytest.mark.parametrize("max_calls", [None, 2])
def test_per_text_counts_handle_nulls_duplicates_and_empty_input(
    spark, tmp_path, lake, max_calls
):
    classifier = replace(make_hoax_classifier(), max_concurrent_calls=max_calls)
    cache_path = f"{tmp_path}/memory"
    null_like_rows = [article(None, None, None, None), article("None", summary="None")]
    fake_rows = [article("hoax", is_fake=True)] * 3
    failing_rows = [article("hoax " * 300)]
    runs = [
        ([], {}),
        (
            [*null_like_rows, *fake_rows, *failing_rows],
            {(2, False, False): 1, (3, True, False): 1, (1, False, True): 1},
        ),
        (
            [*fake_rows, *failing_rows, article("", summary="")],
            {(3, True, None): 1, (1, False, True): 1, (1, False, False): 1},
        ),
        (null_like_rows, {(2, False, None): 1}),
        ([], {}),
    ]
    for input_rows, expected in runs:
        per_text_df = reprocess.reprocess_new_texts(
            articles(spark, input_rows), lake, classifier, cache_path, per_text=True
        )
        assert "Join" not in physical_plan(per_text_df)
        assert (
            collect_multiset(per_text_df.select("records", "is_fake", "model_failed"))
            == expected
        )
        assert collect_multiset(
            lake.read().drop("year", "month", "day")
        ) == collect_multiset(articles(spark, input_rows))
    assert open_verdict_cache(spark, cache_path, classifier).read().count() == 5
    classified_df = reprocess.reprocess_new_texts(
        articles(spark, [*fake_rows, *failing_rows]), lake, classifier, cache_path
    )
    assert collect_multiset(classified_df.drop("text_key")) == {
        (*fake_rows[0], None): 3,
        (*failing_rows[0], True): 1,
    }


def test_backlog_is_partitioned_by_article_date_and_preserves_existing_files(
    spark, tmp_path, lake
):
    lake.append(lake_rows(spark, [article() + MARCH]))
    mtimes_before = get_data_file_mtimes(tmp_path / "lake")
    late_message = message(2, date="2025-02-02T00:30:00+02:00")
    backlog = messages(
        spark, [message(1, title="hoax"), late_message, (3, april_timestamp(0), None)]
    )
    for _ in range(2):
        append_backlog(backlog, lake, make_hoax_classifier(), "backlog")
    verdicts = collect_multiset(lake.read().select("is_fake", "year", "month", "day"))
    assert verdicts == {
        (False, *MARCH): 1,
        (True, *MARCH): 1,
        (False, *FEBRUARY): 1,
        (False, *NOWHERE): 1,
    }
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path / "lake").items()


def test_backfill_appends_missing_rows_once(spark, tmp_path, lake):
    lake.append(
        lake_rows(spark, [article(None) + FEBRUARY] + [article("surplus") + MARCH] * 2)
    )
    mtimes_before = get_data_file_mtimes(tmp_path / "lake")
    untitled_rows = [article(None, is_fake=verdict) for verdict in (False, True, None)]
    serving_df = articles(spark, [*untitled_rows, article("surplus")])
    assert (
        rows(backfill_lake(serving_df, lake))
        == [article(None, is_fake=True) + MARCH] * 2
    )
    assert rows(backfill_lake(serving_df, lake)) == []
    assert (
        lake.read().count() == 5
        and mtimes_before.items() < get_data_file_mtimes(tmp_path / "lake").items()
    )


def test_compaction_repartitions_rows_and_respects_rows_per_file(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), rows_per_file=4)
    for _ in range(3):
        lake.append(lake_rows(spark, [article() + MARCH, article() + NOWHERE]))
    assert set(rows(count_partition_moves(lake.read()))) == {
        (*MARCH, 3, 0, 3),
        (*NOWHERE, 3, 3, 0),
    }
    for _ in range(2):
        compact_lake(lake)
        assert (
            lake.expire(timedelta(0)) == [] and len(get_data_file_mtimes(tmp_path)) == 2
        )
        assert rows(count_partition_moves(lake.read())) == [(*MARCH, 6, 0, 0)]
        assert rows(lake.read()) == [article() + MARCH] * 6


def test_compaction_fails_on_corrupt_record_without_modifying_lake(tmp_path, lake):
    partition_dir = tmp_path / "lake/year=2025/month=3/day=10"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.json").write_text('{"title": "made up and cut sh')
    mtimes_before = get_data_file_mtimes(tmp_path / "lake")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        compact_lake(lake)
    assert get_data_file_mtimes(tmp_path / "lake") == mtimes_before


def test_verdict_refresh_is_idempotent(spark, table):
    table.append(
        articles(
            spark,
            [article("hoax", is_fake=None)] * 2 + [article(source=None, is_fake=True)],
        )
    )
    first, second = (
        set(rows(serving.refresh_verdicts(table, make_hoax_classifier())))
        for _ in range(2)
    )
    assert first == {("Daily", None, True, 2), (None, True, False, 1)}
    assert second == {("Daily", True, True, 2), (None, False, False, 1)}


@pytest.mark.parametrize("max_calls", [None, 2])
def test_rescores_only_false_verdicts_with_failed_model_calls(
    spark, tmp_path, table, max_calls
):
    unanswered_rows = [
        article("hoax", None, summary, is_fake=verdict)
        for summary, verdict in [("a", False), ("b", None)]
    ]
    table.append(articles(spark, [*unanswered_rows, article("hoax")]))
    responses = [(None, 500), (None, None), ("Daily", 200)]
    calls = [
        (n, 1, april_timestamp(0), source, "hoax", status, 5, "{}")
        for n, (source, status) in enumerate(responses)
    ]
    classifier = replace(
        make_hoax_classifier(tmp_path / "log"), max_concurrent_calls=max_calls
    )
    result = repair.rescore_unanswered(
        table, create_df(spark, MODEL_CALL_SCHEMA, calls), classifier
    )
    assert collect_multiset(result) == {
        (*unanswered_rows[0][:5], True, True): 1,
        (*unanswered_rows[1], False): 1,
        (*article("hoax"), False): 1,
    }
    assert collect_multiset(table.read()) == collect_multiset(result.drop("rescored"))
    assert classifier.model.asked() == ["hoax. a"]


def test_upsert_is_idempotent(spark, tmp_path, table):
    existing_rows = [
        article("same", summary=None, is_fake=True),
        article("same", date=None),
        article("edited"),
        article(""),
    ]
    serving.write_current_articles(articles(spark, existing_rows), table)
    incoming_messages = [
        message(1, title="same", summary=None),
        message(2, title="new", summary="s"),
        message(3, source=""),
    ]
    incoming_messages += [
        message(4, 9, title="edited", summary="hoax"),
        message(5, 1, title="edited", summary="older"),
    ]
    classifier = make_hoax_classifier(tmp_path / "log")
    changes = serving.upsert_articles(
        table, messages(spark, incoming_messages), classifier
    )
    assert sorted(rows(changes.select("title", "action"))) == [
        ("edited", "updated"),
        ("new", "inserted"),
    ]
    merged_df = table.read().select("title", "summary", "is_fake")
    assert sorted(rows(merged_df)) == [
        ("edited", "hoax", True),
        ("new", "s", False),
        ("same", None, True),
    ]
    mtimes_before = get_data_file_mtimes(tmp_path / "news_articles")
    assert (
        rows(
            serving.upsert_articles(
                table, messages(spark, incoming_messages), classifier
            )
        )
        == []
    )
    assert get_data_file_mtimes(tmp_path / "news_articles") == mtimes_before
    assert classifier.model.asked() == ["edited. hoax", "new. s"]


def test_small_upsert_rewrites_only_affected_files(spark, table):
    table.append(
        articles(spark, [article(f"title {n}") for n in range(100)]).repartition(5)
    )
    files_before = set(table.read().inputFiles())
    serving.upsert_articles(
        table,
        messages(spark, [message(1, title="title 7", summary="new")]),
        make_hoax_classifier(),
    )
    assert len(files_before & set(table.read().inputFiles())) == 4
    assert collect_multiset(table.read().select("summary")) == {
        ("A summary...",): 99,
        ("new",): 1,
    }
