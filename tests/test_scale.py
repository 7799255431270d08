"""Scalability tests: skew handling, predicate pushdown, and avoiding recomputation of expensive work."""

import random

import pytest
from pyspark.sql import functions as F

from newssift import sizing
from newssift.jobs import report
from newssift.jobs.cycle import PipelineRunner, CycleResult
from newssift.jobs.ingest import ingest_feeds
from newssift.operators.audit import audit
from newssift.operators.skew import (
    join_null_safe,
    skew_aware_join,
    repeat_rows,
    compute_value_ranks,
)
from newssift.plans import analytics, feeds, lake, messages, streams, verdicts
from newssift.schemas import FEED_SCHEMA, PAYLOAD_SCHEMA
from newssift.session import temporary_settings
from newssift.sources.lake import Lake
from newssift.sources.snapshot import TABLES, Snapshot
from newssift.sources.topic import FolderTopic
from tests.support import (
    april_timestamp,
    article,
    collect_multiset,
    create_df,
    make_hoax_classifier,
    lake_rows,
    physical_plan,
    rows,
)


def max_partition_size(df):
    return max(collect_multiset(df.select(F.spark_partition_id())).values())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(0, 3000, numPartitions=8).withColumn("key", key)
    lookup_df = create_df(
        spark,
        "key bigint, value int",
        [(None, 1), (None, 2), *((n, n) for n in range(1500))],
    )
    assert collect_multiset(
        skew_aware_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_multiset(join_null_safe(skewed_df, lookup_df, ["key"], how))


@pytest.mark.parametrize("partitions, other_columns", [(16, []), (1, ["id"])])
def test_salted_join_splits_hot_key_across_partitions(
    spark, no_broadcasts, partitions, other_columns
):
    key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(1)
    skewed_df = spark.range(0, 8000, numPartitions=partitions).select(
        key.alias("key"), *other_columns
    )
    assert (
        max_partition_size(
            skew_aware_join(skewed_df, spark.range(8000).toDF("key"), ["key"])
        )
        < 3000
    )


def test_salted_join_scans_skewed_input_once(spark, no_broadcasts):
    skewed_df = spark.range(8000).select((F.col("id") % 3).alias("key"))
    assert (
        physical_plan(
            skew_aware_join(skewed_df, spark.range(500).toDF("key"), ["key"])
        ).count("Range (0, 8000")
        == 1
    )


def test_only_tables_within_threshold_are_broadcast(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        small_plan, large_plan = (
            physical_plan(
                skew_aware_join(spark.range(10**6), spark.range(size), ["id"])
            )
            for size in (100, 1000)
        )
    assert "BroadcastExchange" in small_plan and "BroadcastExchange" not in large_plan


def test_value_ranks_match_brute_force_counts(spark):
    rng = random.Random(7)
    values = [
        (rng.choice(["a", "a", "b", None]), rng.randrange(-40, 40)) for _ in range(300)
    ]
    expected = {
        (
            group,
            value,
            group_values.count(value),
            sum(other < value for other in group_values),
            len(group_values),
        )
        for group, value in values
        for group_values in [
            [other for other_group, other in values if other_group == group]
        ]
    }
    assert collect_multiset(
        compute_value_ranks(create_df(spark, "g string, v int", values), ["g"], "v", 7)
    ) == dict.fromkeys(expected, 1)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        create_df(
            spark, "x string, n bigint", [("a", 400_001), ("b", 1), ("c", 0), ("d", -5)]
        ),
        "n",
    )
    assert dict(rows(repeated_df.groupBy("x").count())) == {"a": 400_001, "b": 1}
    assert max_partition_size(repeated_df) < 150_000


def test_spread_repartitions_only_small_inputs(spark):
    assert "Exchange" in physical_plan(sizing.spread(spark.range(10**5)))
    assert "Exchange" not in physical_plan(sizing.spread(spark.range(10**10)))


def test_payloads_from_single_file_are_parsed_in_parallel(spark, tmp_path):
    # The feed and its payloads are synthetic test data.
    feeds_df = create_df(
        spark, FEED_SCHEMA, [(1, "Daily", "rss", "https://daily.example", 30)]
    )
    payloads = [
        (n, 1, april_timestamp(n), 200, b"<item><title>a</title></item>")
        for n in range(400)
    ]
    create_df(spark, PAYLOAD_SCHEMA, payloads).coalesce(1).write.parquet(
        f"{tmp_path}/landing"
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    assert (
        ingest_feeds(feeds_df, spark.read.parquet(f"{tmp_path}/landing"), topic) == 400
    )
    assert (
        max(collect_multiset(topic.read().select(F.input_file_name())).values()) < 250
    )


@pytest.mark.parametrize("slots", [[], [0, 1, 3], range(40)])
def test_each_scheduled_run_reads_only_its_own_payloads(
    spark, tmp_path, monkeypatch, slots
):
    def make_payloads(slot):
        first = slot * 21_600
        last = (slot + 1) * 21_600 - 0.5
        return [
            (2 * slot, 1, april_timestamp(first), 200, b"made up"),
            (2 * slot + 1, 1, april_timestamp(last), None, None),
        ]

    def fake_run(runner, feeds_df, payloads, start):
        run_inputs.append(
            (start, sorted(rows(spark.read.parquet(*payloads.inputFiles()))))
        )
        return CycleResult(0, {"status": "SUCCESS"})

    run_inputs = []
    payloads = [payload for slot in reversed(slots) for payload in make_payloads(slot)]
    for name in ("feed_payloads", "feeds", "news_articles", "glossary", "model_terms"):
        df = create_df(spark, TABLES[name], payloads if name == "feed_payloads" else [])
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(PipelineRunner, "run", fake_run)
    streams.scheduled_runs(spark, str(tmp_path))
    assert run_inputs == [
        (april_timestamp(slot * 21_600), make_payloads(slot)) for slot in slots
    ]


def test_scheduled_runs_audit_each_stored_row_once(spark, tmp_path, monkeypatch):
    def spy_audit(df, *args, **kwargs):
        audited_counts.append(df.count())
        return audit(df, *args, **kwargs)

    # The feed, its payloads and the stored articles are synthetic test data.
    audited_counts = []
    body = b"<item><title>A plain title</title></item>"
    tables = {
        "feeds": [(1, "Daily", "rss", "https://daily.example", 30)],
        "feed_payloads": [
            (slot, 1, april_timestamp(slot * 21_600), 200, None if slot == 1 else body)
            for slot in (0, 1, 4)
        ],
        "news_articles": [article(date="2025-03-31T06:00:00")] * 5,
    }
    for name in (*tables, "glossary", "model_terms"):
        create_df(spark, TABLES[name], tables.get(name, [])).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    monkeypatch.setattr(report, "audit", spy_audit)
    reports_df = streams.scheduled_runs(spark, str(tmp_path))
    assert rows(reports_df.select("total_records", "records_last_24h")) == [
        (6, 6),
        (6, 1),
        (7, 1),
    ]
    assert audited_counts == [6, 0, 1]


@pytest.mark.parametrize("copies", [0, 2])
def test_commit_retry_restages_data_without_calling_model_again(
    spark, tmp_path, monkeypatch, copies
):
    # The articles are synthetic test data.
    date_partition = (2025, 3, 10)
    null_partition = (None, None, None)
    stored_rows = [
        article("hoax", summary="") + null_partition,
        article(None, None, None, None, True) + date_partition,
    ] * copies
    lake_rows(spark, stored_rows).coalesce(1).write.parquet(
        f"{tmp_path}/news_lake.parquet"
    )
    classifier = make_hoax_classifier(tmp_path / "log")
    original_stage = Lake.stage
    staged_dfs = []
    monkeypatch.setattr(Snapshot, "classifier", lambda snapshot: classifier)
    monkeypatch.setattr(
        Lake,
        "stage",
        lambda store, df: staged_dfs.append(df) or original_stage(store, df),
    )
    old_rows = [("stopped", *null_partition, 2, 0), ("stopped", *date_partition, 2, 2)]
    new_rows = [
        (name, *partition_stats)
        for name in ("committed", "expired")
        for partition_stats in [(*date_partition, 2, 2), (*null_partition, 2, 0)]
    ]
    assert collect_multiset(lake.lake_commit(spark, str(tmp_path))) == dict.fromkeys(
        old_rows + new_rows if copies else [], 1
    )
    assert classifier.model.asked() == (["None. None", "hoax. "] if copies else [])
    assert len(staged_dfs) == 3


def test_dashboard_filters_are_pushed_down(spark, data_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = physical_plan(
            analytics.article_lookup(spark, data_dir)
        ).partition("PushedFilters")[2]
    assert all(
        predicate in pushed_filters
        for predicate in ("LessThan(publish_date", "EqualTo(source", "EqualTo(is_fake")
    )


@pytest.mark.parametrize(
    "plan", [analytics.latest_verified_news, analytics.trending_terms]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan):
    assert "row_number(), 10, Partial" in physical_plan(plan(spark, data_dir))


@pytest.mark.parametrize(
    "plan",
    [
        feeds.rss_extract,
        feeds.wp_posts_extract,
        analytics.html_to_text,
        messages.date_partitions,
        verdicts.call_model,
    ],
)
def test_parsing_uses_no_python_udfs(spark, data_dir, plan):
    assert "Python" not in physical_plan(plan(spark, data_dir))


def test_payloads_are_scanned_once_and_messages_parsed_once(spark, data_dir):
    assert physical_plan(feeds.first_items(spark, data_dir)).count("feed_payloads") == 1
    assert (
        physical_plan(messages.date_partitions(spark, data_dir)).count("from_json") == 1
    )
