"""Tests for tables, the lake, topics and landing files. JDBC tests use an embedded database and need no server."""

import json
import os
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from newssift.jobs.report import report_quality
from newssift.jobs.reprocess import reprocess_history
from newssift.session import temporary_settings
from newssift.sources.keyed import KeyedTable
from newssift.sources.lake import DayRange, Lake, Month
from newssift.sources.landing import Landing
from newssift.sources.paths import SharedPath
from newssift.sources.serving import JdbcTable, open_serving_table, publish_date_ranges
from newssift.sources.topic import KafkaTopic, from_kafka_records, open_topic
from newssift.sources.workspace import materialize
from tests.support import (
    april_timestamp,
    article,
    articles,
    collect_multiset,
    get_data_file_mtimes,
    create_df,
    make_hoax_classifier,
    lake_rows,
    rows,
)

EDGE_CASE_ARTICLES = [
    article(),
    article(),
    article("", "", "", "", None),
    article(None, None, None, None, None),
    article(' "📈"\\\r\n ' * 2000, is_fake=True),
]


@pytest.fixture
def database_url(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "jdbc"])
def table(request, spark, tmp_path, database_url):
    if request.param == "folder":
        return open_serving_table(spark, str(tmp_path / "a folder"), "news")
    # Disable predicate pushdown because Derby can't compare CLOB values.
    return open_serving_table(
        spark, database_url, "news", {"pushDownPredicate": "false"}
    )


def test_append_creates_table_and_is_idempotent_per_load_id(spark, table):
    edge_case_df = articles(spark, EDGE_CASE_ARTICLES)
    reordered_df = edge_case_df.select(
        *reversed(edge_case_df.columns), F.lit(2025).alias("year")
    )
    assert [
        table.append(edge_case_df, "a"),
        table.append(reordered_df, "b"),
        table.append(edge_case_df, "a"),
    ] == [True, True, False]
    assert table.read().dtypes == edge_case_df.dtypes
    assert collect_multiset(table.read()) == collect_multiset(
        edge_case_df.union(edge_case_df)
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(articles(spark, EDGE_CASE_ARTICLES))
    snapshot_df = table.checkout()
    failing_df = snapshot_df.withColumn(
        "title",
        F.when(F.col("is_fake"), F.raise_error("boom")).otherwise(F.col("title")),
    )
    for write in (
        lambda: table.append(failing_df),
        lambda: table.replace(snapshot_df, failing_df),
    ):
        with pytest.raises(PySparkException, match="boom"):
            write()
    assert collect_multiset(table.read()) == collect_multiset(
        articles(spark, EDGE_CASE_ARTICLES)
    )
    table.replace(snapshot_df, snapshot_df.filter("is_fake"))
    assert rows(table.read()) == EDGE_CASE_ARTICLES[-1:]


def test_replace_preserves_concurrently_appended_rows(spark, table):
    table.append(articles(spark, [article("old")]))
    snapshot_df = table.checkout()
    table.append(articles(spark, [article("meanwhile")]))
    try:
        table.replace(snapshot_df, articles(spark, [article("new")]))
        expected = [("meanwhile",), ("new",)]
    except RuntimeError:
        expected = [("meanwhile",), ("old",)]
    assert sorted(rows(table.read().select("title"))) == expected


def test_publish_date_ranges_cover_each_row_exactly_once(spark):
    date_strings = [None, "", "2025-01-01", "2025-01-31T23", "2025-02-01", "hier"]
    articles_df = articles(spark, [article(date=text) for text in date_strings])
    predicates = publish_date_ranges(
        [date(2025, 2, 1), date(2025, 1, 1), date(2025, 2, 1)]
    )
    assert [
        articles_df.filter(predicate.replace('"', "`")).count()
        for predicate in predicates
    ] == [1, 2, 2, 1]


def test_jdbc_append_does_not_duplicate_rows_on_task_retry(
    spark, database_url, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2])

    def duplicate_first_append(writer, url, table, mode, properties):
        for _ in range(next(write_counts, 1) if mode == "append" else 1):
            original_jdbc(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_append)
    table = open_serving_table(
        spark, database_url, "news", {"pushDownPredicate": "false"}
    )
    table.append(articles(spark, [article()]))
    assert rows(table.read()) == [article()]


def test_jdbc_read_is_partitioned_by_date_range(spark, database_url):
    date_strings = [
        "",
        "0000-01-01",
        "hier",
        *(f"2025-01-0{day}T12:00:00+01:00" for day in range(1, 7)),
    ]
    articles_df = articles(spark, [article(date=text) for text in date_strings])
    articles_df.write.option("createTableColumnTypes", "publish_date VARCHAR(40)").jdbc(
        database_url, "news"
    )
    result_df = open_serving_table(spark, database_url, "news", rows_per_range=2).read()
    assert collect_multiset(result_df) == collect_multiset(articles_df)
    assert collect_multiset(result_df.select(F.spark_partition_id())) == {
        (0,): 4,
        (1,): 2,
        (2,): 3,
    }


def test_jdbc_read_splits_high_volume_day_across_partitions(spark, database_url):
    single_day_df = articles(
        spark, [article(date=f"2025-01-01T{hour:02}:30:00") for hour in range(24)]
    )
    single_day_df.write.option(
        "createTableColumnTypes", "publish_date VARCHAR(40)"
    ).jdbc(database_url, "news")
    result_df = open_serving_table(spark, database_url, "news", rows_per_range=6).read()
    assert (
        list(collect_multiset(result_df.select(F.spark_partition_id())).values())
        == [6] * 4
    )


@pytest.mark.parametrize(
    "types, indexes",
    [("is_fake BOOLEAN", 1), ("source VARCHAR(99), publish_date VARCHAR(40)", 3)],
)
def test_jdbc_table_indexes_only_supported_column_types(
    spark, database_url, types, indexes
):
    open_serving_table(
        spark, database_url, "news", {"createTableColumnTypes": types}
    ).create()
    catalog_df = spark.read.jdbc(
        database_url,
        "(SELECT conglomeratename AS name FROM sys.sysconglomerates) listed",
    )
    assert sum(name.startswith("NEWS_BY_") for name, in catalog_df.collect()) == indexes


def test_jdbc_append_skips_concurrently_committed_load(
    spark, database_url, monkeypatch
):
    monkeypatch.setattr(JdbcTable, "_has_load", lambda table, load_id: False)
    table = open_serving_table(spark, database_url, "news")
    assert [table.append(articles(spark, [article()]), "a") for _ in range(2)] == [
        True,
        False,
    ]
    assert rows(table.read()) == [article()]


DATE_PARTITIONS = [
    (2024, 12, 31),
    (2025, 1, 2),
    (2025, 1, 10),
    (2025, 1, None),
    (None, None, None),
]


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(
        lake_rows(
            spark,
            [
                row + partition
                for row in EDGE_CASE_ARTICLES
                for partition in DATE_PARTITIONS
            ],
        )
    )
    return lake


def test_lake_stores_json_lines_partitioned_by_day(spark, lake, tmp_path):
    assert collect_multiset(lake.read()) == collect_multiset(
        lake_rows(
            spark,
            [
                row + partition
                for row in EDGE_CASE_ARTICLES
                for partition in DATE_PARTITIONS
            ],
        )
    )
    [file] = tmp_path.glob("load=*/year=2025/month=1/day=2/*.json")
    assert (
        sum(
            json.loads(line).get("is_fake", False)
            for line in file.read_bytes().splitlines()
        )
        == 1
    )


def test_lake_read_prunes_partitions(lake):
    def read_partitions(partition_filter):
        filtered_df = lake.read(partition_filter)
        partitions = set(rows(filtered_df.select("year", "month", "day")))
        assert len(filtered_df.inputFiles()) == len(partitions)
        return partitions

    assert read_partitions(DayRange(date(2024, 12, 31), date(2025, 1, 2))) == set(
        DATE_PARTITIONS[:2]
    )
    assert read_partitions(DayRange(first=date(2025, 1, 3))) == {DATE_PARTITIONS[2]}
    assert read_partitions(Month(2025, 1)) == set(DATE_PARTITIONS[1:4])
    assert read_partitions(Month(1999, 1)) == set()


@pytest.mark.parametrize(
    "step, done", [("write_text", False), ("write_text", True), ("move_to", True)]
)
def test_replace_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch, step, done
):
    original_method = getattr(SharedPath, step)

    def interrupt(*args):
        if done:
            original_method(*args)
        raise InterruptedError

    def open_stores():
        return Lake(spark, str(tmp_path / "lake")), open_serving_table(
            spark, str(tmp_path)
        )

    for store in open_stores():
        store.append(
            lake_rows(
                spark,
                [
                    article(source="old") + partition
                    for partition in DATE_PARTITIONS * 2
                ],
            )
        )
        snapshot_df = store.checkout()
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(SharedPath, step, interrupt)
            store.replace(snapshot_df, snapshot_df.withColumn("source", F.lit("new")))

    (lake, table), reprocessed_lake = open_stores(), Lake(
        spark, str(tmp_path / "reprocessed")
    )
    reprocess_history(lake, reprocessed_lake, make_hoax_classifier())
    for store in (lake, table, reprocessed_lake):
        assert collect_multiset(store.read().select("source")) == {
            ("new" if step == "move_to" else "old",): 10
        }
    assert (
        report_quality(spark, table, april_timestamp(0), f"{tmp_path}/report")[
            "metrics"
        ]["total_records"]
        == 10
    )


def test_commit_moves_only_its_commit_log_entry(lake, monkeypatch):
    original_move_to = SharedPath.move_to
    target_dirs = []
    monkeypatch.setattr(
        SharedPath,
        "move_to",
        lambda path, target: target_dirs.append(target.parent.name)
        or original_move_to(path, target),
    )
    lake.replace(lake.checkout(), lake.read())
    assert target_dirs == ["_commits"]


def test_expire_deletes_replaced_and_uncommitted_data_after_retention(
    spark, lake, tmp_path
):
    lake.stage(lake.read())
    january_df = lake.checkout_folders(Month(2025, 1))
    lake.replace(january_df, january_df.filter("is_fake"))
    current_rows = collect_multiset(lake.read())
    assert lake.expire(timedelta(hours=1)) == [] and january_df.count() == 15
    assert (
        lake.expire(timedelta(0)) == []
        and collect_multiset(lake.read()) == current_rows
    )
    assert spark.read.text(str(tmp_path)).count() == current_rows.total() == 13


def test_external_data_is_read_and_replaced_but_never_deleted(spark, tmp_path):
    external_df = lake_rows(
        spark, [article() + partition for partition in DATE_PARTITIONS[:2]]
    )
    external_df.write.partitionBy("year", "month", "day").json(str(tmp_path / "lake"))
    lake = Lake(spark, str(tmp_path / "lake"))
    december_df = lake.checkout(lambda df: df.filter("month = 12"))
    lake.replace(december_df, december_df.withColumn("is_fake", F.lit(True)))
    assert set(rows(lake.read().select("month", "is_fake"))) == {(12, True), (1, False)}
    assert lake.expire(timedelta(0)) == [
        f"file:{tmp_path}/lake/year=2024/month=12/day=31"
    ]


def test_externally_written_table_preserves_rows_regardless_of_file_names(
    spark, tmp_path
):
    (tmp_path / "news").mkdir()
    pq.write_table(
        articles(spark, [article("old")]).toArrow(), tmp_path / "news/000000_0"
    )
    table = open_serving_table(spark, str(tmp_path), "news")
    assert rows(table.read()) == [article("old")]
    table.append(articles(spark, [article("new")]))
    assert sorted(rows(table.read())) == [article("new"), article("old")]


def test_conflicting_replace_is_rejected(lake):
    first_snapshot_df = lake.checkout()
    second_snapshot_df = lake.checkout()
    replacement_df = materialize(first_snapshot_df.filter("is_fake"))
    lake.replace(first_snapshot_df, replacement_df)
    with pytest.raises(RuntimeError, match="another job"):
        lake.replace(second_snapshot_df, replacement_df)
    assert collect_multiset(lake.checkout()) == collect_multiset(replacement_df)


def test_concurrent_appends_to_new_partitions_succeed(spark, tmp_path, monkeypatch):
    original_create_text = SharedPath.create_text
    barrier = threading.Barrier(6, timeout=120)

    def create_text_after_barrier(path, text):
        barrier.wait()
        original_create_text(path, text)

    monkeypatch.setattr(SharedPath, "create_text", create_text_after_barrier)
    lake = Lake(spark, str(tmp_path))
    load_df = lake_rows(spark, [article() + partition for partition in DATE_PARTITIONS])
    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(lambda n: lake.append(load_df, f"load {n}"), range(12)))
    assert collect_multiset(lake.read()) == dict.fromkeys(rows(load_df), 12)


def test_large_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    text_columns = {
        name: F.sha2(F.col("id").cast("string"), 256)
        for name in lake_rows(spark, []).columns[:5]
    }
    literal_columns = {
        "is_fake": F.lit(True),
        "year": F.lit(2025),
        "month": F.lit(1),
        "day": F.lit(1),
    }
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        Lake(spark, str(tmp_path)).append(
            spark.range(0, 20_000, numPartitions=8).withColumns(
                text_columns | literal_columns
            )
        )
    assert len(get_data_file_mtimes(tmp_path)) > 4


def test_keyed_table_returns_latest_row_before_and_after_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fold_every=3)
    for batch_id, updates in [
        (0, [("a", 1), (None, 1)]),
        (1, [("a", None)]),
        (1, [("a", None)]),
    ]:
        table.merge(create_df(spark, schema, updates), batch_id, "stream")
    assert set(rows(table.read())) == {("a", None), (None, 1)}
    table.merge(create_df(spark, schema, [(None, 3)]), 2, "stream")
    assert set(rows(table.read())) == {("a", None), (None, 3)}
    assert spark.read.parquet(*table.read().inputFiles()).count() == 2
    with pytest.raises(ValueError, match="another checkpoint"):
        table.merge(create_df(spark, schema, [("a", 4)]), 0, "other stream")


def test_folder_topic_publish_returns_message_count(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path))
    messages_df = create_df(spark, "value binary", [(b"a",), (b"a",)])
    loads = [
        (messages_df, "x"),
        (messages_df, "x"),
        (messages_df.limit(0), None),
        (messages_df, None),
    ]
    assert [topic.publish(*load) for load in loads] == [2, 0, 0, 2]
    assert topic.read().select("message_id").distinct().count() == 4


def test_concurrent_publishers_get_distinct_message_ids(spark, tmp_path, monkeypatch):
    topic = open_topic(spark, str(tmp_path))
    messages_df = create_df(spark, "value binary", [(b"a",), (b"a",)])
    original_first_text = SharedPath.first_text

    def inject_concurrent_publish(path, text):
        monkeypatch.undo()
        topic.publish(messages_df)
        return original_first_text(path, text)

    monkeypatch.setattr(SharedPath, "first_text", inject_concurrent_publish)
    assert topic.publish(messages_df) == 2
    assert (
        set(collect_multiset(topic.read().select("message_id")).values()) == {1}
        and topic.read().count() == 4
    )


def test_kafka_url_parsing_and_record_conversion(spark, tmp_path):
    topic = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/news", 500, str(tmp_path)
    )
    assert isinstance(topic, KafkaTopic) and topic.name == "news"
    assert topic.options == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="receipts"):
        open_topic(spark, "kafka://a.example:9092/news").publish(
            create_df(spark, "value binary", []), "sent"
        )

    records = [
        (partition, offset, april_timestamp(0), b"{}")
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    records_df = create_df(
        spark,
        "partition int, offset bigint, timestamp timestamp, value binary",
        records,
    )
    message_rows = rows(from_kafka_records(records_df))
    assert message_rows == sorted(set(message_rows))


def test_kafka_publish_is_idempotent_per_load_id_and_omits_keys(
    spark, tmp_path, monkeypatch
):
    captured_writes = []
    original_save = DataFrameWriter.save

    def capture_options(writer, **options):
        if options:
            captured_writes.append((writer._df.columns, options))
        return writer

    # There is no broker, so write to Spark's noop sink instead.
    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: original_save(writer, format="noop", mode="append"),
    )
    topic = KafkaTopic(spark, "a.example:9092", "news", receipts=str(tmp_path))
    keyed_df = create_df(
        spark, "key binary, value binary", [(b"k", b"a"), (b"k", b"b")]
    )
    assert [topic.publish(keyed_df, "first"), topic.publish(keyed_df, "first")] == [
        2,
        0,
    ]
    assert captured_writes == [
        (["value"], {"topic": "news", "kafka.bootstrap.servers": "a.example:9092"})
    ]


def test_landing_reads_raw_files_as_payloads(spark, tmp_path):
    (tmp_path / "7").mkdir()
    for name in ("a.xml", "b.xml"):
        (tmp_path / "7" / name).write_bytes(b"\xff")
        os.utime(tmp_path / "7" / name, (0, april_timestamp(5).timestamp()))
    payloads = rows(Landing(spark, str(tmp_path), "files").read())
    assert [payload[1:] for payload in payloads] == [
        (7, april_timestamp(5), 200, b"\xff")
    ] * 2
    assert payloads[0][0] != payloads[1][0]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    [file] = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert SharedPath.of(spark, checkpoint_dir).overlaps(SharedPath.of(spark, file))
