"""Plans for reading, reprocessing and repairing a restored copy of the snapshot's lake."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.jobs import reprocess
from newssift.jobs.lake import append_backlog, backfill_lake, compact_lake
from newssift.operators.dating import count_partition_moves
from newssift.operators.messages import decode_messages
from newssift.operators.skew import join_null_safe
from newssift.schemas import ARTICLE_FIELDS, PARTITION_FIELDS
from newssift.sources.lake import DayRange, PartitionFilter, Lake, Month
from newssift.sources.snapshot import Snapshot
from newssift.sources.workspace import materialize

YEAR_END_RANGE = DayRange(date(2024, 12, 25), date(2025, 1, 7))
LATEST_MONTH = Month(2025, 3)


def lake_scan(
    spark: SparkSession, data_dir: str, folders: PartitionFilter | None = YEAR_END_RANGE
) -> DataFrame:
    """Read a range of daily partitions, or the whole lake if ``folders`` is None."""
    return Snapshot(spark, data_dir).restore_lake().read(folders)


def lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's backlog to the lake and return row counts per partition before and after."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore_lake()
    counts_before = _count_by_partition(snapshot.table("news_lake"), "before").drop(
        "fake_before"
    )
    append_backlog(snapshot.spread("raw_news"), lake, snapshot.classifier())
    counts = join_null_safe(
        _count_by_partition(lake.read(), "after"),
        counts_before,
        PARTITION_FIELDS,
        "left",
    )
    return counts.select(
        *PARTITION_FIELDS, "rows_before", "rows_after", "fake_after"
    ).fillna(0, ["rows_before"])


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake, moving rows to their correct partitions, and count moved and final rows per partition."""
    lake = Snapshot(spark, data_dir).restore_lake()
    move_counts = materialize(count_partition_moves(lake.read()), "moves")
    compact_lake(lake)
    counts_after = _count_by_partition(lake.read(), "after").drop("fake_after")
    return join_null_safe(move_counts, counts_after, PARTITION_FIELDS, "left").fillna(
        0, ["rows_after"]
    )


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake with rows found only in the serving table and return the appended rows."""
    snapshot = Snapshot(spark, data_dir)
    return backfill_lake(snapshot.table("news_articles"), snapshot.restore_lake())


def reprocess_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all verdicts and date partitions into a new lake and return its rows."""
    snapshot = Snapshot(spark, data_dir)
    target = snapshot.new_lake()
    reprocess.reprocess_history(snapshot.restore_lake(), target, snapshot.classifier())
    return target.read()


def lake_commit(
    spark: SparkSession, data_dir: str, retention: timedelta = timedelta(0)
) -> DataFrame:
    """Reprocess the lake in place and count rows visible to a new reader after an aborted write, commit and expiry."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore_lake()
    classifier = snapshot.classifier()

    def count_visible_rows(stage: str) -> DataFrame:
        grouped = (
            Lake(spark, lake.path)
            .read()
            .groupBy(F.lit(stage).alias("stage"), *PARTITION_FIELDS)
        )
        return materialize(
            grouped.agg(
                F.count("*").alias("records"),
                F.count_if("is_fake").alias("fake_records"),
            )
        )

    with reprocess.shared_by_tries(spark) as reprocess_fn:
        lake.stage(reprocess_fn(lake.read(), classifier))
        counts_after_abort = count_visible_rows("stopped")
        reprocess.reprocess_in_place(lake, classifier, reprocess_fn)
    counts_after_commit = count_visible_rows("committed")
    lake.expire(retention)
    return counts_after_abort.union(counts_after_commit).union(
        count_visible_rows("expired")
    )


def reprocess_days(
    spark: SparkSession, data_dir: str, month: Month = LATEST_MONTH
) -> DataFrame:
    """Reclassify one month's partitions in place and count fake records in every partition before and after."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore_lake()
    counts_before = _count_by_partition(snapshot.table("news_lake"), "before")
    reprocess.reprocess_days(lake, month, snapshot.classifier())
    is_rewritten = F.col("year").eqNullSafe(month.year) & F.col("month").eqNullSafe(
        month.month
    )
    return join_null_safe(
        _count_by_partition(lake.read(), "after"),
        counts_before,
        PARTITION_FIELDS,
        "left",
    ).select(
        *PARTITION_FIELDS,
        is_rewritten.alias("rewritten"),
        F.col("rows_after").alias("records"),
        "fake_before",
        "fake_after",
    )


def reprocess_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the lake, then the lake plus the topic's backlog, and count the texts each run sent to the model."""
    snapshot = Snapshot(spark, data_dir)
    classifier = snapshot.classifier()
    cache_path = snapshot.scratch("answers")
    history = snapshot.spread("news_lake").select(*ARTICLE_FIELDS)
    backlog = decode_messages(snapshot.spread("raw_news")).select(*ARTICLE_FIELDS)

    def run_reprocessing(run_number: int, articles: DataFrame) -> DataFrame:
        text_stats = reprocess.reprocess_new_texts(
            articles, snapshot.new_lake(), classifier, cache_path, per_text=True
        )
        return text_stats.agg(
            F.lit(run_number).alias("run"),
            F.sum("records").alias("records"),
            F.sum(F.when(F.col("is_fake"), F.col("records"))).alias("fake_records"),
            F.count("*").alias("texts"),
            F.count("model_failed").alias("asked"),
            F.count_if("model_failed").alias("failed"),
        ).fillna(0)

    return run_reprocessing(1, history).unionByName(
        run_reprocessing(2, history.unionByName(backlog))
    )


def _count_by_partition(df: DataFrame, suffix: str) -> DataFrame:
    return df.groupBy(*PARTITION_FIELDS).agg(
        F.count("*").alias(f"rows_{suffix}"),
        F.count_if("is_fake").alias(f"fake_{suffix}"),
    )
