"""Derive timestamps, dates and date partitions for articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import with_columns_no_pushdown
from newssift.functions.dates import read_instant, utc_date
from newssift.functions.written_dates import extract_first_date
from newssift.schemas import PARTITION_FIELDS


def with_date_partitions(articles: DataFrame) -> DataFrame:
    """Set ``event_time`` and its UTC date partition columns. All four are null if ``event_date`` is unparseable."""
    date = utc_date("event_time")
    timestamped = with_columns_no_pushdown(
        articles, event_time=read_instant("event_date")
    )
    return timestamped.withColumns(
        {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}
    )


def count_partition_moves(lake_rows: DataFrame) -> DataFrame:
    """Count ``rows_before, moved_out, moved_in`` per partition if the lake were repartitioned by UTC event date."""
    reassigned = with_date_partitions(
        lake_rows.withColumn("origin", F.struct(*PARTITION_FIELDS))
    )
    move_counts = reassigned.groupBy(
        "origin", F.struct(*PARTITION_FIELDS).alias("destination")
    ).count()
    moved = F.when(F.col("origin") != F.col("destination"), F.col("count")).otherwise(0)
    zero = F.lit(0).cast("bigint")
    count_cols = ("rows_before", "moved_out", "moved_in")

    def build_entry(partition_col: str, *values: Column) -> Column:
        return F.struct(
            F.col(f"{partition_col}.*"),
            *(value.alias(name) for name, value in zip(count_cols, values)),
        )

    entries = F.array(
        build_entry("origin", F.col("count"), moved, zero),
        build_entry("destination", zero, zero, moved),
    )
    return (
        move_counts.select(F.inline(entries))
        .groupBy(*PARTITION_FIELDS)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def with_publish_time(articles: DataFrame) -> DataFrame:
    """Add ``published_at`` and its UTC date ``publish_day``. Both are null if ``publish_date`` is unparseable."""
    timestamped = with_columns_no_pushdown(
        articles, published_at=read_instant("publish_date")
    )
    return timestamped.withColumn("publish_day", utc_date("published_at"))


def event_days(articles: DataFrame) -> DataFrame:
    """Derive each distinct article's ``event_day`` from its summary's first date, falling back to its publish day."""
    key_cols = ["source", "title", "summary", "publish_date"]
    dated = with_columns_no_pushdown(
        with_publish_time(articles.select(*key_cols).distinct()),
        written=extract_first_date(F.col("summary")),
    )
    origin = (
        F.when(F.isnotnull("written"), "text")
        .when(F.isnotnull("publish_day"), "publish_date")
        .otherwise("none")
    )
    return dated.select(
        *key_cols,
        F.coalesce("written", "publish_day").alias("event_day"),
        origin.alias("origin"),
    )
