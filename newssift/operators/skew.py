"""Joins, ranks and running totals that stay parallel on skewed data."""

import functools
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from newssift import sizing
from newssift.functions.literals import literal_table

# Keep splits smaller than partitions, because several splits may hash to the same partition.
_SPLITS_PER_PARTITION = 4
_MIN_ROWS_PER_SPLIT = 32
_COPIES_PER_CHUNK = 10_000


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    key_rows: str | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key. The join is null-safe.

    A lookup table within the broadcast threshold is broadcast. Otherwise each key that would overload a shuffle
    partition is salted into as many splits as needed, and only those keys' lookup rows are replicated. Detecting hot
    keys runs one job over the join keys of ``df``, so materialize it if it is expensive to compute, or set ``key_rows``
    to a lookup column holding each key's row count. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if sizing.fits_in_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)

    key_hash = F.xxhash64(*keys).alias("_key_hash")
    hot_keys = (
        _find_hot_keys(lookup, key_hash, F.max(key_rows))
        if key_rows
        else _find_hot_keys(df, key_hash, F.count("*"))
    )
    if not hot_keys:
        return join_null_safe(df, lookup, keys, how)
    split_counts = F.broadcast(
        literal_table(df.sparkSession, hot_keys, "_key_hash bigint, _parts bigint")
    )

    def with_split_count(side: DataFrame) -> DataFrame:
        joined = side.select("*", key_hash).join(split_counts, "_key_hash", "left")
        return joined.drop("_key_hash").withColumn(
            "_parts", F.coalesce("_parts", F.lit(1))
        )

    salted = with_split_count(df).withColumn("_salt", F.pmod(row_salt(df), "_parts"))
    replicated = with_split_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    return join_null_safe(
        salted.drop("_parts"), replicated.drop("_parts"), [*keys, "_salt"], how
    ).drop("_salt")


def row_salt(df: DataFrame) -> Column:
    """Return a salt hashed from the partition ID and row values, so equal rows in different partitions differ.

    Unlike a random salt, it is deterministic across task retries.
    """
    hashable_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if not re.search(r"map<|variant", dtype)
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def _find_hot_keys(df: DataFrame, key_hash: Column, row_count: Column) -> list[Row]:
    """Collect the hash and split count of each key that needs more than one split."""
    sizes = df.groupBy(key_hash).agg(row_count.alias("size"))
    # At most this many keys can exceed the split size, which bounds the rows collected to the driver.
    max_hot_keys = _SPLITS_PER_PARTITION * sizing.shuffle_partitions(df)
    split_size = sizes.select(
        F.greatest(F.sum("size") / max_hot_keys, F.lit(_MIN_ROWS_PER_SPLIT))
    ).scalar()
    return (
        sizes.select("_key_hash", F.ceil(F.col("size") / split_size).alias("_parts"))
        .filter("_parts > 1")
        .collect()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = functools.reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return each group's top rows, ranked from 1 as ``place``. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """For each group and value, count the rows ``equal`` to it, ``below`` it and in the whole group (``in_group``).

    To avoid sorting a whole group in one task, values are counted, sorted within buckets, and offset by the totals of
    the preceding buckets.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("equal"))
    counts = counts.withColumn("_bucket", F.floor(F.col(value_col) / bucket_width))
    offset_window = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = (
        counts.groupBy(*group_cols, "_bucket")
        .agg(F.sum("equal").alias("_size"))
        .select(
            *group_cols,
            "_bucket",
            (F.sum("_size").over(offset_window) - F.col("_size")).alias("_offset"),
            F.sum("_size").over(Window.partitionBy(*group_cols)).alias("in_group"),
        )
    )
    running_count = F.sum("equal").over(
        Window.partitionBy(*group_cols, "_bucket").orderBy(value_col)
    )
    count_below = F.col("_offset") + running_count - F.col("equal")
    counts_with_offsets = join_null_safe(counts, offsets, [*group_cols, "_bucket"])
    return counts_with_offsets.select(
        *group_cols, value_col, "equal", count_below.alias("below"), "in_group"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are split into chunks and expanded in parallel."""
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_CHUNK))
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    size = F.least(F.col(count_col) - F.col("_start"), F.lit(_COPIES_PER_CHUNK))
    # Set the partition count explicitly, or AQE would coalesce the chunks based on their size before the explode.
    repartitioned = chunks.repartition(sizing.shuffle_partitions(df), *chunks.columns)
    return repartitioned.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), size))
    ).drop(count_col, "_start", "_copy")
