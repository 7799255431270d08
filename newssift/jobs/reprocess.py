"""Reclassify historical articles."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift import sizing
from newssift.functions.text import digest, build_model_input
from newssift.operators.classify import classify, classify_distinct_texts
from newssift.operators.dating import with_date_partitions
from newssift.operators.skew import skew_aware_join
from newssift.schemas import ARTICLE_FIELDS, LAKE_FIELDS
from newssift.services.classifier import Classifier
from newssift.session import temporary_settings
from newssift.sources.lake import PartitionFilter, Lake
from newssift.sources.workspace import materialize

ReprocessFn = Callable[[DataFrame, Classifier], DataFrame]

# Grouping by text uses a sort-based aggregation, so smaller tasks need less memory.
_GROUPING_TASKS_PER_CORE = 2
# Each cached batch is built on the heap before being written to disk, and article rows are wide.
_SMALL_BATCH_CONF = {"spark.sql.inMemoryColumnarStorage.batchSize": "1000"}


def reprocess_history(
    source: Lake, target: Lake, classifier: Classifier, cache_path: str | None = None
) -> None:
    """Recompute the verdict and date partition of every row in ``source``, and overwrite ``target`` with the result.

    If ``cache_path`` is provided, the model is only called for texts without a cached verdict.
    """
    if source.overlaps(target):
        raise ValueError(
            f"the new lake {target.path} must lie apart from the old one, {source.path}"
        )
    if cache_path:
        reprocess_new_texts(source.read(), target, classifier, cache_path)
    else:
        _overwrite_lake(target, reprocessed(source.read(), classifier))


def reprocess_in_place(
    lake: Lake, classifier: Classifier, reprocess_fn: ReprocessFn | None = None
) -> None:
    """Recompute every row's verdict and date partition in place. Readers see either the old rows or the new ones.

    Attempts that share a ``reprocess_fn`` from :func:`shared_by_tries` classify an unchanged lake only once.
    """
    snapshot_df = lake.checkout()
    lake.replace(snapshot_df, (reprocess_fn or reprocessed)(snapshot_df, classifier))


def reprocessed(rows: DataFrame, classifier: Classifier) -> DataFrame:
    """Reclassify lake rows and derive their partition columns from the UTC event date."""
    return with_date_partitions(classify(rows, classifier))


@contextmanager
def shared_by_tries(spark: SparkSession) -> Iterator[ReprocessFn]:
    """Yield a version of :func:`reprocessed` that caches its results on executor disks until the context exits.

    A retry after an interrupted attempt only has to repeat the write. Rows are reclassified if the lake's files or the
    classifier have changed in the meantime.
    """
    cache: dict[tuple, DataFrame] = {}

    def reprocess_with_cache(rows: DataFrame, classifier: Classifier) -> DataFrame:
        cache_key = (
            rows.semanticHash(),
            frozenset(rows.inputFiles()),
            classifier.version,
        )
        if cache_key not in cache:
            cache[cache_key] = (
                reprocessed(rows, classifier)
                .select(*LAKE_FIELDS)
                .persist(StorageLevel.DISK_ONLY)
            )
        return cache[cache_key]

    try:
        with temporary_settings(spark, _SMALL_BATCH_CONF):
            yield reprocess_with_cache
    finally:
        for cached_df in cache.values():
            cached_df.unpersist()


def reprocess_days(
    lake: Lake, partition_filter: PartitionFilter, classifier: Classifier
) -> None:
    """Reclassify the selected partitions in place. Each row stays in its current partition."""
    snapshot_df = lake.checkout_folders(partition_filter)
    lake.replace(snapshot_df, classify(snapshot_df, classifier))


def reprocess_new_texts(
    articles: DataFrame,
    target: Lake,
    classifier: Classifier,
    cache_path: str,
    *,
    per_text: bool = False,
) -> DataFrame:
    """Overwrite ``target`` with all articles reclassified, calling the model only for texts without a cached verdict.

    If a model call fails, the text defaults to real and is retried on the next run. Returns the articles with
    ``text_key``, ``is_fake`` and ``model_failed``, which is null for cache hits. With ``per_text``, returns those three
    columns and a ``records`` count for each distinct text instead, which can be read without a join.
    """
    keyed_df = articles.select(
        *ARTICLE_FIELDS, digest(build_model_input()).alias("text_key")
    )
    keyed_df = materialize(keyed_df, "articles", compression="zstd")
    min_partitions = _GROUPING_TASKS_PER_CORE * sizing.core_count(keyed_df)
    with temporary_settings(
        keyed_df.sparkSession, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    ):
        verdicts = classify_distinct_texts(
            keyed_df, build_model_input(), classifier, cache_path, key="text_key"
        )
    text_verdicts = verdicts.withColumn(
        "model_failed", F.when(F.col("asked"), F.col("model_failed"))
    ).drop("asked")
    classified_df = skew_aware_join(
        keyed_df, text_verdicts, ["text_key"], key_rows="records"
    ).drop("records")
    _overwrite_lake(target, with_date_partitions(classified_df))
    return text_verdicts if per_text else classified_df


def _overwrite_lake(target: Lake, rows: DataFrame) -> None:
    """Overwrite the lake with compression enabled.

    Every run rewrites the full history, which would dominate its disk usage if stored as uncompressed JSON.
    """
    lake = target.with_compression()
    lake.replace(lake.checkout(), rows)
