"""Translate and classify articles through pluggable services.

Only the texts are sent to Python, in Arrow batches. Building the model input and parsing the verdict run in the JVM.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift import sizing
from newssift.functions.text import digest, build_model_input
from newssift.functions.verdicts import is_flagged
from newssift.operators.dating import with_date_partitions
from newssift.operators.messages import decode_messages
from newssift.operators.skew import skew_aware_join
from newssift.services.classifier import (
    CallRecord,
    Classifier,
    Model,
    RetryPolicy,
    Translator,
    call_with_retries,
    try_translate,
)
from newssift.sources.logs import ParquetLog
from newssift.sources.workspace import materialize, scratch_path

_RESULT_SCHEMA = "response string, attempts int, error string"
_ARROW_RESULT_TYPE = pa.struct(
    [("response", pa.string()), ("attempts", pa.int32()), ("error", pa.string())]
)
_CALL_SCHEMA = "called_at: timestamp, http_status: int, latency_ms: int, body: string"
_ARROW_CALL_TYPE = pa.struct(
    zip(
        CallRecord._fields,
        [pa.timestamp("us", "UTC"), pa.int32(), pa.int32(), pa.string()],
    )
)
_ARROW_LOGGED_RESULT_TYPE = pa.struct(
    [("response", pa.string()), ("calls", pa.list_(_ARROW_CALL_TYPE))]
)

# With a concurrency limit, results are saved after each batch of about this many texts per concurrent caller.
TEXTS_PER_CALLER_AND_WAVE = 1000


def with_model_input(articles: DataFrame) -> DataFrame:
    """Add ``text``, the input that the translator and model receive for each article."""
    return articles.withColumn("text", build_model_input())


def translate(rows: DataFrame, translator: Translator, text: str = "text") -> DataFrame:
    """Add ``text_en`` and ``translation_failed``, falling back to the original text if translation fails."""
    translation = _apply_text_udf(
        F.col(text),
        lambda value: try_translate(translator, value),
        "string",
        pa.string(),
    )
    translated = rows.withColumn("text_en", translation)
    return translated.withColumns(
        {
            "text_en": F.coalesce("text_en", text),
            "translation_failed": F.isnull("text_en"),
        }
    )


def call_model(
    rows: DataFrame,
    model: Model,
    text: str = "text_en",
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Add the model's ``response`` to each text, the number of ``attempts``, and the ``error`` if all failed."""
    result = _apply_text_udf(
        F.col(text),
        lambda value: call_with_retries(model, value, retry),
        _RESULT_SCHEMA,
        _ARROW_RESULT_TYPE,
    )
    return rows.withColumn("_answer", result).select(*rows.columns, "_answer.*")


def classify(
    articles: DataFrame, classifier: Classifier, memory: str | None = None
) -> DataFrame:
    """Set each article's ``is_fake`` and ``model_failed`` from its title and summary. No response counts as not fake.

    Without a concurrency limit, services are called from the existing partitions with no shuffle, and duplicates
    within an Arrow batch share one call. With a limit or a ``memory`` cache directory, batch jobs use
    :func:`classify_distinct_texts`.
    """
    if articles.isStreaming or not (classifier.max_concurrent_calls or memory):
        return _classify_rows(articles, classifier, build_model_input())
    # Materialize the input: if it is still growing, a second read would include rows that were never classified.
    keyed = materialize(
        articles.drop("is_fake", "model_failed").withColumn(
            "text_key", digest(build_model_input())
        )
    )
    verdicts = classify_distinct_texts(
        keyed, build_model_input(), classifier, memory
    ).drop("records", "asked")
    return skew_aware_join(keyed, verdicts, ["text_key"]).drop("text_key")


def classify_with_calls(articles: DataFrame, classifier: Classifier) -> DataFrame:
    """Classify articles partition by partition, and add each row's attempts as ``calls`` for the call log."""
    return _classify_rows(articles, classifier, build_model_input(), with_calls=True)


def enrich(
    messages: DataFrame, classifier: Classifier, with_calls: bool = False
) -> DataFrame:
    """Decode and classify messages and add date partitions, producing all columns of the lake schema."""
    classify_fn = classify_with_calls if with_calls else classify
    return with_date_partitions(
        classify_fn(decode_messages(messages).drop("value"), classifier)
    )


def classify_distinct_texts(
    rows: DataFrame,
    text: Column,
    classifier: Classifier,
    memory: str | None = None,
    *,
    key: str | None = None,
) -> DataFrame:
    """Eagerly classify each distinct text, and persist ``is_fake`` and ``model_failed`` by its digest ``text_key``.

    With a concurrency limit, texts are classified in batches, and each batch is saved before the next starts. A failed
    task therefore repeats few calls, and with a ``memory`` cache directory a restarted job reuses all saved responses.
    With a cache, the result also includes ``records`` (rows per text) and ``asked`` (true on a cache miss).
    If the rows already contain the digest, pass its column name as ``key``.
    """
    spark = rows.sparkSession
    cache = open_verdict_cache(
        spark, memory or scratch_path(spark, "verdicts"), classifier
    )
    keyed = rows.select(
        text.alias("text"), (F.col(key) if key else digest(text)).alias("text_key")
    )
    if memory:
        return _classify_with_cache(keyed, classifier, cache)
    return _classify_and_save(keyed.dropDuplicates(["text_key"]), classifier, cache)


def open_verdict_cache(
    spark: SparkSession, memory: str, classifier: Classifier
) -> ParquetLog:
    """Open the verdict cache under ``memory``. Each translator and model pair gets its own, initially empty, cache."""
    version = hashlib.sha256(classifier.version.encode()).hexdigest()[:16]
    cache = ParquetLog(
        spark,
        f"{memory}/{version}",
        "text_key binary, is_fake boolean, model_failed boolean",
    )
    cache.create()
    return cache


def _classify_with_cache(
    keyed: DataFrame, classifier: Classifier, cache: ParquetLog
) -> DataFrame:
    """Return the cached verdict for each distinct text, classifying and saving any cache misses."""
    cached = (
        cache.read()
        .filter(~F.col("model_failed"))
        .select("text_key", F.col("is_fake").alias("remembered"))
    )
    # One aggregation counts a text's rows and looks up its verdict, which concurrent runs may have cached twice.
    texts = (
        keyed.withColumn("records", F.lit(1))
        .unionByName(cached, allowMissingColumns=True)
        .groupBy("text_key")
        .agg(
            F.first("text", ignorenulls=True).alias("text"),
            F.count("records").alias("records"),
            F.bool_or("remembered").alias("remembered"),
        )
        .filter(F.col("records") > 0)
    )
    # Null out the text on a cache hit to skip the service call.
    is_cache_miss = F.isnull("remembered")
    texts = texts.withColumns(
        {"asked": is_cache_miss, "text": F.when(is_cache_miss, F.col("text"))}
    )
    if classifier.max_concurrent_calls:
        # Each batch must be saved before the next starts, so the verdicts are read back from the cache.
        texts = materialize(texts, "texts")
        # A text may have failed in one run and succeeded in another.
        merge_exprs = F.bool_or("is_fake").alias("is_fake"), F.bool_and(
            "model_failed"
        ).alias("model_failed")
        verdicts = (
            _classify_and_save(texts.filter("asked"), classifier, cache)
            .groupBy("text_key")
            .agg(*merge_exprs)
        )
        return materialize(
            texts.join(verdicts, "text_key").drop("text", "remembered"), "verdicts"
        )
    classified = _classify_rows(texts, classifier, F.col("text")).withColumns(
        {
            "is_fake": F.coalesce("remembered", "is_fake"),
            "model_failed": is_cache_miss & F.col("model_failed"),
        }
    )
    verdicts = materialize(classified.drop("text", "remembered"), "verdicts")
    cache.append(verdicts.filter("asked"))
    return verdicts


def _classify_and_save(
    texts: DataFrame, classifier: Classifier, cache: ParquetLog
) -> DataFrame:
    """Classify the texts, append their verdicts to the cache, and return the full cache contents."""
    for batch in _split_into_batches(texts, classifier):
        cache.append(_classify_rows(batch, classifier, F.col("text")))
    return cache.read()


def _split_into_batches(
    texts: DataFrame, classifier: Classifier
) -> Iterator[DataFrame]:
    if not classifier.max_concurrent_calls:
        yield texts
        return
    texts = materialize(texts, "texts")
    num_batches = math.ceil(
        texts.count() / (classifier.max_concurrent_calls * TEXTS_PER_CALLER_AND_WAVE)
    )
    batched = texts.withColumn("wave", F.pmod(F.hash("text_key"), F.lit(num_batches)))
    if num_batches > 1:
        # Sort by batch so that reading one batch can skip the other batches' files.
        batched = materialize(batched.orderBy("wave"), "waves")
    for batch_id in range(num_batches):
        yield batched.filter(F.col("wave") == batch_id)


def _classify_rows(
    rows: DataFrame, classifier: Classifier, text: Column, with_calls: bool = False
) -> DataFrame:
    def classify_and_record_calls(value: str) -> tuple[str | None, list[CallRecord]]:
        calls = []
        return classifier.answer(value, calls).response, calls

    num_threads = 1
    if classifier.max_concurrent_calls:
        num_partitions = min(classifier.max_concurrent_calls, sizing.core_count(rows))
        rows = rows.repartition(num_partitions)
        num_threads = classifier.max_concurrent_calls // num_partitions
    output_cols = {
        "is_fake": is_flagged("_answer.response"),
        "model_failed": F.isnull("_answer.response"),
    }
    if with_calls:
        result_schema = f"response string, calls array<struct<{_CALL_SCHEMA}>>"
        result = _apply_text_udf(
            text,
            classify_and_record_calls,
            result_schema,
            _ARROW_LOGGED_RESULT_TYPE,
            num_threads,
        )
        output_cols["calls"] = F.col("_answer.calls")
    else:
        result = _apply_text_udf(
            text, classifier.answer, _RESULT_SCHEMA, _ARROW_RESULT_TYPE, num_threads
        )
    return rows.withColumn("_answer", result).withColumns(output_cols).drop("_answer")


def _apply_text_udf(
    text: Column,
    func: Callable[[str], object],
    result_type: str,
    arrow_type: pa.DataType,
    num_threads: int = 1,
) -> Column:
    """Apply ``func`` to each text in an Arrow UDF. A null text returns null without calling ``func``."""

    @F.arrow_udf(result_type)
    def call_service(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(num_threads) as pool:
            map_fn = pool.map if num_threads > 1 else map
            for batch in batches:
                encoded = batch.dictionary_encode()
                results = list(map_fn(func, encoded.dictionary.to_pylist()))
                yield pa.array(results, arrow_type).take(encoded.indices)

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into every expression that uses its result.
    return call_service.asNondeterministic()(text)
