"""Fetch all listed feeds in parallel across the cluster."""

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift import sizing
from newssift.schemas import PAYLOAD_SCHEMA
from newssift.services.web import FeedResponse, download
from newssift.sources.logs import ParquetLog
from newssift.sources.workspace import steps

RETRY_DELAY = timedelta(minutes=5)

_CONCURRENT_DOWNLOADS_PER_TASK = 4
# Each task buffers its response bodies in memory until it returns them to Spark.
_FEEDS_PER_TASK = 500
_DOWNLOAD_ARROW_TYPE = pa.struct([("http_status", pa.int32()), ("body", pa.binary())])


class WebClient(Protocol):
    """Interface for downloading feed bodies."""

    def get(self, feeds: DataFrame, attempt: int) -> DataFrame:
        """Return one payload per (``feed_id``, ``url``) row, with a null status if no response was received."""


@dataclass(frozen=True)
class HttpClient:
    """Downloads feeds on the executors, with a few concurrent requests per task."""

    download: Callable[[str], FeedResponse] = download

    def get(self, feeds: DataFrame, attempt: int) -> DataFrame:
        """Return one payload per feed, timestamped with the start time of this attempt."""

        @F.arrow_udf("http_status int, body binary")
        def fetch(urls: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(_CONCURRENT_DOWNLOADS_PER_TASK) as pool:
                return pa.array(
                    pool.map(self.download, urls.to_pylist()), _DOWNLOAD_ARROW_TYPE
                )

        num_partitions = max(sizing.core_count(feeds), feeds.count() // _FEEDS_PER_TASK)
        responses = feeds.repartition(num_partitions, "feed_id").withColumn(
            "reply", fetch.asNondeterministic()("url")
        )
        payload_id = F.xxhash64(F.lit(uuid.uuid4().hex), "feed_id").alias("payload_id")
        return responses.select(
            payload_id, "feed_id", F.current_timestamp().alias("fetched_at"), "reply.*"
        )


def open_fetch_log(spark: SparkSession, landing_path: str) -> ParquetLog:
    """Open the landing table, which stores each payload with its number of fetch ``attempts``."""
    return ParquetLog(spark, landing_path, f"{PAYLOAD_SCHEMA}, attempts int")


def fetch_feeds(
    feeds: DataFrame,
    landing_path: str,
    load_id: str | None = None,
    client: WebClient = HttpClient(),
    retry_delay: timedelta = RETRY_DELAY,
) -> None:
    """Append one payload per feed to the table at ``landing_path``. Repeating a ``load_id`` is a no-op.

    Any HTTP status counts as a response. A feed that does not respond is retried once after ``retry_delay``. If it
    fails again, it is recorded as a payload with a null status and body, which the feed reports count.
    """
    fetch_log = open_fetch_log(feeds.sparkSession, landing_path)
    if fetch_log.has(load_id):
        return
    with steps(feeds.sparkSession) as save:
        initial_payloads = save(client.get(feeds, attempt=1))
        payloads = initial_payloads.filter(F.isnotnull("http_status")).withColumn(
            "attempts", F.lit(1)
        )
        failed_payloads = initial_payloads.filter(F.isnull("http_status"))
        if not failed_payloads.isEmpty():
            time.sleep(retry_delay.total_seconds())
            retried_payloads = client.get(
                feeds.join(failed_payloads, "feed_id", "semi"), attempt=2
            )
            payloads = payloads.unionByName(
                retried_payloads.withColumn("attempts", F.lit(2))
            )
        fetch_log.append(payloads, load_id)
