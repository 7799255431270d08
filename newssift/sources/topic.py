"""The article topic, backed by Kafka or a directory of Parquet files.

Both backends read messages as ``message_id``, ``sent_at`` and ``value``, and publish from a binary ``value`` column.
"""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import quote, urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newssift.schemas import MESSAGE_SCHEMA
from newssift.sources.logs import ParquetLog
from newssift.sources.paths import SharedPath

_KAFKA_PARTITION_BITS = 16


class Topic(Protocol):
    """Interface for publishing and reading messages."""

    def publish(self, messages: DataFrame, load_id: str | None = None) -> int:
        """Publish one keyless message per row and return the count once all are written. Skip completed loads."""

    def read(self) -> DataFrame:
        """Read all messages in the topic."""

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


def open_topic(
    spark: SparkSession,
    address: str,
    batch_limit: int | None = None,
    receipts: str | None = None,
) -> Topic:
    """Open a Kafka topic for a ``kafka://host:port/name`` address, or a file-based topic for any other address.

    ``batch_limit`` caps the micro-batch size, in messages for Kafka and in files for a file-based topic.
    """
    url = urlparse(address)
    if url.scheme != "kafka":
        return FolderTopic(spark, address, batch_limit)
    options = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
    return KafkaTopic(spark, url.netloc, url.path.strip("/"), options, receipts)


class FolderTopic:
    """A topic stored as Parquet files. Message IDs are unique and increase across loads, but are not consecutive."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self.files_per_batch = files_per_batch
        self._log = ParquetLog(spark, path, MESSAGE_SCHEMA)
        self._claims = SharedPath.of(spark, path) / "_ids"

    def publish(self, messages: DataFrame, load_id: str | None = None) -> int:
        """Append the messages with new IDs and the current timestamp, and return the number written."""
        while not self._log.has(load_id):
            load_seq, first_id = self._next_turn()
            metadata = {
                "message_id": F.monotonically_increasing_id() + first_id,
                "sent_at": F.current_timestamp(),
            }
            sent_count = self._append(
                messages.select("value").withColumns(metadata),
                load_id,
                load_seq,
                first_id,
            )
            if sent_count is not None:
                return sent_count
        return 0

    def restore(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append archived messages, preserving their IDs and timestamps."""
        while (
            not self._log.has(load_id)
            and self._append(messages, load_id, *self._next_turn()) is None
        ):
            continue

    def read(self) -> DataFrame:
        """Read all messages in the topic."""
        return self._log.read()

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return self._log.read_stream(self.files_per_batch)

    def _next_turn(self) -> tuple[int, int]:
        """Return the next load's sequence number and the lowest message ID above those of all earlier loads."""
        claims = self._claims.glob("[0-9]*")
        return len(claims), (
            int((self._claims / str(len(claims) - 1)).read_text().split()[0])
            if claims
            else 0
        )

    def _append(
        self, messages: DataFrame, load_id: str | None, load_seq: int, first_id: int
    ) -> int | None:
        """Write the messages and claim their IDs. Return the count, or None if another job claimed ``load_seq``."""
        stats = Observation()
        staged = self._log.stage(
            messages.observe(
                stats, F.count("*").alias("sent"), F.max("message_id").alias("last")
            )
        )
        claim = f"{max(first_id, (stats.get['last'] or 0) + 1)} {staged.name}"
        if (self._claims / str(load_seq)).first_text(claim) != claim:
            staged.remove()
            return None
        return stats.get["sent"] if self._log.commit(staged, load_id) else 0


class KafkaTopic:
    """A topic accessed through Spark's Kafka connector. ``options`` are passed to the connector.

    Completed loads are recorded in the ``receipts`` directory and not sent again. The connector is not transactional,
    so retrying an interrupted load may send duplicates; consumers treat these like re-scraped articles.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        receipts: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.receipts = receipts

    def publish(self, messages: DataFrame, load_id: str | None = None) -> int:
        """Publish the messages and return the count once the brokers have acknowledged them all."""
        if load_id and not self.receipts:
            raise ValueError(
                "a Kafka topic needs a receipts folder to tell which loads it has sent"
            )
        receipt = (
            SharedPath.of(self.spark, self.receipts) / quote(load_id, safe="")
            if load_id
            else None
        )
        if receipt and receipt.exists():
            return 0
        stats = Observation()
        observed_df = messages.select("value").observe(
            stats, F.count("*").alias("messages")
        )
        observed_df.write.format("kafka").options(
            topic=self.name, **self.options
        ).save()
        if receipt:
            receipt.create_text("")
        return stats.get["messages"]

    def read(self) -> DataFrame:
        """Read all messages still retained by the brokers."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offsets."""
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self._subscription()).load()
        )

    def _subscription(self) -> dict[str, str]:
        return {"subscribe": self.name, "startingOffsets": "earliest", **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose IDs are unique in the topic and increase within each partition."""
    message_id = F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")
    return records.select(
        message_id.alias("message_id"), F.col("timestamp").alias("sent_at"), "value"
    )
