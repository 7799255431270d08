"""Start streaming queries with a checkpoint, a trigger and a disk-backed state store."""

import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newssift.session import temporary_settings
from newssift.sources.paths import SharedPath

# Late messages are never dropped, so state never expires. RocksDB keeps it on disk and checkpoints only its changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume source's messages into a few sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_QUERY_START_LOCK = threading.Lock()


class MicroBatch(NamedTuple):
    """A micro-batch. ``id`` is stable across replays, and ``stream_id`` is stable for the life of the checkpoint."""

    rows: DataFrame
    id: int
    stream_id: str

    @property
    def load_id(self) -> str:
        """The batch's idempotency key, unique across all streams."""
        return f"{self.stream_id}-{self.id}"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    With an ``interval`` such as ``"30 seconds"``, the query runs until stopped. Otherwise it processes the available
    data and ends. ``state_partitions`` is fixed at first start and defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query and call ``handler`` on each micro-batch. A failed batch is replayed on restart."""
        stream_id = self.remember(stream.sparkSession, "stream-id", uuid.uuid4().hex)

        def write_batch(df: DataFrame, batch_id: int) -> None:
            handler(MicroBatch(df, batch_id, stream_id))

        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        )

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends every row exactly once to a dedicated Parquet table."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", path),
        )

    def remember(self, spark: SparkSession, name: str, value: str) -> str:
        """Store ``value`` in the checkpoint under ``name`` on first start, and return the stored value."""
        return (SharedPath.of(spark, self.checkpoint) / name).first_text(value)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_config = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A query copies the session config when it starts, so queries must start one at a time.
        with _QUERY_START_LOCK, temporary_settings(
            spark, _STATE_STORE_CONFIG | shuffle_config
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
