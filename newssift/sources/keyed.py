"""A table with one row per key, for streams that upsert a few keys at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.sources.folders import ParquetTable
from newssift.sources.paths import SharedPath


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Updates are appended with their batch ID, and reads return the latest row per key. Compaction drops superseded
    rows every ``fold_every`` batches, which bounds read amplification. Because row versions are ordered by batch ID,
    a table is tied to a single stream and checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold_every: int = 50,
    ):
        self.key = key
        self.fold_every = fold_every
        self._versions = ParquetTable(spark, path, f"{schema}, batch_id bigint")
        self._owner = SharedPath.of(spark, path) / "_stream-id"

    def merge(self, updates_df: DataFrame, batch_id: int, stream_id: str) -> None:
        """Upsert rows by key. Replaying an already merged batch ID leaves the table unchanged."""
        if self._owner.first_text(stream_id) != stream_id:
            raise ValueError(
                f"{self._owner.parent} was written under another checkpoint; use a new table"
            )
        if not self._versions.append(
            updates_df.withColumn("batch_id", F.lit(batch_id)), f"batch-{batch_id}"
        ):
            # Force evaluation even on replay: a stateful stream only commits its state if the batch is computed.
            updates_df.write.format("noop").mode("append").save()
        elif (batch_id + 1) % self.fold_every == 0:
            versions_df = self._versions.checkout()
            self._versions.replace(versions_df, self._newest(versions_df))

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._newest(self._versions.read()).drop("batch_id")

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(name for name in versions_df.columns if name not in self.key)
        )
        latest_df = versions_df.groupBy(*self.key).agg(
            F.max_by(value_struct, "batch_id").alias("newest")
        )
        return latest_df.select(*self.key, "newest.*").select(*versions_df.columns)
