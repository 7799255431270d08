"""Append-only tables stored as plain Parquet, readable by any batch or streaming reader."""

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from newssift.sources.paths import ManagedFolder, SharedPath


class ParquetLog:
    """An append-only table. Each load is staged, then renamed to ``load=<id>``, making appends atomic and idempotent.

    Requires a file system with atomic directory renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._columns = StructType.fromDDL(schema)
        self._root = SharedPath.of(spark, path)

    def read(self) -> DataFrame:
        """Read all rows. Fails if the log does not exist."""
        df = self.spark.read.schema(f"{self.schema}, load string").parquet(
            str(self._root)
        )
        return df.select(self._columns.names)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and newly appended rows. Only supports unpartitioned logs."""
        self.create()
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            self.schema
        )
        return reader.parquet(str(self._root), recursiveFileLookup=True)

    def create(self) -> None:
        """Create an empty log if it does not exist."""
        self._root.make_folder()

    def has(self, load_id: str | None) -> bool:
        """Return whether a load with this ID has been committed."""
        return bool(load_id) and self._load(load_id).exists()

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append rows, creating the log if needed. Skip and return False if ``load_id`` is already committed."""
        return not self.has(load_id) and self.commit(self.stage(df), load_id)

    def stage(self, df: DataFrame) -> ManagedFolder:
        """Write rows to a staging directory that readers ignore."""
        staging_dir = self._root.new_folder("_staged")
        with staging_dir.removed_on_error():
            df.to(self._columns).write.partitionBy(*self.partition_by).parquet(
                str(staging_dir)
            )
        return staging_dir

    def commit(self, staging_dir: ManagedFolder, load_id: str | None = None) -> bool:
        """Publish staged rows, or discard them and return False if another job already committed the same load."""
        if self.has(load_id):
            staging_dir.remove()
            return False
        staging_dir.move_to(self._load(load_id or uuid.uuid4().hex))
        return True

    def _load(self, load_id: str) -> SharedPath:
        return self._root / f"load={quote(load_id, safe='')}"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that picks up files of any age. By default, Spark skips files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
