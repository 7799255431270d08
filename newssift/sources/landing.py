"""Readers for the feed list and the fetched HTTP payloads in the landing zone."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from newssift import sizing
from newssift.functions.dates import run_number
from newssift.schemas import FEED_SCHEMA, PAYLOAD_SCHEMA
from newssift.session import temporary_settings
from newssift.sources.logs import create_file_stream_reader
from newssift.sources.paths import SharedPath
from newssift.sources.workspace import scratch_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Concurrent writers keep one file open per run, so a task only sorts its payloads if it sees more runs than this.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Keep row groups small, because each open file buffers one in memory.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2 * 1024 * 1024,
    "parquet.enable.dictionary": False,
}


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed list as JSON Lines if the path ends in ``.json`` or ``.jsonl``, otherwise as Parquet."""
    return spark.read.schema(FEED_SCHEMA).load(
        path, "json" if path.endswith((".json", ".jsonl")) else "parquet"
    )


@dataclass(frozen=True)
class Landing:
    """The landing zone: a Parquet table with one row per fetch, or one file per fetch at ``<path>/<feed_id>/<name>``.

    In the files layout, the fetch time is the file's modification time, the payload ID is a hash of its path, and the
    HTTP status is assumed to be 200.
    """

    spark: SparkSession
    path: str
    layout: Literal["table", "files"] = "table"
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all payloads."""
        return sizing.spread(self._load(self.spark.read))

    def split_by_run(self) -> dict[int, "Landing"]:
        """Copy payloads to the workspace, partitioned by six-hourly run, and return a landing per run in run order.

        This scans the payloads once. If files span several runs, filtering by time would rescan them for every run.
        """
        output_dir = SharedPath.of(self.spark, scratch_path(self.spark, "runs"))
        payloads_df = self._load(self.spark.read).withColumn(
            "run", run_number("fetched_at")
        )
        with temporary_settings(self.spark, _UNSORTED_WRITE_SETTINGS):
            payloads_df.write.options(**_ROW_GROUP_OPTIONS).partitionBy("run").parquet(
                str(output_dir)
            )
        paths_by_run = {
            int(path.name.removeprefix("run=")): str(path)
            for path in output_dir.glob("run=*")
        }
        return {
            run: Landing(self.spark, paths_by_run[run]) for run in sorted(paths_by_run)
        }

    def read_stream(self) -> DataFrame:
        """Stream existing and newly arriving payloads."""
        return self._load(create_file_stream_reader(self.spark, self.files_per_batch))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.layout == "table":
            return reader.schema(PAYLOAD_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            )
        files_df = (
            reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return files_df.select(
            F.xxhash64("path").alias("payload_id"),
            F.regexp_extract("path", r"/([0-9]+)/[^/]+\z", 1)
            .try_cast("bigint")
            .alias("feed_id"),
            F.col("modificationTime").alias("fetched_at"),
            F.lit(200).alias("http_status"),
            F.col("content").alias("body"),
        )
