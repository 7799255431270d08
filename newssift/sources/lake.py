"""The data lake: all collected articles and their verdicts, as JSON Lines partitioned by ``year=/month=/day=``."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from newssift.schemas import PARTITION_FIELDS, LAKE_FIELDS, LAKE_SCHEMA
from newssift.sources.folders import FolderStore

# Selects partitions by year, month and day. A value is None if the data was written without a date.
PartitionFilter = Callable[[int | None, int | None, int | None], bool]

_PARTITION_PATTERN = re.compile(r"year=([^/]*)/month=([^/]*)/day=([^/]*)\Z")
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class DayRange:
    """Partition filter for an inclusive date range. Both bounds are optional; undated partitions never match."""

    first: date = date.min
    last: date = date.max

    def __call__(self, year: int | None, month: int | None, day: int | None) -> bool:
        partition = (year, month, day)
        return (
            None not in partition
            and self.first.timetuple()[:3] <= partition <= self.last.timetuple()[:3]
        )


@dataclass(frozen=True)
class Month:
    """Partition filter for a single month."""

    year: int
    month: int

    def __call__(self, year: int | None, month: int | None, day: int | None) -> bool:
        return (year, month) == (self.year, self.month)


class Lake(FolderStore):
    """Reads and writes a data lake. The parts of each load are its daily partition directories.

    Rows are partitioned by their year, month and day columns. If ``compressed`` is set, new loads are written with
    gzip. Reads handle any mix of compressed and uncompressed loads.
    """

    parts = "year=*/month=*/day=*"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rows_per_file: int = 1_000_000,
        compressed: bool = False,
    ):
        super().__init__(spark, path, LAKE_SCHEMA)
        self.rows_per_file = rows_per_file
        self.compressed = compressed

    def with_compression(self) -> "Lake":
        """Return a handle to the same lake that writes compressed loads."""
        return Lake(self.spark, self.path, self.rows_per_file, compressed=True)

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the whole lake or only the matching partitions. Files in pruned partitions are never listed."""
        return (
            super().read()
            if partition_filter is None
            else self._rows(self._chosen(partition_filter))
        )

    def checkout_folders(self, partition_filter: PartitionFilter) -> DataFrame:
        """Read the matching partitions for a subsequent :meth:`replace`."""
        self.create()
        return self._checkout(self._chosen(partition_filter))

    def overlaps(self, other: "Lake") -> bool:
        """Return whether the lakes' paths overlap, so that writing to one could affect the other."""
        return self._root.overlaps(other._root)

    def _chosen(self, partition_filter: PartitionFilter) -> list[str]:
        return [
            path
            for path in self._current(in_parts=True)
            if partition_filter(*_parse_partition_values(path))
        ]

    def _reader(self) -> DataFrameReader:
        # Fail on malformed records; otherwise a rewrite would silently turn them into empty articles.
        return self.spark.read.format("json").option("mode", "FAILFAST")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance so that each low-volume day goes to one task and skewed days are split across several.
        rebalanced_df = df.select(*LAKE_FIELDS).hint("rebalance", *PARTITION_FIELDS)
        options = {
            "maxRecordsPerFile": self.rows_per_file,
            **(_GZIP_OPTIONS if self.compressed else {}),
        }
        return (
            rebalanced_df.write.format("json")
            .options(**options)
            .partitionBy(*PARTITION_FIELDS)
        )


def _parse_partition_values(path: str) -> list[int | None]:
    return [
        int(value) if value.lstrip("-").isdigit() else None
        for value in _PARTITION_PATTERN.search(path).groups()
    ]
