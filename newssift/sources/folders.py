"""Data stores with atomic, crash-safe row replacement on file systems without a cheap rename."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta, timezone
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newssift.sources.paths import ManagedFolder, SharedPath

# Filters a store down to the rows a job will modify, preserving all columns.
RowFilter = Callable[[DataFrame], DataFrame]

_LOAD_PREFIX = "load="
_REPLACES_SUFFIX = ".replaces"
_NON_PART_PREFIXES = (_LOAD_PREFIX, "_", ".")
_written_by_this_run: dict[str, ManagedFolder] = {}


class FolderStore:
    """A store that writes each change to a new ``load=`` directory and commits it with a marker file in ``_commits``.

    The commit marker also lists what the load replaces: entire loads, or individual *parts* (files or partitions).
    Readers resolve the current data from the markers, so changes are atomic and no data is ever moved. Parts that
    external writers place directly under the store's root are treated as committed.
    """

    #: Glob pattern that matches the parts within a load.
    parts: str

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._root = SharedPath.of(spark, path)
        self._checked_out: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()

    def read(self) -> DataFrame:
        """Read all current rows. Fails if the store does not exist."""
        if self._root.glob(f"{_LOAD_PREFIX}*"):
            return self._rows(self._current())
        return self._reader().schema(self.schema).load(self.path)

    def create(self) -> None:
        """Create an empty store if it does not exist."""
        self._root.make_folder()

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append rows, creating the store if needed. Skip and return False if ``load_id`` is already committed."""
        if load_id and self._root.glob(f"_commits/{quote(load_id, safe='')}@*"):
            return False
        self._commit(self.stage(df), load_id)
        return True

    def checkout(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Read the rows to be replaced: the whole store, or every part with a row matching ``row_filter``."""
        self.create()
        paths = self._current()
        if row_filter and paths:
            part_uri = F.regexp_extract(
                "_file", f"^.*/{self.parts.replace('*', '[^/]*')}", 0
            )
            affected_parts_df = (
                row_filter(self._rows(paths, with_file=True))
                .select(part_uri)
                .distinct()
            )
            paths = self._root.relative_paths(
                uri for (uri,) in affected_parts_df.collect()
            )
        return self._checkout(paths)

    def stage(self, df: DataFrame) -> str:
        """Write rows to a new load and return its name. The load is invisible to readers until committed."""
        load_dir = self._root.new_folder(
            f"{_LOAD_PREFIX}{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
        )
        _written_by_this_run[str(load_dir)] = load_dir
        with load_dir.removed_on_error():
            self._writer(df).save(str(load_dir))
        return load_dir.name

    def replace(self, checked_out_df: DataFrame, replacement_df: DataFrame) -> None:
        """Replace the rows returned by :meth:`checkout`, preserving any rows appended since the checkout."""
        old_paths = self._checked_out[checked_out_df]
        load = self.stage(replacement_df)
        replaced = self._replaced(self._notes())
        modified_loads = {_get_load_folder(path) for path in replaced}
        if any(
            path in replaced
            or path in modified_loads
            or _get_load_folder(path) in replaced
            for path in old_paths
        ):
            raise RuntimeError(
                f"another job has replaced the same rows of {self._root}; run this one again"
            )
        self._commit(load, replaces=old_paths)

    def expire(self, retention: timedelta) -> list[str]:
        """Clean up data that was replaced, or staged but never committed, at least ``retention`` ago.

        The retention period must exceed the store's longest read or write. Only data written by this process is
        deleted. Expired paths from other runs are returned for the storage administrator to delete.
        """
        cutoff = datetime.now(timezone.utc) - retention
        markers = self._notes()
        replaced = self._replaced(
            {
                load: marker
                for load, marker in markers.items()
                if marker.modified() <= cutoff
            }
        )
        uncommitted = [
            load
            for load in self._root.glob(f"{_LOAD_PREFIX}*")
            if load.name not in markers
        ]
        remaining_paths = []
        for path in sorted(
            replaced | {load.name for load in uncommitted if load.modified() <= cutoff}
        ):
            if owned_dir := _written_by_this_run.get(
                str(self._root / _get_load_folder(path))
            ):
                owned_dir.remove(path.partition("/")[2])
            if (self._root / path).exists():
                remaining_paths.append(str(self._root / path))
        return remaining_paths

    def _reader(self) -> DataFrameReader:
        raise NotImplementedError

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        raise NotImplementedError

    def _commit(
        self, load: str, load_id: str | None = None, replaces: Sequence[str] = ()
    ) -> None:
        marker_name = f"{quote(load_id or uuid.uuid4().hex, safe='')}@{load}{_REPLACES_SUFFIX if replaces else ''}"
        (self._root / "_commits" / marker_name).create_text(json.dumps(replaces))

    def _notes(self) -> dict[str, SharedPath]:
        """Map each committed load to its marker. If concurrent jobs used the same load ID, the earliest commit wins."""
        by_load_id = {}
        for marker in self._root.glob("_commits/*@*"):
            by_load_id.setdefault(marker.name.partition("@")[0], []).append(marker)
        earliest = (
            group[0] if len(group) == 1 else min(group, key=SharedPath.modified)
            for group in by_load_id.values()
        )
        return {
            marker.name.partition("@")[2].removesuffix(_REPLACES_SUFFIX): marker
            for marker in earliest
        }

    def _replaced(self, markers: dict[str, SharedPath]) -> set[str]:
        path_lists = (
            json.loads(file.read_text())
            for file in markers.values()
            if file.name.endswith(_REPLACES_SUFFIX)
        )
        return {path for paths in path_lists for path in paths}

    def _current(self, in_parts: bool = False) -> list[str]:
        """List the current data paths, relative to the root. An unmodified load is one path unless ``in_parts``."""
        markers = self._notes()
        replaced = self._replaced(markers)
        modified_loads = {_get_load_folder(path) for path in replaced}
        active_loads = [load for load in markers if load not in replaced]
        whole_loads = set() if in_parts else set(active_loads) - modified_loads
        patterns = [
            self.parts,
            *(
                f"{load}/{self.parts}"
                for load in active_loads
                if load not in whole_loads
            ),
        ]
        paths = (path for pattern in patterns for path in self._root.glob(pattern))
        parts = (
            str(path).removeprefix(f"{self._root}/")
            for path in paths
            if not path.name.startswith(_NON_PART_PREFIXES)
        )
        return sorted(whole_loads) + [part for part in parts if part not in replaced]

    def _checkout(self, paths: list[str]) -> DataFrame:
        df = self._rows(paths)
        self._checked_out[df] = paths
        return df

    def _rows(self, paths: Sequence[str], with_file: bool = False) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        columns = [
            *StructType.fromDDL(self.schema).names,
            *[F.col("_metadata.file_path").alias("_file")] * with_file,
        ]

        def read_paths(relative_paths: Sequence[str]) -> DataFrame:
            reader = (
                self._reader()
                .schema(f"{self.schema}, load string")
                .option("basePath", str(self._root))
            )
            return reader.load(
                [str(self._root / path) for path in relative_paths]
            ).select(*columns)

        managed = [path for path in paths if path.startswith(_LOAD_PREFIX)]
        external = [path for path in paths if not path.startswith(_LOAD_PREFIX)]
        return (
            read_paths(managed).union(read_paths(external))
            if managed and external
            else read_paths(paths)
        )


class ParquetTable(FolderStore):
    """A file-based Parquet table. Each file is a part, so an update rewrites only the affected files."""

    parts = "*"

    def read_files(self, uris: Iterable[str]) -> DataFrame:
        """Read a subset of the table's files, given URIs as returned by ``read().inputFiles()``."""
        return self._rows(self._root.relative_paths(uris))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.to(StructType.fromDDL(self.schema)).write.format("parquet")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def _get_load_folder(relative_path: str) -> str:
    return relative_path.partition("/")[0]
