"""Path utilities for any file system Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote, urlparse

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A Hadoop path wrapper for listings, renames and small marker files. Use Spark's readers and writers for data."""

    location: str
    _system: JavaObject
    _path_class: JavaClass

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> SharedPath:
        """Resolve a path or URI using the session's Hadoop configuration."""
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = path_class(location)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(fs.makeQualified(path).toString(), fs, path_class)

    def __truediv__(self, relative_path: str) -> SharedPath:
        return self._at(posixpath.join(self.location, relative_path))

    def __str__(self) -> str:
        return self.location

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.location)

    @property
    def parent(self) -> SharedPath:
        """The parent directory."""
        return self._at(posixpath.dirname(self.location))

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path())

    def modified(self) -> datetime:
        """Return the last modification time in UTC."""
        mtime_ms = self._system.getFileStatus(self._path()).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, timezone.utc)

    def overlaps(self, other: SharedPath) -> bool:
        """Return whether the paths are equal or one contains the other."""
        self_prefix = str(self / "")
        other_prefix = str(other / "")
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def glob(self, pattern: str) -> list[SharedPath]:
        """List the paths under this directory that match a glob pattern."""
        statuses = self._system.globStatus((self / pattern)._path()) or []
        return [self._at(status.getPath().toString()) for status in statuses]

    def relative_paths(self, uris: Iterable[str]) -> list[str]:
        """Convert file URIs reported by Spark to paths relative to this directory."""
        prefix = posixpath.join(self._path().toUri().getPath(), "")
        return [unquote(urlparse(uri).path).removeprefix(prefix) for uri in uris]

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path())

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a unique subdirectory path with a random suffix."""
        return ManagedFolder(
            str(self / f"{prefix}-{uuid.uuid4().hex}"), self._system, self._path_class
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        try:
            with closing(self._system.open(self._path())) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if self.exists():
                raise
            raise FileNotFoundError(self.location) from error

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing file."""
        with closing(self._system.create(self._path(), True)) as stream:
            stream.write(text.encode())

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing and renaming a temporary file."""
        temp_path = self.parent / f".{uuid.uuid4().hex}"
        temp_path.write_text(text)
        temp_path.move_to(self)

    def first_text(self, text: str) -> str:
        """Read a small file, first creating it with ``text`` if it does not exist."""
        if not self.exists():
            self.create_text(text)
        return self.read_text()

    def move_to(self, target: SharedPath) -> None:
        """Move this path to ``target``, whose parent directory must exist. Retrying a completed move is a no-op."""
        try:
            moved = self._system.rename(self._path(), target._path())
        except Py4JJavaError:
            if self.exists():
                raise
            moved = False
        if not moved and not target.exists():
            raise OSError(f"could not move {self} to {target}")

    def _at(self, location: str) -> SharedPath:
        return SharedPath(location, self._system, self._path_class)

    def _path(self) -> JavaObject:
        return self._path_class(self.location)


class ManagedFolder(SharedPath):
    """A directory returned by :meth:`SharedPath.new_folder`. These are the only paths the package ever deletes."""

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the directory, or only ``subpath`` within it. Deletion failures are ignored."""
        if posixpath.isabs(subpath) or ".." in subpath.split("/"):
            raise ValueError(f"{subpath} doesn't lie inside {self}")
        with suppress(Py4JError, OSError):
            self._system.delete((self / subpath)._path(), True)

    @contextmanager
    def removed_on_error(self) -> Iterator[None]:
        """Delete the directory if the ``with`` block raises an exception."""
        try:
            yield
        except Exception:
            self.remove()
            raise
