"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

from __future__ import annotations

from copy import copy

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_LIST_SEPARATOR = "\0\0"


class StoragePath:
    """A path on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> StoragePath:
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def path(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, regardless of how the path was specified."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def paths(self, pattern: str) -> list[str]:
        """List full paths under this directory that match a glob pattern, fetched from the JVM as a single string."""
        if not (statuses := self._matches(pattern)):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_PATH_LIST_SEPARATOR)
            .split(_PATH_LIST_SEPARATOR)
        )

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of this directory's entries that match a glob pattern."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map the full path of each file matching a glob pattern to its size in bytes, without opening any files."""
        return {
            status.getPath().toString(): status.getLen()
            for status in self._matches(pattern)
        }

    def count(self, pattern: str = "*") -> int:
        return len(self._matches(pattern))

    def touch(self) -> None:
        """Create an empty file. Fails if the file already exists."""
        self._files.create(self._path, False).close()

    def rename(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def make_temporary(self) -> None:
        """Create this directory and mark it for deletion on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def _matches(self, pattern: str) -> list[JavaObject]:
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
