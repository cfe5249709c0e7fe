"""Path utilities for any Hadoop file system that Spark is configured for: local disk, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A path accessible from every node. Used for metadata only; table data is read and written by Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified URI, with scheme and host, for programs that lack Spark's configuration."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        statuses = self._glob(pattern)
        if not statuses:
            return []
        # Concatenate in the JVM, because fetching paths individually takes several Py4J calls each.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        lines = (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )
        return sorted(
            "/".join(line.split("/")[-1 - pattern.count("/") :]) for line in lines
        )

    def modification_times(self, pattern: str) -> dict[str, float]:
        """Return the modification time of each matching child, in epoch seconds on the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._glob(pattern)
        }

    def set_modification_time(self, epoch_seconds: float) -> None:
        self._file_system.setTimes(self._path, int(epoch_seconds * 1000), -1)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file at this path, overwriting any existing file."""
        self._file_system.create(self._path, True).close()

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this path, overwriting any existing file. Intended for small files."""
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: SharedPath) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        escaped_location = re.sub(r"([*?\[\]{}])", r"\\\1", self._location)
        return (
            self._file_system.globStatus(
                SharedPath(self.spark, f"{escaped_location}/{pattern}")._path
            )
            or ()
        )


class OwnedPath(SharedPath):
    """A uniquely named child path owned by the current run. This is the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, label: str):
        super().__init__(parent.spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
