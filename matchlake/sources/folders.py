"""Directory utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import os
import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

FINISHED_MARKER = "_SUCCESS"

_LEADING_NUMBER = re.compile(r"\d+")


class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations that jobs need."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def create_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.create()
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return sorted(path.split("/")[-1] for path in self._glob(pattern))

    def children_with(self, file_name: str) -> list[str]:
        """Return the sorted names of the subdirectories containing ``file_name``."""
        return sorted(path.split("/")[-2] for path in self._glob(f"*/{file_name}"))

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._statuses(pattern)
        }

    def first_entry(self) -> str | None:
        """Return the name of any one entry visible to Spark. Directories get a trailing slash."""
        if not self.exists():
            return None
        entries = self._file_system.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                return f"{name}/" if entry.isDirectory() else name
        return None

    def next_number(self) -> str:
        """Return the zero-padded sequence number after all numbered entries, committed or not."""
        used_numbers = [
            int(_LEADING_NUMBER.match(name).group()) for name in self.children("[0-9]*")
        ]
        return f"{max(used_numbers, default=0) + 1:09d}"

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.publish_as(self / name)

    def publish_as(self, target: Folder) -> None:
        """Rename this staged file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def _glob(self, pattern: str) -> list[str]:
        return [status.getPath().toString() for status in self._statuses(pattern)]

    def _statuses(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or ()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
