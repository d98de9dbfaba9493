"""Lightweight metadata operations on any file system that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Size(NamedTuple):
    files: int
    bytes: int


class SharedPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark ignores. A missing directory gives an empty list."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def numbered(self, number: int) -> "SharedPath":
        return self / f"{number:010}"

    def last_number(self, at_least: int = 0) -> int:
        """Return the highest entry number, or 0 if there is none. Entries must be ``numbered`` from 1 without gaps.

        Uses exponential search, because a long-lived directory is too large to list.
        """
        highest, step = at_least, 1
        while step:
            if self.numbered(highest + step).exists():
                highest, step = highest + step, step * 2
            else:
                step //= 2
        return highest

    def size(self) -> Size:
        """Return the recursive file count and total bytes for this path."""
        summary = self._fs.getContentSummary(self._path)
        return Size(summary.getFileCount(), summary.getLength())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Rename in a single operation. As with ``mv``, if the target directory exists, this path moves inside it."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def temporary_folder(self) -> Iterator["SharedPath"]:
        """Create a randomly named subdirectory and delete it on exit."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)
