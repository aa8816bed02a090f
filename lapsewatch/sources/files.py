"""Small-file I/O on any Hadoop-compatible file system, and a commit log built on it."""

from __future__ import annotations

import json
import uuid
from threading import RLock
from typing import Any

from pyspark.sql import SparkSession

_PACK_SIZES = (32**4, 32**3, 32**2, 32)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, so it supports any path Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(location).toString()
        self._claimed: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def claim(self, prefix: str) -> str:
        """Reserve and return a unique name in the folder."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._claimed.add(name)
        return name

    def release(self, name: str) -> None:
        """Recursively delete ``name`` if this instance claimed it; otherwise do nothing."""
        if name in self._claimed:
            self._claimed.remove(name)
            self._files.delete(self._hadoop_path(self / name), True)

    def publish(self, src: str, name: str) -> None:
        """Atomically rename a fully written file or folder to its final name."""
        if self.exists(name) or not self._files.rename(
            self._hadoop_path(self / src), self._hadoop_path(self / name)
        ):
            raise FileExistsError(
                f"could not publish {self / name}; is another job writing here?"
            )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = self.claim(".draft")
        stream = self._files.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)


class CommitLog:
    """An append-only log of small JSON records, one numbered file each. Supports a single writer at a time.

    Each full block of 32, 1,024, etc. records is also packed into one file, so a long log loads in a few reads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._records: list[dict[str, Any]] = []
        self._lock = RLock()

    def records(self) -> list[dict[str, Any]]:
        """Return all records, oldest first, including any appended by another application since the last read."""
        with self._lock:
            while self._folder.exists(_format_record_name(start := len(self._records))):
                pack_names = (
                    _format_pack_name(start, size)
                    for size in _PACK_SIZES
                    if start % size == 0
                )
                if pack_name := next(filter(self._folder.exists, pack_names), None):
                    self._records += json.loads(self._folder.read_text(pack_name))
                else:
                    self._records.append(
                        json.loads(self._folder.read_text(_format_record_name(start)))
                    )
            return list(self._records)

    def add(self, **record: Any) -> None:
        with self._lock:
            self._folder.write_text(
                _format_record_name(len(self.records())), json.dumps(record)
            )
            self._records.append(record)
            for size in _PACK_SIZES:
                if (count := len(self._records)) % size == 0:
                    self._folder.write_text(
                        _format_pack_name(count - size, size),
                        json.dumps(self._records[-size:]),
                    )


def _format_record_name(index: int) -> str:
    return f"{index:010d}.json"


def _format_pack_name(start: int, size: int) -> str:
    return f"{start:010d}-{start + size - 1:010d}.json"
