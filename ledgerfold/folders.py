"""Folder listings and small JSON records on any file system that Spark supports."""

import json
import time
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

# Subfolders registered for this application's own writes. ``reclaim`` never deletes anything outside them.
_own_subfolders: set[str] = set()


class FileEntry(NamedTuple):
    """A file or folder in a directory listing."""

    path: str
    size: int
    modified: int


class DiskUsage(NamedTuple):
    """A file count and total size in bytes."""

    files: int
    size: int


class Folder:
    """A folder accessed through the Hadoop FileSystem API, on local disk, HDFS or object storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(str(path))
        self._fs = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(input_path)
        self.path: str = self._root.toString()

    def uri_path(self) -> str:
        """Return the percent-encoded path component of the folder's URI, without scheme and host."""
        return self._root.toUri().getRawPath()

    def exists(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._fs.exists(self._child(name))

    def matching(self, pattern: str) -> list[FileEntry]:
        """List the entries that match a glob pattern, sorted by path."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            FileEntry(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
        )

    def usage(self, pattern: str) -> DiskUsage:
        """Return the recursive file count and total size of the entries that match a glob pattern."""
        summaries = [
            self._fs.getContentSummary(status.getPath())
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]
        return DiskUsage(
            sum(summary.getFileCount() for summary in summaries),
            sum(summary.getLength() for summary in summaries),
        )

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a small JSON file with the same guarantees as ``create_file``."""
        self.create_file(name, json.dumps(content, indent=1).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        target = self._child(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(
                f"Could not create {self.path}/{name}; is another writer at work?"
            )

    def own_subfolder(self, prefix: str = "") -> str:
        """Register and return a unique subfolder name that this application can write to and later ``reclaim``."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _own_subfolders.add(f"{self.path}/{name}")
        return name

    def reclaim(self, paths: Iterable[str]) -> list[str]:
        """Delete the given paths that are directly inside an ``own_subfolder`` of this folder, and return the rest."""
        skipped_paths = []
        for path in paths:
            parent = path.rpartition("/")[0]
            if parent in _own_subfolders and parent.startswith(f"{self.path}/"):
                self._fs.delete(self._hadoop_path(path), True)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def application_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        subfolder = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(subfolder)
        self._fs.deleteOnExit(subfolder)
        return subfolder.toString()

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique subfolder path to write to, and delete it when the context exits."""
        subfolder = self._child(f"temporary-{uuid.uuid4().hex}")
        try:
            yield subfolder.toString()
        finally:
            self._fs.delete(subfolder, True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class Journal:
    """An append-only log of versioned JSON records in a folder. The highest version is the current record."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen: tuple[int, dict] = (0, {})

    def latest(self) -> dict:
        """Return the current record, or an empty dict if there is none."""
        return self._current()[1]

    def recent(self, period: timedelta) -> list[dict]:
        """Return the records that were current at any time within the last ``period``, newest first."""
        version, record = self._current()
        records = [record]
        cutoff_ms = 1000 * (time.time() - period.total_seconds())
        while (
            period
            and version > 1
            and self._folder.matching(_record_file_name(version))[0].modified
            > cutoff_ms
        ):
            version -= 1
            records.append(self._folder.read_json(_record_file_name(version)))
        return records

    def append(self, record: dict, after: dict) -> None:
        """Commit ``record`` as the next version. Fails if ``after`` is no longer current (optimistic concurrency)."""
        version, current_record = self._current()
        if current_record != after:
            raise FileExistsError(f"{self._folder.path} was changed by another writer")
        self._folder.create_json(_record_file_name(version + 1), record)

    def _current(self) -> tuple[int, dict]:
        """Return the latest version and its record. Exponential search stays fast even after years of streaming."""
        version, record = self._last_seen
        step = 1
        while not self._is_free(version + step):
            step *= 2
        if step > 1:
            version += bisect_left(
                range(version + 1, version + step), True, key=self._is_free
            )
            record = self._folder.read_json(_record_file_name(version))
            self._last_seen = version, record
        return version, record

    def _is_free(self, version: int) -> bool:
        return not self._folder.exists(_record_file_name(version))


def _record_file_name(version: int) -> str:
    return f"{version:010d}.json"
