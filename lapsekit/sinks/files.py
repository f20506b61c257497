"""Read and write small metadata files on the Hadoop file system that Spark resolves for the path."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """A thin wrapper for the file system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str) -> list[str]:
        """List the names of the entries in ``folder``."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or ``None`` if there is no match."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    @contextmanager
    def new_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique directory path that is deleted if the block succeeds and kept if it fails."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        yield path
        self._system.delete(self._path(path), True)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique directory path that is deleted on exit, even if the block fails."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    def move(self, path: str, target: str) -> None:
        """Move a file to ``target``, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"{path} could not be moved to {target}")

    def read(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Create a file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"another writer has created {path}")


class CommitLog:
    """A durable, append-only log of small JSON states. Versions start at 1, and the latest is the current state."""

    def __init__(self, fs: FileSystemClient, folder: str):
        self._files = fs
        self._folder = folder

    @property
    def version(self) -> int:
        """The latest version, or 0 if the log is empty. Versions are contiguous, so it is found by binary search."""
        low, high = 0, 1
        while self._files.exists(self._entry(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._files.exists(self._entry(mid)) else (low, mid)
            )
        return low

    def read(self, version: int) -> dict:
        """Return the state committed at ``version``."""
        return json.loads(self._files.read(self._entry(version)))

    def latest(self) -> dict:
        """Return the current state, or an empty dict if nothing has been committed."""
        version = self.version
        return self.read(version) if version else {}

    def record(self, state: dict) -> int:
        """Commit ``state`` as the current state and return its version."""
        version = self.version + 1
        self._files.publish(self._entry(version), json.dumps(state))
        return version

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
