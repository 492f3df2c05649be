"""Paths on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def unique_name() -> str:
    return uuid.uuid4().hex


class StoragePath:
    """A file or directory, accessed using the session's Hadoop configuration.

    Intended only for path operations and small metadata files; Spark reads and writes the data.
    """

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names in this directory, excluding hidden ones that Spark ignores."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: StoragePath) -> None:
        """Move this file or directory with a single rename. Fails if `target` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def set_modified(self, epoch_ms: int) -> None:
        self._fs.setTimes(self._path, epoch_ms, -1)


class TemporaryFolder(StoragePath):
    """A uniquely named temporary directory. The library only deletes directories it created.

    Deleted when its `with` block exits, or otherwise on application exit.
    """

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{unique_name()}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class RecoveryFolder(StoragePath):
    """A new directory, deleted if its `with` block succeeds and kept for recovery if it fails."""

    def __init__(self, parent: StoragePath):
        super().__init__(parent.spark, parent / unique_name())

    def __enter__(self) -> RecoveryFolder:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is None:
            self._fs.delete(self._path, True)
