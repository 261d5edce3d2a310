"""Directory operations for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

_VERSION_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")
_COMPLETE = "_COMPLETE"


class Folder:
    """A Hadoop path with the file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def mark(self, name: str) -> None:
        """Write an empty marker file, creating the directory if needed."""
        (self / name).write_bytes(b"")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Self) -> None:
        """Move the directory to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def temporary_child(self, prefix: str) -> Self:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(child._location)
        self._files.deleteOnExit(child._location)
        return child


class VersionedFolder:
    """A directory whose contents are replaced atomically by writing a new numbered version.

    Overwriting in place deletes the target first, so a failed job leaves nothing to read. Here
    the old version stays current until the new one is marked complete, and nothing is deleted.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def current(self) -> Folder | None:
        """Return the latest committed version, or None if there is none."""
        versions_desc = (self.folder / name for name in reversed(self._names()))
        return next(
            (version for version in versions_desc if (version / _COMPLETE).exists()),
            None,
        )

    def superseded(self) -> list[Folder]:
        """Return the versions older than the current one, which new readers never open."""
        current = self.current()
        versions = [self.folder / name for name in self._names()]
        return [
            version for version in versions if current and version.path < current.path
        ]

    @contextmanager
    def writing(self) -> Iterator[Folder]:
        """Yield a new version directory and commit it only if the block succeeds."""
        version_numbers = [
            int(_VERSION_PATTERN.fullmatch(name)[1]) for name in self._names()
        ]
        version = (
            self.folder
            / f"v{max(version_numbers, default=0) + 1:010d}-{uuid4().hex[:8]}"
        )
        yield version
        version.mark(_COMPLETE)

    def start_empty(self) -> Folder:
        """Commit and return a new, empty version."""
        with self.writing() as version:
            return version

    def _names(self) -> list[str]:
        return [
            name for name in self.folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]
