"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import re
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path(os.fspath(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create(self) -> None:
        self._fs.mkdirs(self._path(self.location))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(self / name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of the non-hidden entries in a subfolder."""
        statuses = self._fs.listStatus(self._path(self / subfolder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(
            self._path(f"{escape_glob_path(self.location)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        self.write_new(name, text.encode())

    def write_new(self, name: str, content: bytes) -> None:
        """Write to a temporary file and rename it, so that ``name`` is never partially written.

        Raises ``FileExistsError`` if ``name`` already exists.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(self / temp_name))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory without overwriting an existing one."""
        target = self._path(self / new_name)
        if self.has(new_name) or not self._fs.rename(self._path(self / name), target):
            raise FileExistsError(self / new_name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, f"{parent}/tallyhouse-{purpose}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path(self.location))

    def remove(self) -> None:
        self._fs.delete(self._path(self.location), True)
        self._fs.cancelDeleteOnExit(self._path(self.location))


def escape_glob_path(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def arrow_location(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and path for use in Python tasks."""
    scheme, authority, path = re.fullmatch(r"(\w+):(//[^/]*)?(.*)", location).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, root = arrow_fs.FileSystem.from_uri(f"{scheme}:{authority or '//'}/")
    return filesystem, root.rstrip("/") + path
