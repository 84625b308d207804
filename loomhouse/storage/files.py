"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def folders_in(self, parent: str) -> list[str]:
        entries = self._system.listStatus(self._path(parent))
        return sorted(
            f"{parent}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        )

    def new_folder(self, prefix: str) -> str:
        """Generate and track a unique output path starting with `prefix`, without creating the folder."""
        path = prefix + uuid.uuid4().hex
        self._made.add(path)
        return path

    def remove_own(self, paths: Collection[str]) -> set[str]:
        """Delete only those `paths` that this instance's `new_folder` generated, and return them."""
        removed = {folder for folder in self._made if folder in paths}
        for folder in removed:
            if not self._system.delete(self._path(folder), True):
                raise OSError(f"could not delete {folder}")
        self._made -= removed
        return removed

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


class TemporaryFolder(HadoopFileSystem):
    """A uniquely named temporary folder under `parent`, deleted by `remove` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._own = self._path(self.path)
        self._system.mkdirs(self._own)
        self._system.deleteOnExit(self._own)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._own)
        self._system.delete(self._own, True)
