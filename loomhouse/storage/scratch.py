"""Intermediate tables materialized on the cluster's shared storage.

Results that are reused, or that must be stable across reads, are written as Parquet. Unlike caching, this
survives executor loss; unlike checkpointing, it preserves column pruning and accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loomhouse.storage.files import TemporaryFolder

COMPRESSION = "zstd"
_SCOPE: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(
        TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path
    )
    return context.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    scope = _SCOPE.get()
    return TemporaryFolder(spark, scope.path if scope else get_scratch_root(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created in the block on exit. Write or collect results before it ends."""
    folder = _create_scratch_folder(spark)
    token = _SCOPE.set(folder)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        folder.remove()


class ScratchSpace:
    """A private folder of intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = _create_scratch_folder(spark)
        self._tables: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.free(*self._tables)
        self._folder.remove()

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame backed by those files."""
        folder = TemporaryFolder(self._spark, self._folder.path)
        rows.write.parquet(f"{folder.path}/rows", compression=COMPRESSION)
        materialized = self._spark.read.schema(rows.schema).parquet(
            f"{folder.path}/rows"
        )
        self._tables[materialized] = folder
        return materialized

    def free(self, *tables: DataFrame) -> None:
        """Delete the files behind DataFrames returned by `table`. They must not be read afterwards."""
        for table in tables:
            self._tables.pop(table).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch table that lasts until the enclosing `scratch_scope` or Spark exits."""
    return ScratchSpace(rows.sparkSession).table(rows)
