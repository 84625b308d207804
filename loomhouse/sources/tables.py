"""Read tables with their declared schemas and export results."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from loomhouse.operators.frames import conform_to_schema
from loomhouse.schemas import Table
from loomhouse.storage.files import HadoopFileSystem
from loomhouse.storage.warehouse import Warehouse

# For text formats, fail on malformed rows instead of parsing them as nulls, and preserve microsecond precision.
_TEXT_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": _TEXT_OPTIONS,
    # Quotes are escaped by doubling and quoted fields may span lines. \N distinguishes null from the empty string.
    "csv": {
        **_TEXT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class TableSource(Protocol):
    """A source of tables, such as a directory of files, a catalog or a warehouse snapshot."""

    def read(self, table: Table) -> DataFrame: ...


class StreamingTableSource(TableSource, Protocol):
    """A table source that also supports streaming reads."""

    def stream(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as a file or subdirectory named `<table>.<format>`."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.{self.file_format}"

    def read(self, table: Table) -> DataFrame:
        options = FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.path(table), self.file_format, table.ddl, **options
        )

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a file stream, with at most `files_per_batch` files per micro-batch."""
        if not HadoopFileSystem(self.spark, self.folder).exists(self.path(table)):
            raise FileNotFoundError(self.path(table))
        options = dict(FORMAT_OPTIONS[self.file_format])
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        # By default, Spark skips files more than a week older than the newest file it has seen.
        options["maxFileAge"] = "36500d"
        # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        glob_pattern = f"{escaped_dir}/{{{table.name}.{self.file_format}}}"
        return self.spark.readStream.load(
            glob_pattern, self.file_format, table.ddl, **options
        )


@dataclass(frozen=True)
class CatalogTables:
    """A table source backed by the session's catalogs, such as a Hive metastore or a JDBC catalog.

    `names` maps declared table names to catalog table names. Values are cast to the declared types.
    """

    spark: SparkSession
    names: Mapping[str, str]

    def read(self, table: Table) -> DataFrame:
        return conform_to_schema(
            self.spark.table(self.names.get(table.name, table.name)), table
        )


def export(df: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a new directory, using options that round-trip losslessly through `TableFolder`."""
    df.write.options(**FORMAT_OPTIONS[file_format]).save(path, file_format)


def open_tables(spark: SparkSession, data_dir: str) -> TableSource:
    """Return the latest published snapshot if `data_dir` is a warehouse, otherwise its Parquet tables."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    return snapshot if snapshot.manifest.version else TableFolder(spark, data_dir)
