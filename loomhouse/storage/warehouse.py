"""A Parquet warehouse with atomic multi-table commits.

Data folders are immutable. A versioned manifest lists the folders that make up each table, and a run commits
by writing the next manifest. A run that fails before committing leaves only unreferenced folders, so readers
never see partial results and the run can safely be retried.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions.columns import alias_columns
from loomhouse.operators.frames import (
    conform_to_schema,
    fits_broadcast,
    observe_metrics,
    create_small_df,
)
from loomhouse.operators.numbering import with_new_ids
from loomhouse.operators.upsert import exclude_matching_keys
from loomhouse.operators.winners import top_n_per_key
from loomhouse.schemas import Table
from loomhouse.storage.files import HadoopFileSystem
from loomhouse.storage.manifest import Manifest, Segment
from loomhouse.storage.scratch import COMPRESSION, ScratchSpace, get_scratch_root

logger = logging.getLogger(__name__)

# Merge-on-read costs a join, so compact a partition once its change records exceed this fraction of its rows.
MAX_CHANGE_FRACTION = 0.1
MAX_SEGMENTS = 32
_CHANGE_METADATA_COLUMNS = {"_action": "string", "_revision": "int"}
_PARTITION_COLUMN = "part"
_DATA_FOLDER_PATTERN = re.compile(r"/(?P<version>\d+)-[0-9a-f]{32}$")


class ConcurrentRunError(RuntimeError):
    """Raised when a concurrent run committed first. None of this run's writes are visible."""


class Snapshot:
    """A view of the tables at one manifest version, isolated from later commits."""

    def __init__(self, spark: SparkSession, manifest: Manifest) -> None:
        self.spark = spark
        self.manifest = manifest

    @property
    def tables(self) -> list[Table]:
        return list(self.manifest.tables.values())

    def has(self, table: Table) -> bool:
        return table.name in self.manifest.tables

    def has_finished(self, run_name: str, batch_id: int = 0) -> bool:
        return self.manifest.progress.get(run_name, -1) >= batch_id

    def last_id(self, sequence: str) -> int:
        return self.manifest.last_ids.get(sequence, 0)

    def row_count(self, table: Table) -> int:
        """Return the row count recorded in the manifest, without scanning the table."""
        return sum(segment.rows for segment in self._segments(table))

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table (empty if never written), optionally pruning to the partitions present in `near`."""
        return self._read(table, self._segments(table, near))

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for `spark.sql`."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table.name)

    def _segments(self, table: Table, near: DataFrame | None = None) -> list[Segment]:
        segments = self.manifest.segments.get(table.name, [])
        if (
            near is None
            or not table.partition_by
            or not segments
            or not all(s.partition for s in segments)
        ):
            return segments
        partition_values = {
            row[0] for row in near.selectExpr(table.partition_by).distinct().collect()
        }
        return [
            segment for segment in segments if segment.partition in partition_values
        ]

    def _read(self, table: Table, segments: list[Segment]) -> DataFrame:
        rows = self._scan(
            table, [segment for segment in segments if not segment.amendments]
        )
        if delta_segments := [segment for segment in segments if segment.amendments]:
            changes = self._scan(
                table.with_columns(**_CHANGE_METADATA_COLUMNS), delta_segments
            )
            repartitioned = (
                changes.repartition(table.shuffle_by) if table.shuffle_by else changes
            )
            upserts = top_n_per_key(
                repartitioned, table.key, [F.desc("_revision")], 1
            ).where(F.col("_action") != "removed")
            rows = exclude_matching_keys(
                rows, changes, table.key, table.shuffle_by
            ).unionByName(upserts.select(table.columns))
        return rows

    def _scan(self, table: Table, segments: list[Segment]) -> DataFrame:
        if not segments:
            return create_small_df(self.spark, table.ddl, [])
        return self.spark.read.schema(table.ddl).parquet(
            *(segment.path for segment in segments)
        )


class Transaction(Snapshot):
    """A set of writes visible only to this run until committed. `base` is the snapshot it started from.

    Each write stores exactly the table's declared schema. Aggregate metrics passed as keyword arguments may
    reference additional columns and are returned without an extra pass. Different tables may be written from
    different threads. Set `arranged` to skip the shuffle when each task already holds few table partitions.
    """

    def __init__(self, warehouse: Warehouse, scratch: ScratchSpace) -> None:
        self.base = warehouse.snapshot()
        super().__init__(warehouse.spark, deepcopy(self.base.manifest))
        self.manifest.version += 1
        self.scratch = scratch
        self._warehouse = warehouse
        self._last_written: dict[str, list[Segment]] = {}

    def mark_finished(self, run_name: str, batch_id: int = 0) -> None:
        self.manifest.progress[run_name] = batch_id

    def reserve_ids(self, sequence: str, max_id: int) -> None:
        """Advance the sequence if needed so that all future ids are greater than `max_id`."""
        self.manifest.last_ids[sequence] = max(max_id, self.last_id(sequence))

    def with_new_ids(self, rows: DataFrame, id_column: str, sequence: str) -> DataFrame:
        """Materialize `rows`, assigning each a new unique id from the sequence."""
        rows_with_ids, last_id = with_new_ids(
            rows, id_column, self.last_id(sequence), self.scratch
        )
        self.reserve_ids(sequence, last_id)
        return rows_with_ids

    def create(self, table: Table) -> None:
        """Create an empty table, truncating it if it already exists."""
        self._record(table, [], replaced=self._segments(table))

    def link(self, table: Table, path: str, /, **metrics: Column) -> dict[str, Any]:
        """Register existing Parquet data as part of the table. The files are never copied or modified."""
        rows = self.spark.read.schema(table.ddl).parquet(path)
        stats = (
            rows.agg(F.count("*").alias("row_count"), *alias_columns(metrics))
            .first()
            .asDict()
        )
        self._record(
            table,
            [
                Segment(
                    HadoopFileSystem(self.spark, path).absolute(path),
                    stats["row_count"],
                )
            ],
            [],
        )
        return stats

    def replace(
        self, table: Table, rows: DataFrame, /, **metrics: Column
    ) -> dict[str, Any]:
        return self._write(table, rows, self._segments(table), metrics)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        /,
        arranged: bool = False,
        **metrics: Column,
    ) -> dict[str, Any]:
        return self._write(table, rows, [], metrics, arranged=arranged)

    def log(self, table: Table, *entries: Sequence[object]) -> None:
        """Append a few rows, each given as a sequence of column values, in a single file."""
        self.append(table, create_small_df(self.spark, table.ddl, entries).coalesce(1))

    def rewrite(
        self,
        table: Table,
        near: DataFrame,
        change: Callable[[DataFrame], DataFrame],
        arranged: bool = False,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Apply `change` to the table partitions present in `near` and overwrite only those partitions."""
        affected_segments = self._segments(table, near)
        return self._write(
            table,
            change(self._read(table, affected_segments)),
            affected_segments,
            metrics,
            arranged=arranged,
        )

    def amend(
        self, table: Table, changes: DataFrame, /, **metrics: Column
    ) -> dict[str, Any]:
        """Write row-level changes to a keyed table as delta segments.

        Each row's `action` is 'inserted', 'updated' or 'removed'. Changes are merged on read until enough
        accumulate to trigger compaction.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key by which rows could be amended")
        if not self._segments(table):
            return self.append(table, changes, **metrics)
        revision_sequence = f"{table.name} revisions"
        self.reserve_ids(revision_sequence, self.last_id(revision_sequence) + 1)
        change_metadata = {
            "_action": F.col("action"),
            "_revision": F.lit(self.last_id(revision_sequence)),
        }
        stats = self._write(
            table, changes.withColumns(change_metadata), [], metrics, amending=True
        )
        self.compact(table, MAX_SEGMENTS, MAX_CHANGE_FRACTION)
        return stats

    def compact(
        self, table: Table, max_segments: int, max_change_fraction: float = 0
    ) -> None:
        """Rewrite partitions that exceed `max_segments` segments or `max_change_fraction` change records per row.

        A table that is not partitioned as declared, such as one with linked external data, is fully rewritten.
        """
        partitions = defaultdict(list)
        for segment in self._segments(table):
            partitions[segment.partition if table.partition_by else None].append(
                segment
            )

        def needs_compaction(segments: list[Segment]) -> bool:
            return (
                len(segments) > max_segments
                or sum(s.amendments - max_change_fraction * s.rows for s in segments)
                > 0
            )

        needs_partitioning = table.partition_by and None in partitions
        if to_compact := [
            s
            for group in partitions.values()
            if needs_partitioning or needs_compaction(group)
            for s in group
        ]:
            rows = self._read(table, to_compact)
            # Changes too large to broadcast are merged with a shuffle, which already produces well-sized tasks.
            changed_keys = self._scan(
                table, [segment for segment in to_compact if segment.amendments]
            ).select(*table.key)
            if not table.partition_by and fits_broadcast(changed_keys):
                rows = rows.hint("rebalance", *filter(None, [table.shuffle_by]))
            self._write(table, rows, to_compact, {})

    def last_written(self, table: Table) -> DataFrame:
        """Return only the rows from this transaction's latest write to the table."""
        return self._read(table, self._last_written[table.name])

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        replaced: list[Segment],
        metrics: dict[str, Column],
        amending: bool = False,
        arranged: bool = False,
    ) -> dict[str, Any]:
        path = self._warehouse.files.new_folder(
            f"{self._warehouse.root}/{table.name}/{self.manifest.version}-"
        )
        partition_columns = {_PARTITION_COLUMN: "string"} if table.partition_by else {}
        output_table = table.with_columns(
            **(_CHANGE_METADATA_COLUMNS if amending else {}), **partition_columns
        )
        if partition_columns:
            rows = rows.withColumn(_PARTITION_COLUMN, F.expr(table.partition_by))
        if partition_columns and not arranged:
            # Unlike repartition, rebalance splits skewed partitions across tasks.
            rows = rows.hint("rebalance", _PARTITION_COLUMN)
        size_aggs = _size_aggregates(amending)
        rows, observation = observe_metrics(rows, **size_aggs, **metrics)
        rows = conform_to_schema(rows, output_table)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, table.sort_by)
        rows.write.partitionBy(*partition_columns).parquet(
            path, compression=COMPRESSION
        )

        stats = observation.get
        new_segments = [Segment(path, stats["row_count"], None, stats["amendments"])]
        if partition_columns:
            counts = (
                self.spark.read.schema(output_table.ddl)
                .parquet(path)
                .groupBy(_PARTITION_COLUMN)
                .agg(*alias_columns(size_aggs))
            )
            new_segments = [
                Segment(
                    f"{path}/{_PARTITION_COLUMN}={partition}",
                    net_row_count,
                    partition,
                    change_count,
                )
                for partition, net_row_count, change_count in sorted(counts.collect())
            ]
        self._record(
            table,
            [segment for segment in new_segments if segment.rows or segment.amendments],
            replaced,
        )
        return stats

    def _record(
        self, table: Table, new_segments: list[Segment], replaced: list[Segment]
    ) -> None:
        removed = set(replaced)
        self.manifest.segments[table.name] = [
            s for s in self._segments(table) if s not in removed
        ] + new_segments
        self.manifest.tables[table.name] = table
        self._last_written[table.name] = new_segments


def _size_aggregates(amending: bool) -> dict[str, Column]:
    """Return aggregates for a write's net effect on the table's row count and its number of change records."""
    if not amending:
        return {"row_count": F.count("*"), "amendments": F.lit(0)}
    net_row_count = F.count_if(F.col("_action") == "inserted") - F.count_if(
        F.col("_action") == "removed"
    )
    return {"row_count": net_row_count, "amendments": F.count("*")}


class Warehouse:
    """A warehouse stored under `root`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a new folder under the scratch root. It is not deleted automatically."""
        warehouse = cls(
            spark, f"{get_scratch_root(spark)}/warehouse-{uuid.uuid4().hex}"
        )
        logger.info("writing to the new warehouse %s", warehouse.root)
        return warehouse

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, Manifest())
        manifest_json = self.files.read_text(self._manifest_path(version))
        return Snapshot(self.spark, Manifest.from_json(manifest_json, self.root))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def written_folders(self, table_name: str, up_to_version: int) -> list[str]:
        """List a table's data folders through `up_to_version`, including those that were never committed."""
        table_dir = f"{self.root}/{table_name}"
        folders = (
            self.files.folders_in(table_dir) if self.files.exists(table_dir) else []
        )
        matches = {folder: _DATA_FOLDER_PATTERN.search(folder) for folder in folders}
        return [
            folder
            for folder, match in matches.items()
            if match and int(match["version"]) <= up_to_version
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit all writes in the block on success. Nothing is committed if it raises."""
        with ScratchSpace(self.spark) as scratch:
            transaction = Transaction(self, scratch)
            yield transaction
        manifest = transaction.manifest
        try:
            self.files.create_text(
                self._manifest_path(manifest.version), manifest.to_json(self.root)
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"{self.root} already has a version {manifest.version}"
            ) from error

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids listing an ever-growing folder."""
        low, high = 0, 1
        while self.files.exists(self._manifest_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.files.exists(self._manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low
