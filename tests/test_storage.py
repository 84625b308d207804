from __future__ import annotations

import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loomhouse.operators.frames import create_small_df
from loomhouse.plans.maintenance import compact_tables, find_unreferenced_folders
from loomhouse.schemas import Table
from loomhouse.session import run_concurrently
from loomhouse.storage.files import HadoopFileSystem
from loomhouse.storage.scratch import (
    ScratchSpace,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from loomhouse.storage.warehouse import ConcurrentRunError, Warehouse
from tests.support import to_multiset, get_final_plan

SALES = Table("sales", {"month": "string", "amount": "int"}, partition_by="month")
RETURNS = Table("returns", SALES.types)


def append(warehouse: Warehouse, *rows: tuple[str, int]) -> None:
    with warehouse.transaction() as transaction:
        transaction.log(SALES, *rows)


def test_transaction_commits_writes_atomically_on_exit(warehouse):
    with warehouse.transaction() as transaction:
        transaction.log(SALES, ("01", 1))
        transaction.log(RETURNS, ("01", 2))
        assert transaction.read(SALES).count() == 1
        assert warehouse.snapshot().tables == transaction.base.tables == []
    assert warehouse.snapshot().tables == [SALES, RETURNS]


def test_unwritten_table_is_empty_and_join_is_eliminated(spark, warehouse):
    empty_df = warehouse.read(SALES)
    assert dict(empty_df.dtypes) == SALES.types
    assert "Join" not in get_final_plan(
        spark.range(3).toDF("amount").join(empty_df, "amount", "left")
    )


def test_failed_transaction_commits_nothing(warehouse):
    append(warehouse, ("01", 1))
    manifest_before = warehouse.snapshot().manifest
    with pytest.raises(OSError, match="lost"), warehouse.transaction() as transaction:
        transaction.create(SALES)
        transaction.log(RETURNS, ("01", 2))
        transaction.reserve_ids("sale_id", 9)
        raise OSError("the cluster was lost")
    assert warehouse.snapshot().manifest == manifest_before
    assert to_multiset(warehouse.read(SALES)) == {("01", 1): 1}


def test_stale_transaction_is_rejected_after_concurrent_commit(warehouse):
    with pytest.raises(
        ConcurrentRunError
    ), warehouse.transaction() as stale_transaction:
        stale_transaction.log(SALES, ("01", 1))
        append(warehouse, ("02", 2))
    assert to_multiset(warehouse.read(SALES)) == {("02", 2): 1}


def test_overwriting_table_from_itself_keeps_old_versions_readable(warehouse):
    append(warehouse, ("01", 1))
    with warehouse.transaction() as transaction:
        doubled_df = transaction.read(SALES).withColumn("amount", F.col("amount") * 2)
        assert (
            transaction.replace(SALES, doubled_df, total=F.sum("amount"))["total"] == 2
        )
    assert to_multiset(warehouse.read(SALES)) == {("01", 2): 1}
    assert to_multiset(warehouse.snapshot(version=1).read(SALES)) == {("01", 1): 1}


def test_snapshot_defaults_to_latest_version(warehouse):
    for version in range(1, 12):
        with warehouse.transaction():
            pass
        assert warehouse.snapshot().manifest.version == version


def test_rewrite_replaces_only_affected_partitions(spark, warehouse):
    append(warehouse, ("01", 1), ("02", 2), ("02", 3))
    files_before = set(warehouse.read(SALES).inputFiles())
    incoming_df = create_small_df(spark, SALES.ddl, [("02", 4), ("03", 5)])
    with warehouse.transaction() as transaction:
        write_metrics = transaction.rewrite(
            SALES, near=incoming_df, change=incoming_df.unionByName
        )

    snapshot = warehouse.snapshot()
    unchanged_files = files_before & set(snapshot.read(SALES).inputFiles())
    assert {Path(path).parent.name for path in unchanged_files} == {"part=01"}
    assert (write_metrics["row_count"], snapshot.row_count(SALES)) == (4, 5)
    assert sorted(snapshot.read(SALES).collect()) == [
        ("01", 1),
        ("02", 2),
        ("02", 3),
        ("02", 4),
        ("03", 5),
    ]


def test_compaction_merges_fragmented_partitions_and_preserves_rows(warehouse):
    for row in [("01", 1), ("01", 2), ("01", 2), ("02", 3), ("02", 4)]:
        append(warehouse, row)
    rows_before = to_multiset(warehouse.read(SALES))
    compact_tables(warehouse, max_segments=2)
    segments = warehouse.snapshot().manifest.segments[SALES.name]
    assert sorted(segment.partition for segment in segments) == ["01", "02", "02"]
    assert to_multiset(warehouse.read(SALES)) == rows_before


def test_lists_only_folders_unreferenced_by_retained_versions(spark, warehouse):
    incoming_df = create_small_df(spark, SALES.ddl, [("02", 3)])
    append(warehouse, ("01", 1), ("02", 2))
    with pytest.raises(
        OSError, match="lost"
    ), warehouse.transaction() as failed_transaction:
        failed_transaction.append(SALES, incoming_df)
        raise OSError("the cluster was lost")
    with warehouse.transaction() as transaction:
        transaction.rewrite(SALES, near=incoming_df, change=incoming_df.unionByName)

    replaced_path = transaction.base.manifest.segments[SALES.name][-1].path
    orphaned_path = failed_transaction.manifest.segments[SALES.name][
        -1
    ].path.removesuffix("/part=02")
    with warehouse.transaction() as active_transaction:
        active_transaction.append(SALES, incoming_df)
        assert list(find_unreferenced_folders(warehouse, keep_versions=2)) == [
            orphaned_path
        ]
        assert list(find_unreferenced_folders(warehouse, keep_versions=1)) == [
            replaced_path,
            orphaned_path,
        ]


@pytest.mark.parametrize("reach", [os.symlink, shutil.copytree], ids=["link", "copy"])
def test_relocated_warehouse_reads_own_files_and_has_no_unreferenced_folders(
    spark, tmp_path, reach
):
    append(Warehouse(spark, str(tmp_path / "first")), ("01", 1), ("02", 2))
    reach(tmp_path / "first", tmp_path / "second")
    relocated_warehouse = Warehouse(spark, str(tmp_path / "second"))
    assert to_multiset(relocated_warehouse.read(SALES)) == {("01", 1): 1, ("02", 2): 1}
    assert all(
        "/second/" in path for path in relocated_warehouse.read(SALES).inputFiles()
    )
    assert list(find_unreferenced_folders(relocated_warehouse, keep_versions=1)) == []


@pytest.mark.parametrize("partition_by", [None, "concat('p', id % 2)"])
def test_amendments_are_merged_on_read_until_compacted(spark, warehouse, partition_by):
    stock = Table("stock", {"id": "int", "amount": "int"}, partition_by, key=("id",))
    expected = {}

    def amend_and_verify(*changes: tuple[int, int, str]) -> int:
        with warehouse.transaction() as transaction:
            transaction.amend(
                stock, create_small_df(spark, f"{stock.ddl}, action string", changes)
            )
        expected.update(
            {
                row_id: None if action == "removed" else amount
                for row_id, amount, action in changes
            }
        )
        expected_rows = {row: 1 for row in expected.items() if row[1] is not None}
        assert (to_multiset(warehouse.read(stock)), transaction.row_count(stock)) == (
            expected_rows,
            len(expected_rows),
        )
        return sum(
            segment.amendments for segment in transaction.manifest.segments[stock.name]
        )

    assert amend_and_verify(*((row_id, 0, "inserted") for row_id in range(100))) == 0
    assert (
        amend_and_verify((1, 5, "updated"), (2, 0, "removed"), (200, 7, "inserted"))
        == 3
    )
    assert (
        amend_and_verify((1, 6, "updated"), (2, 8, "inserted"), (200, 0, "removed"))
        == 6
    )
    assert amend_and_verify(*((row_id, 9, "updated") for row_id in range(10, 30))) == 0


def test_scratch_scope_cleans_up_own_tables_across_threads(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert run_concurrently(spark, lambda: materialize(spark.range(3)).count()) == [
            3
        ]
    assert (set(checkpoint_dir.iterdir()), unscoped_df.count()) == (paths_before, 2)


def test_scratch_space_uses_checkpoint_dir_and_removes_only_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        assert all(
            str(checkpoint_dir) in path
            for path in scratch.table(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before


class UnconfiguredContextStub:
    """SparkContext stub with no checkpoint directory configured."""

    def __init__(self, master: str) -> None:
        self.master, self.folder = master, None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, folder: str) -> None:
        self.folder = folder


def make_unconfigured_session(spark, master: str) -> SimpleNamespace:
    context = UnconfiguredContextStub(master)
    return SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_local_session_without_checkpoint_dir_creates_scratch_root(spark):
    session = make_unconfigured_session(spark, "local[2]")
    scratch_root = get_scratch_root(session)
    assert HadoopFileSystem(spark, scratch_root).exists(scratch_root)
    assert get_scratch_root(session) == scratch_root


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.example.test:7077"])
def test_cluster_session_without_checkpoint_dir_raises(spark, master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_unconfigured_session(spark, master))
