from __future__ import annotations

import json
from datetime import date

import pytest

from loomhouse.cli import main
from loomhouse.report.tables import REPORT
from loomhouse.schemas import EXT_CUSTOMERS, EXT_ORDERS, FACTS, S1_WIDE, STAR_TABLES
from loomhouse.sources.tables import TableFolder
from loomhouse.streaming.facts import HOURLY_LOADS
from tests.rows import customer, make_fact, make_wide_order
from tests.support import to_multiset, write_tables


def run(command: str, *extra_args: str) -> None:
    main([*command.split(), *extra_args])


def test_end_to_end_from_extracts_to_exported_report(
    spark, tmp_path, warehouse, capsys
):
    ext_order = make_wide_order(2, buyer=2, order_created_date=date(2023, 5, 1))
    tables = {
        S1_WIDE: [make_wide_order(1)],
        EXT_ORDERS: [ext_order],
        EXT_CUSTOMERS: [customer(2)],
    }
    sources_arg = f"--sources {write_tables(tmp_path / 'in', tables)}"
    warehouse_arg = f"--warehouse {warehouse.root}"

    run(
        f"nightly {warehouse_arg} {sources_arg} --system s1 --run-time 2025-01-01T00:00"
    )
    assert warehouse.read(REPORT).count() == 1

    run(
        f"backfill {warehouse_arg} {sources_arg} --system ext --run-time 2025-01-02T00:00 --changed-only"
    )
    run(f"refresh {warehouse_arg} --mark-follows-facts")
    status = json.loads(capsys.readouterr().out)
    assert (status["mark_logged"], status["inserted_rows"], status["updated_rows"]) == (
        "2025-01-02",
        1,
        0,
    )

    run(f"compact {warehouse_arg} --max-segments 1")
    run(f"unused {warehouse_arg} --keep-versions 1")
    assert f"{warehouse.root}/load_log/" in capsys.readouterr().out
    run(
        f"sql {warehouse_arg} --output {tmp_path}/out --format json",
        "SELECT report_period FROM customer_report",
    )
    assert set(to_multiset(spark.read.json(f"{tmp_path}/out"))) == {
        ("2023-05",),
        ("2024-01",),
    }

    run(
        f"query open_order_backlog --data {warehouse.root} --set as_of=2023-05-04 --output {tmp_path}/open"
    )
    assert spark.read.parquet(f"{tmp_path}/open").first().oldest_days == 3


def test_reads_and_writes_catalog_tables(spark, tmp_path, warehouse, capsys):
    data_dir = write_tables(
        tmp_path / "in", {S1_WIDE: [make_wide_order(1)], FACTS: [make_fact(7)]}
    )
    for table in (S1_WIDE, *STAR_TABLES):
        TableFolder(spark, data_dir).read(table).createOrReplaceTempView(
            f"old_{table.name}"
        )
    table_args = " ".join(
        f"--table {table.name}=old_{table.name}" for table in (S1_WIDE, *STAR_TABLES)
    )
    warehouse_arg = f"--warehouse {warehouse.root}"

    run(f"adopt {warehouse_arg} {table_args}")
    run(f"load {warehouse_arg} {table_args} --system s1")
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["rows_after"] == 2
    run(f"repair {warehouse_arg}")
    run(
        f"sql {warehouse_arg} --output-table first_order",
        "SELECT min(order_id) AS id FROM f_order",
    )
    assert spark.table("first_order").first().id == 7


def test_stream_processes_files_in_micro_batches(tmp_path, warehouse):
    for order_id in (1, 2):
        data_dir = write_tables(tmp_path / "in", {FACTS: [make_fact(order_id)]})
    run(
        f"stream load_monitor --warehouse {warehouse.root} --sources {data_dir} --files-per-batch 1"
    )
    assert warehouse.snapshot().manifest.version == 2
    assert warehouse.read(HOURLY_LOADS).first().facts == 2


def test_invalid_usage_exits_with_helpful_message(warehouse, empty_dir):
    with pytest.raises(SystemExit, match="nothing has been published"):
        run(f"refresh --warehouse {warehouse.root}")
    with pytest.raises(SystemExit, match="no option day; it takes: as_of"):
        run(f"query open_order_backlog --data {empty_dir} --set day=2024-01-01")
