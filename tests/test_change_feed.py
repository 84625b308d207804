"""Test the nightly change feed consumed by the loyalty programme."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from loomhouse.load.adoption import adopt_star
from loomhouse.load.merge import MergePolicy
from loomhouse.plans.nightly import load_and_refresh
from loomhouse.plans.refresh import REFRESH_LOG, RefreshPolicy, refresh_report
from loomhouse.plans.steps import Step, log_step
from loomhouse.report.feed import CHANGE_FEED, read_changes_after
from loomhouse.report.tables import WATERMARK_LOG, QUARANTINE, REPORT
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, FACTS, PRODUCT, S1_WIDE
from loomhouse.sources.extracts import read_extracts
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import TableFolder
from tests.rows import (
    LOAD_TIME,
    craftsman,
    customer,
    make_fact,
    product,
    make_wide_order,
)
from tests.support import to_multiset, write_tables

TABLES = {
    CRAFTSMAN.table: [craftsman(1)],
    PRODUCT.table: [product(1)],
    CUSTOMER.table: [
        customer(1),
        customer(2),
        customer(3, customer_birthday=None),
        customer(4),
    ],
    FACTS: [
        *(make_fact(i, customer_id=i) for i in (1, 2, 3)),
        # Loaded after 00:00 on the watermark date, so the next refresh reprocesses it.
        make_fact(4, customer_id=4, load_dttm=LOAD_TIME.replace(hour=12)),
    ],
    S1_WIDE: [
        make_wide_order(1, order_status="done"),
        make_wide_order(2, order_created_date=None),
        make_wide_order(3, buyer=2, customer_address=None),
        make_wide_order(
            4, buyer=3, customer_birthday=None, order_created_date=date(2024, 1, 20)
        ),
        make_wide_order(5, buyer=4),
        make_wide_order(6, buyer=5),
    ],
}
EXPECTED_FIRST_RUN_CHANGES = {
    ("customer 1", "before", "1 Loom Lane", 10, 1, 0): 1,
    ("customer 1", "after", "1 Loom Lane", 10, 1, 1): 1,
    ("customer 2", "before", "2 Loom Lane", 10, 1, 0): 1,
    ("customer 2", "after", None, 10, 1, 0): 1,
    ("customer 3", "before", "3 Loom Lane", 10, 1, 0): 1,
    ("customer 3", "after", "3 Loom Lane", 20, 2, 0): 1,
    ("customer 5", "inserted", "5 Loom Lane", 10, 1, 0): 1,
}


@pytest.fixture
def folder(spark, tmp_path, warehouse) -> TableFolder:
    tables = TableFolder(spark, write_tables(tmp_path / "in", TABLES))
    adopt_star(warehouse, tables)
    refresh_report(
        StarSchema.read(warehouse.snapshot()),
        warehouse,
        LOAD_TIME.date(),
        RefreshPolicy(start_feed=True),
    )
    return tables


def run_nightly_load(folder, warehouse, day: int, on_step=log_step) -> dict:
    """Run the nightly load for the given day of January 2025 and return the new change feed rows."""
    previous_version = warehouse.snapshot().manifest.version
    policy = MergePolicy(changed_only=True)
    load_and_refresh(
        read_extracts(folder),
        warehouse,
        datetime(2025, 1, day, 2),
        policy,
        on_step=on_step,
    )
    value_cols = [
        "customer_address",
        "customer_money",
        "count_order",
        "count_order_done",
    ]
    return to_multiset(
        read_changes_after(warehouse.snapshot(), previous_version).select(
            "customer_name", "change", *value_cols
        )
    )


def test_only_changed_rows_are_emitted_and_written(folder, warehouse, tmp_path):
    assert run_nightly_load(folder, warehouse, 1) == EXPECTED_FIRST_RUN_CHANGES
    status = warehouse.read(REFRESH_LOG).where("run_date = '2025-01-01'").first()
    assert (status.delta_customers, status.inserted_rows, status.updated_rows) == (
        5,
        1,
        1,
    )

    assert run_nightly_load(folder, warehouse, 2) == {}

    # The report still has this customer's original address; the last emitted row is in the quarantine table.
    write_tables(
        tmp_path / "in",
        {S1_WIDE: [make_wide_order(7, buyer=2, customer_address="9 Mill Road")]},
    )
    assert run_nightly_load(folder, warehouse, 3) == {
        ("customer 2", "before", None, 10, 1, 0): 1,
        ("customer 2", "after", "9 Mill Road", 10, 1, 0): 1,
    }


def test_interrupted_refresh_emits_nothing_and_retry_emits_all_changes(
    folder, warehouse
):
    def interrupt(step, _):
        if step is Step.REPORT_WRITTEN:
            raise InterruptedError

    def read_published_tables() -> list:
        return [
            to_multiset(warehouse.read(table), ["violations"])
            for table in (REPORT, QUARANTINE, WATERMARK_LOG, CHANGE_FEED)
        ]

    before = read_published_tables()
    with pytest.raises(InterruptedError):
        run_nightly_load(folder, warehouse, 1, interrupt)
    assert read_published_tables() == before
    assert run_nightly_load(folder, warehouse, 1) == EXPECTED_FIRST_RUN_CHANGES
