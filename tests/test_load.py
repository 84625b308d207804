"""Tests for load guarantees: merge policies, surrogate keys, log and quarantine tables, and recovery."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date, datetime

import pytest

from loomhouse.load.adoption import adopt_star
from loomhouse.load.merge import MergePolicy, OnDuplicate
from loomhouse.load.repair import SURVIVING_IDS, deduplicate_dimensions
from loomhouse.load.staging import NULL_KEY_QUARANTINE, STAGING, stage_valid_rows
from loomhouse.operators.constraints import DuplicateKeyError
from loomhouse.plans.drills import SimulatedFailure, stop_after
from loomhouse.plans.load import LOAD_LOG, backfill, load_warehouse
from loomhouse.plans.nightly import load_and_refresh
from loomhouse.plans.steps import Step
from loomhouse.quality.integrity import check_star_integrity
from loomhouse.report.tables import WATERMARK_LOG, REPORT, log_watermark
from loomhouse.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    EXT_CUSTOMERS,
    EXT_ORDERS,
    FACTS,
    PRODUCT,
    S1_WIDE,
    STAR_TABLES,
)
from loomhouse.sources.extracts import ACQUIRED_SITE, ORDER_SYSTEMS, read_extracts
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import TableFolder
from loomhouse.statements import statement
from tests.rows import (
    LOAD_TIME,
    craftsman,
    customer,
    make_fact,
    product,
    make_wide_order,
)
from tests.support import assert_matches_sql, to_multiset, write_tables

RUN_TIME = datetime(2025, 1, 1, 2)
STORED_TABLES = {
    CRAFTSMAN.table: [craftsman(1)],
    CUSTOMER.table: [customer(1)],
    PRODUCT.table: [product(1)],
    FACTS: [make_fact(1)],
}


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a factory that builds the first order system's extract from wide order rows."""

    def make_extracts(*orders: dict):
        folder = write_tables(tmp_path_factory.mktemp("delivery"), {S1_WIDE: orders})
        return read_extracts(TableFolder(spark, folder), ORDER_SYSTEMS[:1])

    return make_extracts


@pytest.fixture
def stocked(spark, tmp_path, warehouse):
    adopt_star(
        warehouse, TableFolder(spark, write_tables(tmp_path / "star", STORED_TABLES))
    )
    return warehouse


def test_load_keeps_latest_version_and_logs_conflicts_and_dropped_rows(
    stocked, deliver
):
    extracts = deliver(
        make_wide_order(1),
        make_wide_order(
            1, order_status="done", order_completion_date=date(2024, 1, 12)
        ),
        make_wide_order(
            2, customer_address="new home", order_created_date=date(2024, 2, 1)
        ),
        make_wide_order(3, customer_email=None),
    )
    load_warehouse(extracts, stocked, RUN_TIME)

    assert (
        stocked.read(CUSTOMER.table).where("customer_id = 1").first().customer_address
        == "new home"
    )
    assert stocked.read(FACTS).where("order_id = 1").first().order_status == "done"
    assert set(to_multiset(stocked.read(LOAD_LOG).drop("run_name", "batch"))) == {
        (RUN_TIME, "d_craftsman", 1, 0, 1, 0, 0),
        (RUN_TIME, "d_customer", 1, 1, 2, 1, 0),
        (RUN_TIME, "d_product", 1, 0, 1, 0, 0),
        (RUN_TIME, "f_order", 1, 1, 2, 1, 1),
    }


@pytest.mark.parametrize(
    ("on_duplicate", "buyer"), [(OnDuplicate.ERROR, 2), (OnDuplicate.INSERT_ALL, 1)]
)
def test_strict_policies_reject_conflicting_addresses_without_committing(
    stocked, deliver, on_duplicate, buyer
):
    extracts = deliver(
        make_wide_order(1, buyer),
        make_wide_order(2, buyer, customer_address="elsewhere"),
    )
    manifest_before = stocked.snapshot().manifest
    with pytest.raises(DuplicateKeyError, match=f"customer{buyer}@example.test"):
        load_warehouse(extracts, stocked, RUN_TIME, MergePolicy(on_duplicate))
    assert stocked.snapshot().manifest == manifest_before


def test_changed_only_preserves_load_time_of_unchanged_rows(stocked, deliver):
    extracts = deliver(make_wide_order(1, order_status="delivery"))
    merge_counts = load_warehouse(
        extracts, stocked, RUN_TIME, MergePolicy(changed_only=True)
    )
    assert [counts.updated_rows for counts in merge_counts] == [0, 0, 0, 1]
    assert stocked.read(CUSTOMER.table).first().load_dttm == LOAD_TIME
    assert stocked.read(FACTS).first().load_dttm == RUN_TIME


def test_reload_adds_no_rows_when_null_keys_are_quarantined(stocked, deliver):
    orders = [
        make_wide_order(1),
        make_wide_order(2, order_created_date=None),
        make_wide_order(3, customer_email=None),
    ]
    extracts = deliver(*orders)
    policy = MergePolicy(quarantine_null_keys=True)
    for day in (1, 2):
        merge_counts = load_warehouse(extracts, stocked, datetime(2025, 1, day), policy)
        assert [counts.rows_after for counts in merge_counts] == [1, 1, 1, 1]
    quarantined_df = stocked.read(NULL_KEY_QUARANTINE).select("order_id", "effect")
    assert to_multiset(quarantined_df) == {(2, "reinserted"): 1, (3, "lost"): 1}


def test_rejects_load_older_than_report_watermark(stocked, deliver):
    with stocked.transaction() as transaction:
        log_watermark(transaction, date(2025, 1, 2))
    with pytest.raises(ValueError, match="no refresh would see"):
        load_warehouse(deliver(make_wide_order(1)), stocked, RUN_TIME)


def test_id_referenced_only_by_orphaned_facts_is_not_reused(
    spark, tmp_path, warehouse, deliver
):
    stored_tables = STORED_TABLES | {FACTS: [make_fact(1), make_fact(2, customer_id=2)]}
    adopt_star(
        warehouse, TableFolder(spark, write_tables(tmp_path / "star", stored_tables))
    )
    load_warehouse(deliver(make_wide_order(1, buyer=9)), warehouse, RUN_TIME)
    assert (
        warehouse.read(CUSTOMER.table)
        .where("customer_name = 'customer 9'")
        .first()
        .customer_id
        > 2
    )


def test_adopt_star_refuses_to_overwrite_existing_tables(spark, stocked, empty_dir):
    with pytest.raises(ValueError, match="already holds"):
        adopt_star(stocked, TableFolder(spark, empty_dir))


def test_load_preserves_ids_and_unaffected_partitions(warehouse, deliver):
    february_order = make_wide_order(2, order_created_date=date(2024, 2, 1))
    undated_order = make_wide_order(3, order_created_date=None)
    load_warehouse(
        deliver(make_wide_order(1), february_order, undated_order), warehouse, RUN_TIME
    )
    before_df = warehouse.read(FACTS)

    next_extracts = deliver(february_order | {"order_status": "done"}, undated_order)
    merge_counts = load_warehouse(next_extracts, warehouse, datetime(2025, 1, 2))
    after_df = warehouse.read(FACTS)
    assert astuple(merge_counts[-1]) == ("f_order", 1, 1, 4, 0)
    assert all(
        "2024-02" in path
        for path in set(before_df.inputFiles()) - set(after_df.inputFiles())
    )
    key_columns = ["order_id", "customer_id", "order_created_date"]
    assert to_multiset(before_df.select(key_columns)) < to_multiset(
        after_df.select(key_columns)
    )
    assert len(to_multiset(after_df.select("order_id"))) == 4


def test_changed_only_load_writes_only_changed_partitions(warehouse, deliver):
    def load_and_get_new_files(day: int, *orders: dict) -> set[str]:
        files_before = {
            path for table in STAR_TABLES for path in warehouse.read(table).inputFiles()
        }
        load_warehouse(
            deliver(*orders),
            warehouse,
            datetime(2025, 1, day),
            MergePolicy(changed_only=True),
        )
        return {
            path for table in STAR_TABLES for path in warehouse.read(table).inputFiles()
        } - files_before

    january_order, *other_orders = (
        make_wide_order(month, order_created_date=date(2024, month, 1))
        for month in (1, 2, 3)
    )
    assert len(load_and_get_new_files(1, january_order, *other_orders)) == 6
    assert load_and_get_new_files(2, january_order, *other_orders) == set()
    (path,) = load_and_get_new_files(
        3, january_order | {"order_status": "done"}, *other_orders
    )
    assert "/f_order/" in path and "2024-01" in path
    assert to_multiset(warehouse.read(FACTS).select("order_status")) == {
        ("done",): 1,
        ("created",): 2,
    }


def test_interrupted_backfill_resumes_from_first_uncommitted_year(
    spark, tmp_path, warehouse
):
    order_dates = [None, date(2023, 12, 31), date(2024, 1, 1)]
    orders = [
        make_wide_order(order_id, order_created_date=day)
        for order_id, day in enumerate(order_dates)
    ]
    folder = write_tables(
        tmp_path / "site", {EXT_ORDERS: orders, EXT_CUSTOMERS: [customer(1)]}
    )
    (extract,) = read_extracts(TableFolder(spark, folder), [ACQUIRED_SITE])

    def fail_in_second_batch(step: Step, result: object) -> None:
        if step is Step.FACTS_MERGED and result.rows_after == 2:
            raise SimulatedFailure(step, result)

    with pytest.raises(SimulatedFailure):
        backfill(extract, warehouse, RUN_TIME, on_step=fail_in_second_batch)
    assert to_multiset(warehouse.read(FACTS).select("order_created_date")) == {
        (None,): 1
    }

    backfill(extract, warehouse, datetime(2025, 1, 2))
    assert to_multiset(warehouse.read(FACTS).select("order_created_date")) == {
        (day,): 1 for day in order_dates
    }
    assert to_multiset(warehouse.read(LOAD_LOG).select("batch")) == {
        (0,): 4,
        (2023,): 4,
        (2024,): 4,
    }


def test_resumed_nightly_run_skips_committed_stages(warehouse, deliver):
    extracts = deliver(make_wide_order(1), make_wide_order(2, order_created_date=None))
    with pytest.raises(SimulatedFailure):
        load_and_refresh(
            extracts, warehouse, RUN_TIME, on_step=stop_after(Step.REPORT_WRITTEN)
        )
    assert [
        warehouse.read(table).count() for table in (FACTS, REPORT, WATERMARK_LOG)
    ] == [2, 0, 0]

    for _ in range(2):
        load_and_refresh(extracts, warehouse, RUN_TIME)
        assert [
            warehouse.read(table).count() for table in (FACTS, REPORT, WATERMARK_LOG)
        ] == [2, 1, 1]


def test_staging_and_quarantine_together_contain_all_consolidated_rows(
    spark, awkward_dir, warehouse
):
    with warehouse.transaction() as transaction:
        stage_valid_rows(transaction, read_extracts(TableFolder(spark, awkward_dir)))
    combined_df = warehouse.read(STAGING).unionByName(
        warehouse.read(NULL_KEY_QUARANTINE).select(STAGING.columns)
    )
    assert_matches_sql(combined_df, awkward_dir, statement("consolidate_sources"))


def test_dimension_deduplication_makes_keys_unique_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    def count_integrity_failures() -> dict[tuple[str, str], int]:
        checks = check_star_integrity(StarSchema.read(warehouse.snapshot())).collect()
        return {(row.table_name, row.check_name): row.failed_rows for row in checks}

    adopt_star(warehouse, TableFolder(spark, awkward_dir))
    failures_before = count_integrity_failures()
    assert deduplicate_dimensions(warehouse).where("repointed").count() > 0
    failures_after = count_integrity_failures()
    assert FACTS in warehouse.snapshot().tables

    duplicate_key_checks = [
        (dimension.table.name, "repeated_key")
        for dimension in (CRAFTSMAN, CUSTOMER, PRODUCT)
    ]
    assert [failures_after[check] for check in duplicate_key_checks] == [0, 0, 0]
    assert all(
        failures_after[check] == count
        for check, count in failures_before.items()
        if check[1].startswith("missing")
    )
    assert deduplicate_dimensions(warehouse).where("repointed").count() == 0
    assert warehouse.read(SURVIVING_IDS).count() == sum(
        failures_before[check] for check in duplicate_key_checks
    )
