"""Tests for the quarantine tables that data quality checks write to help fix source data."""

from __future__ import annotations

from loomhouse.quality.extracts import orphan_quarantine_table, quarantine_orphans
from loomhouse.quality.validation import FAILED_ORDERS, validate_orders
from loomhouse.schemas import EXT_CUSTOMERS, EXT_ORDERS, S1_WIDE
from loomhouse.sources.extracts import ACQUIRED_SITE, read_extracts
from loomhouse.sources.tables import TableFolder
from tests.rows import customer, make_wide_order
from tests.support import write_tables


def test_orphans_are_quarantined_per_source_with_all_columns(
    spark, tmp_path, warehouse
):
    orphan_order = make_wide_order(2, buyer=5)
    folder = write_tables(
        tmp_path,
        {EXT_ORDERS: [make_wide_order(1), orphan_order], EXT_CUSTOMERS: [customer(1)]},
    )
    quarantine_orphans(read_extracts(TableFolder(spark, folder)), warehouse)

    (quarantined_row,) = warehouse.read(
        orphan_quarantine_table(ACQUIRED_SITE)
    ).collect()
    assert quarantined_row == (
        *(orphan_order[column] for column in EXT_ORDERS.columns),
        "customer",
        False,
    )


def test_invalid_order_is_stored_once_with_all_failed_rules(spark, tmp_path, warehouse):
    invalid_order = make_wide_order(2, order_status="done", product_price=None)
    folder = write_tables(
        tmp_path, {S1_WIDE: [make_wide_order(1), invalid_order, invalid_order]}
    )
    validate_orders(read_extracts(TableFolder(spark, folder)), warehouse)

    (failed_row,) = warehouse.read(FAILED_ORDERS).collect()
    expected_values = (invalid_order[column] for column in S1_WIDE.columns)
    assert failed_row == ("s1", *expected_values, ["done_without_date", "bad_price"])
