"""Test the audit queries against manually computed results for a small set of orders."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from loomhouse.quality import queries
from loomhouse.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    EXT_CUSTOMERS,
    EXT_ORDERS,
    FACTS,
    ORDER_KEY,
    PRODUCT,
    S1_WIDE,
)
from tests.rows import craftsman, customer, make_fact, product, make_wide_order
from tests.support import to_multiset, write_tables

AUGUST, SEPTEMBER, OCTOBER = (date(2024, month, 1) for month in (8, 9, 10))
# This order has status "delivery" in the warehouse but "created" in two source systems.
SHARED_ORDER = make_wide_order(1, order_created_date=AUGUST)
EXPECTED = {
    queries.source_row_accounting: [
        ("s1", 3, 0, 3, 2, 1),
        ("s2", 0, 0, 0, 0, 0),
        ("s3", 0, 0, 0, 0, 0),
        ("ext", 3, 2, 2, 1, 1),
    ],
    queries.source_orphan_orders: [
        ("ext", 8, AUGUST, "customer", False),
        ("ext", 9, AUGUST, "customer", True),
    ],
    queries.source_lookup_duplicates: [("ext_customers", None, None, 1, 2, 1, 1, 1)],
    queries.fact_key_collisions: [
        (*(SHARED_ORDER[column] for column in ORDER_KEY), 2, 2, 2, 1, "cross_source")
    ],
    queries.vanished_orders: [
        (2, 1, 1, 1, SEPTEMBER, "created", 10, True),
        (3, 1, 1, 1, OCTOBER, "created", 10, False),
    ],
    queries.order_status_transitions: [("delivery", "created", 1, 0, True)],
    queries.source_warehouse_reconciliation: [
        ("2024-08", 1, 0, 0, 10, 0, 0),
        ("2024-09", 0, 1, 1, 0, 12, 10),
        ("2024-10", 0, 0, 1, 0, 0, 10),
    ],
    queries.dimension_change_log: [
        ("customer", 1, "address", "1 Loom Lane", "new home")
    ],
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    repriced_order = make_wide_order(
        2, order_created_date=SEPTEMBER, customer_address="new home"
    ) | product(1, "12")
    tables = {
        S1_WIDE: [SHARED_ORDER, SHARED_ORDER, repriced_order],
        EXT_ORDERS: [
            SHARED_ORDER,
            SHARED_ORDER | {"order_id": 8, "customer_id": 5},
            SHARED_ORDER | {"order_id": 9, "customer_id": None},
        ],
        EXT_CUSTOMERS: [customer(1), customer(1)],
        FACTS: [
            make_fact(1, order_created_date=AUGUST, order_status="delivery"),
            make_fact(2, order_created_date=SEPTEMBER),
            make_fact(3, order_created_date=OCTOBER),
        ],
        CUSTOMER.table: [customer(1)],
        CRAFTSMAN.table: [craftsman(1)],
        PRODUCT.table: [product(1)],
    }
    return write_tables(tmp_path_factory.mktemp("delivery"), tables)


@pytest.mark.parametrize("query", EXPECTED)
def test_audit_query_returns_expected_rows(spark, delivery, query):
    assert to_multiset(query(spark, delivery)) == Counter(EXPECTED[query])
