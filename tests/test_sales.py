"""Tests for the sales reports against manually calculated results for a small dataset."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from loomhouse.sales import queries
from loomhouse.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    EXT_CUSTOMERS,
    EXT_ORDERS,
    FACTS,
    PRODUCT,
)
from tests.rows import craftsman, customer, make_fact, product, make_wide_order
from tests.support import to_multiset, write_tables

OCTOBER_1 = date(2024, 10, 1)
NOVEMBER_1 = date(2024, 11, 1)
NOVEMBER_24 = date(2024, 11, 24)
EXPECTED = {
    queries.craftsman_monthly_report: [
        (1, "2024-10", 15, 2, 2, 2, Decimal("3.5"), 2, 0, "soap"),
        (1, "2024-11", 24, 2, 2, 1, None, 0, 2, "toys"),
        (2, "2024-10", 5, 1, 1, 1, None, 0, 1, "soap"),
    ],
    queries.open_order_backlog: [
        (1, "created", 2, 1, 1, 0, 0, 24, 3, 30),
        (2, "delivery", 1, 0, 0, 1, 0, 5, 5, 61),
    ],
    queries.craftsman_loyal_buyers: [(1, 2, 1, 31, 2), (2, 1, 0, None, 0)],
    queries.platform_revenue_rollup: [
        ("month_type", "2024-10", "soap", 2, 1, 2, 10, 1),
        ("month_type", "2024-10", "toys", 1, 1, 1, 10, 1),
        ("month_type", "2024-11", "toys", 2, 1, 1, 24, 2),
        ("month", "2024-10", None, 3, 2, 2, 20, 2),
        ("month", "2024-11", None, 2, 1, 1, 24, 2),
        ("type", None, "soap", 2, 1, 2, 10, 1),
        ("type", None, "toys", 3, 1, 1, 34, 3),
        ("total", None, None, 5, 2, 2, 44, 4),
    ],
    queries.product_price_history: [
        (1, "good 1", 10, 1, OCTOBER_1, OCTOBER_1, 1, None),
        (2, "good 1", 12, 2, NOVEMBER_1, NOVEMBER_24, 2, 2),
        (3, "good 3", 5, 1, OCTOBER_1, OCTOBER_1, 2, None),
    ],
    queries.acquisition_impact: [
        ("2024-01", True, True, 1, 1, 10, 1),
        ("2024-01", False, True, 2, 1, 25, 3),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    done_fields = {"order_created_date": OCTOBER_1, "order_status": "done"}
    tables = {
        FACTS: [
            make_fact(1, order_completion_date=date(2024, 10, 3), **done_fields),
            make_fact(
                2,
                customer_id=2,
                product_id=3,
                order_completion_date=date(2024, 10, 6),
                **done_fields,
            ),
            make_fact(3, product_id=2, order_created_date=NOVEMBER_1),
            make_fact(4, product_id=2, order_created_date=NOVEMBER_24),
            make_fact(
                5,
                customer_id=2,
                craftsman_id=2,
                product_id=3,
                order_created_date=OCTOBER_1,
                order_status="delivery",
            ),
            make_fact(6, order_created_date=None),
        ],
        PRODUCT.table: [
            product(1),
            product(2, "12", product_name="good 1"),
            product(3, "5", product_type="soap"),
        ],
        CUSTOMER.table: [customer(1), customer(2)],
        CRAFTSMAN.table: [craftsman(1), craftsman(2)],
        EXT_ORDERS: [
            make_wide_order(1),
            make_wide_order(2),
            make_wide_order(3, buyer=9),
            make_wide_order(4, buyer=9) | product(4, "15"),
        ],
        EXT_CUSTOMERS: [customer(1), customer(9)],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, shop, query):
    assert to_multiset(query(spark, shop)) == Counter(EXPECTED[query])
