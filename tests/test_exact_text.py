"""Test that queries comparing strings by digest are unaffected by crafted hash collisions."""

from __future__ import annotations

from datetime import date

import pytest

from loomhouse.quality import queries as quality
from loomhouse.sales.queries import product_price_history
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, FACTS, PRODUCT, S1_WIDE
from loomhouse.sources.tables import TableFolder
from loomhouse.streaming.orders import STREAMED_ORDERS, staging_job
from tests.rows import craftsman, customer, make_wide_order
from tests.support import to_multiset, write_tables

# These two synthetic descriptions have the same xxHash64 under several seeds.
FIRST, SECOND = (
    make_wide_order(
        1, order_created_date=date(2024, 8, 1), product_description=description
    )
    for description in (
        '>"[""7""hand made wooden spoon, """"@"b"carved from an old birch',
        '"U"=J"ZRhand made wooden spoon, """""C"fcarved from an old birch',
    )
)


@pytest.fixture(scope="module")
def both_stored_one_delivered(tmp_path_factory) -> str:
    collision_tables = dict.fromkeys(
        (FACTS, PRODUCT.table), [FIRST, SECOND | {"order_id": 2, "product_id": 2}]
    )
    other_tables = {
        CUSTOMER.table: [customer(1)],
        CRAFTSMAN.table: [craftsman(1)],
        S1_WIDE: [FIRST],
    }
    return write_tables(
        tmp_path_factory.mktemp("colliding"), collision_tables | other_tables
    )


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (product_price_history, ["product_id", "count_order"], [(1, 1), (2, 1)]),
        (quality.vanished_orders, ["order_id", "repriced"], [(2, False)]),
        (quality.order_status_transitions, ["facts"], [(1,)]),
        (
            quality.source_warehouse_reconciliation,
            ["both_orders", "warehouse_only_orders"],
            [(1, 1)],
        ),
    ],
)
def test_colliding_warehouse_products_remain_distinct(
    spark, both_stored_one_delivered, query, columns, expected
):
    assert (
        sorted(query(spark, both_stored_one_delivered).select(columns).collect())
        == expected
    )


def test_colliding_source_rows_remain_distinct_within_and_across_batches(
    spark, tmp_path, warehouse
):
    for order in (FIRST, SECOND):
        data_dir = write_tables(tmp_path / "in", {S1_WIDE: [order]})
        staging_job(TableFolder(spark, data_dir)).catch_up(warehouse)
    assert warehouse.read(STREAMED_ORDERS).count() == 2
    assert ("s1", 2) in to_multiset(
        quality.source_row_accounting(spark, data_dir).select("source", "distinct_rows")
    )
    assert ("s1", 2) in to_multiset(
        quality.source_order_validation(spark, data_dir).select(
            "source", "checked_rows"
        )
    )
