"""Test stored report updates keyed on customer only, using hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from loomhouse.report.by_customer import SPEND_REPORT, update_stored_spend
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, FACTS, PRODUCT
from loomhouse.sources.star import StarSchema
from tests.rows import LOAD_TIME, craftsman, customer, make_fact, product
from tests.support import write_tables

LATER_LOAD_TIME = datetime(2024, 4, 1)


def test_updates_rows_only_for_customers_with_single_month(spark, tmp_path, warehouse):
    orders = [
        *[(1, 1, LOAD_TIME), (1, 1, LATER_LOAD_TIME)],
        *[(2, 1, LOAD_TIME), (2, 2, LOAD_TIME), (2, 2, LATER_LOAD_TIME)],
        *[(3, 1, LOAD_TIME), (3, 2, LATER_LOAD_TIME), (3, 3, LATER_LOAD_TIME)],
        *[(4, 1, LOAD_TIME), (4, 1, LOAD_TIME)],
        (5, 1, LATER_LOAD_TIME),
    ]
    tables = {
        FACTS: [
            make_fact(
                order_id,
                customer_id=customer_id,
                order_created_date=date(2024, month, 5),
                load_dttm=load_time,
            )
            for order_id, (customer_id, month, load_time) in enumerate(orders)
        ],
        CUSTOMER.table: list(map(customer, range(1, 6))),
        CRAFTSMAN.table: [craftsman(1)],
        PRODUCT.table: [product(1, "10")],
    }
    existing_keys = [
        (1, "2024-01"),
        (2, "2024-01"),
        (2, "2024-02"),
        (3, "2024-01"),
        (4, "2024-01"),
    ]
    with warehouse.transaction() as transaction:
        transaction.log(
            SPEND_REPORT, *((*key, Decimal("10.00"), 1) for key in existing_keys)
        )

    result_df = update_stored_spend(
        StarSchema.open(spark, write_tables(tmp_path / "star", tables)),
        warehouse,
        LOAD_TIME.date(),
    )
    expected = [
        (1, "2024-01", 20, 2, "updated", 0),
        (2, "2024-01", 10, 1, "refused", 0),
        (2, "2024-02", 10, 1, "refused", 0),
        (3, "2024-01", 10, 1, "refused", 2),
        (4, "2024-01", 10, 1, "kept", 0),
    ]
    assert sorted(result_df.collect()) == expected
    assert sorted(warehouse.read(SPEND_REPORT).collect()) == [
        row[:4] for row in expected
    ]
