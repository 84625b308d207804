"""Generate a small marketplace dataset with a high density of edge cases.

Values are sampled from short lists to produce duplicate keys and tied counts. The lists include nulls, empty and
near-identical strings, extreme prices, and dates and timestamps on both sides of every query boundary. The data is
skewed: one customer places a third of the orders. All people and addresses are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from loomhouse.functions.orders import STATUSES
from loomhouse.schemas import DIMENSIONS, FACTS, S1_WIDE, Table
from loomhouse.sources.extracts import ORDER_SYSTEMS

NAMES = [
    "Ann Lee",
    "ann lee",
    " Ann Lee ",
    "Anne Lea",
    "Renée",
    "Renée",
    "Борис",
    "БОРЯ",
    "",
    None,
]
ADDRESSES = [
    '1 "Loom", Lane',
    "2 Kiln\nRow",
    "￮ Yard",
    "\U0001f3e0 Yard",
    " ",
    "",
    None,
]
BIRTHDAYS = [
    "1900-01-01",
    "1980-12-14",
    "1980-12-15",
    "1990-01-13",
    "1990-01-14",
    "1996-02-29",
    None,
]
TYPES = ["toys", "toys", "Toys", "toys ", "soap", "rugs", "ÉMAIL", "émail", "", None]
PRICES = [
    "0",
    "-5",
    "0.01",
    "4.95",
    "5",
    "15",
    "25",
    "250",
    "250",
    "499.99",
    "1999.99",
    None,
]
HUGE_PRICES = ["999999999.99", "9999999999999.99"]
NONSTANDARD_STATUSES = ["cancelled", "Done", "done ", "in_progress", "", None]
BOUNDARY_DAYS = [
    *(
        "2023-11-30",
        "2023-12-01",
        "2024-06-03",
        "2024-06-04",
        "2024-06-30",
        "2024-07-01",
        "2024-09-01",
    ),
    *(
        "2024-09-02",
        "2024-10-31",
        "2024-11-01",
        "2024-11-23",
        "2024-11-24",
        "2024-11-30",
        "2024-12-01",
    ),
    *("2024-12-02", None),
]
LOAD_TIMES = [
    *["2024-03-10 02:30:00"] * 6,
    *(
        "2024-10-31 23:59:59.999999",
        "2024-11-01 00:00:00",
        "2024-11-01 00:00:00.000001",
    ),
    *("2024-11-30 00:00:00", "2024-11-30 14:00:00"),
]
_ENTITY_COUNTS = {"craftsman": 14, "customer": 60, "product": 40}


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.entities = {
            entity: [
                self.entity(entity, entity_id) for entity_id in range(1, count + 1)
            ]
            for entity, count in _ENTITY_COUNTS.items()
        }

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def day(self, choices: list[str | None]) -> date | None:
        iso_date = self.pick(choices)
        return iso_date and date.fromisoformat(iso_date)

    def entity(self, entity: str, entity_id: int) -> dict:
        if entity == "product":
            price = (
                HUGE_PRICES[entity_id - 1]
                if entity_id <= len(HUGE_PRICES)
                else self.pick(PRICES)
            )
            attributes = {
                "name": self.pick(
                    ["cup", "cup", "Cup", "rug", "rug", "kite", "", None]
                ),
                "description": self.pick(
                    ["blue", "blue", "x" * 3000 + "a", "x" * 3000 + "b", "", None]
                ),
                "type": self.pick(TYPES),
                "price": price and Decimal(price),
            }
        else:
            email = f"box{self.random.randrange(25)}@example.test"
            attributes = {
                "name": self.pick(NAMES),
                "address": self.pick(ADDRESSES),
                "birthday": self.day(BIRTHDAYS),
                "email": self.pick([*[email] * 5, f" {email.upper()}", "", "", None]),
            }
        return {
            f"{entity}_{field}": value
            for field, value in (attributes | {"id": entity_id}).items()
        }

    def outdated(self, row: dict) -> dict:
        """Return a copy of the row with one attribute of a random entity regenerated."""
        regenerated = self.entity(self.pick(list(_ENTITY_COUNTS)), 99)
        column = self.pick(
            [column for column in regenerated if not column.endswith("_id")]
        )
        return row | {column: regenerated[column]}

    def state(self, created_date: date | None) -> dict:
        completion_date = (created_date or date(2024, 5, 5)) + timedelta(
            self.pick([-2, 0, 1, 2, 5, 40])
        )
        return {
            "order_created_date": created_date,
            "order_completion_date": completion_date if self.sometimes(0.7) else None,
            "order_status": self.pick(
                [*STATUSES, *["done"] * 6, *NONSTANDARD_STATUSES]
            ),
        }

    def order(self, order_id: int) -> dict:
        customers = self.entities["customer"]
        customer = customers[0] if self.sometimes(1 / 3) else self.pick(customers)
        created_date = date(2023, 9, 1) + timedelta(self.random.randrange(270))
        # Every fourth customer has churned, and sales are skewed towards the first three craftsmen.
        if customer["customer_id"] % 4 and self.sometimes(0.6):
            created_date = self.day(BOUNDARY_DAYS)
        craftsman = self.pick(self.entities["craftsman"][: self.pick([3, None])])
        product = self.pick(self.entities["product"])
        return (
            {"order_id": order_id}
            | self.state(created_date)
            | customer
            | craftsman
            | product
        )

    def stamped(self, row: dict) -> dict:
        return row | {"load_dttm": datetime.fromisoformat(self.pick(LOAD_TIMES))}

    def with_repeats(self, orders: list[dict]) -> list[dict]:
        """Return the orders plus some exact duplicates and copies with a changed state, ID or attribute."""
        sampled = self.random.sample(orders, 24)
        return [
            *orders,
            *sampled[:6],
            *(row | self.state(row["order_created_date"]) for row in sampled[6:12]),
            *(row | {"order_id": row["order_id"] + 10_000} for row in sampled[12:18]),
            *map(self.outdated, sampled[18:]),
        ]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    """Generate rows for all twelve tables. Source tables contain both previously loaded and new orders."""
    generator = _EdgeCaseGenerator(seed)
    generator.entities["customer"][0] |= {
        "customer_name": "Wholesale",
        "customer_email": "bulk@example.test",
    }
    for entity, rows in generator.entities.items():
        rows += [row | {f"{entity}_id": row[f"{entity}_id"] + 100} for row in rows[2:5]]
    orders = [generator.order(order_id) for order_id in range(1, 701)]

    fact_rows = generator.with_repeats(orders[:500])
    tables = {
        FACTS: [
            generator.stamped(row) | {"order_id": 3 * index + 1}
            for index, row in enumerate(fact_rows)
        ]
    }
    for dimension in DIMENSIONS:
        # Drop some dimension rows, including the one with the highest ID.
        dimension_rows = [
            row
            for row in generator.entities[dimension.entity][:-1]
            if row[dimension.id] % 13
        ]
        tables[dimension.table] = [generator.stamped(row) for row in dimension_rows]

    for system in ORDER_SYSTEMS:
        updates = (
            row | generator.state(row["order_created_date"])
            for row in generator.random.sample(orders, 60)
        )
        rows = generator.with_repeats([*generator.random.sample(orders, 70), *updates])
        for lookup in system.lookups:
            lookup_rows = list(
                {
                    tuple(row[column] for column in lookup.key): row for row in rows
                }.values()
            )[:-2]
            tables[lookup.table] = [
                *lookup_rows,
                *lookup_rows[:2],
                *map(generator.outdated, lookup_rows[2:10]),
            ]
        null_key_overrides = [{dimension.id: None} for dimension in DIMENSIONS]
        null_key_overrides.append({"craftsman_id": None, "customer_id": None})
        tables[system.orders] = rows + [
            generator.pick(rows) | override for override in null_key_overrides
        ]
    tables[S1_WIDE] += [
        row | {"product_price": Decimal(7)}
        for row in generator.random.sample(orders, 30)
    ]
    return tables
