"""Test row factories with valid defaults. All people and addresses are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

LOAD_TIME = datetime(2024, 3, 1)


def _make_person(role: str, number: int) -> dict:
    return {
        f"{role}_id": number,
        f"{role}_name": f"{role} {number}",
        f"{role}_address": f"{number} Loom Lane",
        f"{role}_birthday": date(1980, 5, 5),
        f"{role}_email": f"{role}{number}@example.test",
        "load_dttm": LOAD_TIME,
    }


def customer(number: int, **changes) -> dict:
    return _make_person("customer", number) | changes


def craftsman(number: int, **changes) -> dict:
    return _make_person("craftsman", number) | changes


def product(number: int, price: str = "10", **changes) -> dict:
    return {
        "product_id": number,
        "product_name": f"good {number}",
        "product_description": "made by hand",
        "product_type": "toys",
        "product_price": Decimal(price),
        "load_dttm": LOAD_TIME,
    } | changes


def make_fact(number: int, **changes) -> dict:
    return {
        "order_id": number,
        "product_id": 1,
        "craftsman_id": 1,
        "customer_id": 1,
        "order_created_date": date(2024, 1, 10),
        "order_completion_date": None,
        "order_status": "created",
        "load_dttm": LOAD_TIME,
    } | changes


def make_wide_order(number: int, buyer: int = 1, **changes) -> dict:
    """Build a denormalized order row with the columns of every source table."""
    return make_fact(number) | craftsman(1) | product(1) | customer(buyer) | changes
