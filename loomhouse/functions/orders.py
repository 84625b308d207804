"""Column expressions for order dates and status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses in lifecycle order. Values must match exactly.
STATUSES = ("created", "in progress", "delivery", "done")


def created_on() -> Column:
    return F.col("order_created_date")


def has_created_date() -> Column:
    return F.isnotnull("order_created_date")


def days_to_complete() -> Column:
    """Return days from creation to completion: null if either date is null, negative if they are reversed."""
    return F.datediff("order_completion_date", "order_created_date")


def is_done() -> Column:
    """Return whether the order is done. A null status yields null, so it counts as neither done nor not done."""
    return F.col("order_status") == STATUSES[-1]


def is_open() -> Column:
    return F.col("order_status").isin(*STATUSES[:-1])


def status_rank(status_col: str) -> Column:
    """Return the status's position in the order lifecycle: 1 to 4, or 0 if null or unknown."""
    return F.coalesce(
        F.array_position(F.lit(list(STATUSES)), F.col(status_col)), F.lit(0)
    ).cast("int")
