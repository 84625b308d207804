"""Monetary expressions. Amounts stay decimal throughout and are rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(15,2)"
MONEY_TYPE = "decimal(25,2)"
# The platform's share of every sale.
COMMISSION_RATE = Decimal("0.1")


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def commission(amount: Column) -> Column:
    """Return the platform commission rounded to whole units. A cast alone would truncate it."""
    return F.round(amount * COMMISSION_RATE).cast("bigint")


def mean_price(amount: Column, count: Column) -> Column:
    """Return the amount per item, rounded to cents. Spark's `avg` keeps only six decimals and would round twice."""
    return F.try_divide(amount, count).cast(PRICE_TYPE)
