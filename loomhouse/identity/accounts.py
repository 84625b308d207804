"""Normalize customer accounts from multiple sources to a common schema for matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.dates import nullify_unknown_birthday
from loomhouse.functions.text import normalize_text
from loomhouse.operators.frames import union_all

ACCOUNT_KEY = ("origin", "customer_id")
MATCH_FIELDS = ("name", "email", "address", "birthday")


def normalize_match_fields(customers: DataFrame) -> DataFrame:
    """Normalize the match fields, setting empty and placeholder values to null to prevent false matches."""
    return customers.select(
        "customer_id",
        normalize_text("customer_name").alias("name"),
        normalize_text("customer_email").alias("email"),
        normalize_text("customer_address").alias("address"),
        nullify_unknown_birthday("customer_birthday").alias("birthday"),
    )


def union_accounts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the normalized accounts from all sources.

    An account is identified by `origin` and `customer_id`. It may have multiple rows, some of them stale.
    """
    return union_all(
        normalize_match_fields(df).withColumn("origin", F.lit(name))
        for name, df in sources.items()
    )
