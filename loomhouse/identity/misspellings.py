"""Fuzzy matching of a new source's accounts to existing customers, tolerating typos in names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null
from loomhouse.identity.accounts import normalize_match_fields
from loomhouse.operators.edit_join import edit_distance_join
from loomhouse.operators.joins import splittable_join
from loomhouse.operators.winners import first_by
from loomhouse.schemas import CUSTOMER
from loomhouse.storage.scratch import materialize


def suggest_matches(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the closest customer and the candidate count for each account that a load would insert as new.

    A candidate has the same known birthday and a name within edit distance 2. Ties are broken by the
    lowest id. Accounts with no candidates are omitted.
    """
    has_name_and_birthday = all_not_null(["name", "birthday"])
    exact_matches = splittable_join(
        accounts, customers.select(*CUSTOMER.key).distinct(), CUSTOMER.key, "left_semi"
    )
    name_variants = (
        normalize_match_fields(accounts)
        .where(has_name_and_birthday)
        .select("customer_id", "birthday", "name")
        .distinct()
    )
    unmatched = splittable_join(
        name_variants,
        exact_matches.select("customer_id").distinct(),
        ["customer_id"],
        "left_anti",
    )
    unmatched = unmatched.withColumnsRenamed(
        {"customer_id": "ext_customer_id", "name": "ext_name"}
    )
    # Group customers by birthday and name so each combination is compared only once.
    customer_groups = (
        normalize_match_fields(customers)
        .where(has_name_and_birthday)
        .groupBy("birthday", "name")
        .agg(F.min("customer_id").alias("first_id"), F.count("*").alias("customers"))
    )
    return (
        edit_distance_join(
            materialize(unmatched),
            "ext_name",
            materialize(customer_groups),
            "name",
            block=["birthday"],
        )
        .groupBy("ext_customer_id", "first_id", "customers")
        .agg(F.min("distance").alias("distance"))
        .groupBy("ext_customer_id")
        .agg(
            first_by("first_id", "distance").alias("customer_id"),
            F.min("distance").alias("distance"),
            F.sum("customers").alias("candidates"),
        )
    )
