"""Cluster accounts that belong to the same person."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.orders import created_on
from loomhouse.identity.accounts import ACCOUNT_KEY, union_accounts
from loomhouse.operators.components import connected_components
from loomhouse.operators.joins import splittable_join


def cluster_accounts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Map each account to a person: a connected component linked by shared email, or shared name and birthday.

    A person is identified by the lowest (origin, id) in the cluster, and `accounts` is the cluster size.
    """
    account_rows = union_accounts(sources).withColumn(
        "node", F.concat_ws(":", *ACCOUNT_KEY)
    )
    components = connected_components(_build_account_edges(account_rows))
    accounts = (
        account_rows.select(*ACCOUNT_KEY, "node")
        .distinct()
        .join(components, "node", "left")
    )
    persons = (
        accounts.where(F.isnotnull("component"))
        .groupBy("component")
        .agg(
            F.min(F.struct(*ACCOUNT_KEY)).alias("person"), F.count("*").alias("members")
        )
    )
    # Give each unlinked account its own component; null join keys would all be shuffled to one partition.
    accounts = accounts.withColumn("component", F.coalesce("component", "node"))
    return splittable_join(accounts, persons, ["component"], "left").select(
        *ACCOUNT_KEY,
        F.coalesce("person.origin", "origin").alias("person_origin"),
        F.coalesce("person.customer_id", "customer_id").alias("person_id"),
        F.coalesce("members", F.lit(1)).alias("accounts"),
    )


def aggregate_spend_per_person(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate lifetime order count and spend per person, given the warehouse rows from `cluster_accounts`.

    `largest_account_money` is the highest spend on one account, which is what a per-account loyalty programme
    would credit. `latest_customer_id` is the contact account: the one with the most recent order.
    """
    return (
        purchases.groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            money.amount_or_zero(F.sum("product_price")).alias("money"),
            F.max(created_on()).alias("last_day"),
        )
        .join(accounts, "customer_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("buying_accounts"),
            F.sum("orders").alias("count_order"),
            money.total("money").alias("customer_money"),
            F.max("money").alias("largest_account_money"),
            F.max(F.struct("last_day", "customer_id"))["customer_id"].alias(
                "latest_customer_id"
            ),
        )
    )


def _build_account_edges(account_rows: DataFrame) -> DataFrame:
    """Link accounts sharing a match key to one anchor, which gives the same components as linking every pair."""
    match_keys = F.array("email", F.concat("birthday", F.lit(":"), "name"))
    node_keys = account_rows.select(
        "node", F.posexplode(match_keys).alias("kind", "trait")
    ).where(F.isnotnull("trait"))
    anchors = (
        node_keys.groupBy("kind", "trait")
        .agg(F.min("node").alias("anchor"), F.max("node").alias("last_holder"))
        .where(F.col("anchor") != F.col("last_holder"))
    )
    return (
        splittable_join(node_keys, anchors, ["kind", "trait"])
        .select("node", "anchor")
        .toDF("a", "b")
    )
