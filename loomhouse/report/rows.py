"""Build report rows from customers and orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loomhouse.operators.salting import SaltedJoiner
from loomhouse.report.favourites import compute_favourites
from loomhouse.report.measures import PARTIAL_AGG_KEY, monthly_measures

# Order columns required to compute the measures and favourites.
REPORT_INPUT_COLUMNS = (
    *PARTIAL_AGG_KEY,
    "craftsman_id",
    "product_type",
    "product_price",
    "order_status",
)


def build_report_rows(
    customers: DataFrame,
    orders: DataFrame,
    favourites_from: DataFrame,
    favourites_per: Sequence[str] = ("customer_id",),
    hot_ids: SaltedJoiner | None = None,
) -> DataFrame:
    """Build one candidate row per customer and month in `orders`, with attributes, measures and favourites.

    Every join follows an aggregation, which limits skew: each customer contributes at most one row per month.
    With `hot_ids`, only hot customers' orders are pre-aggregated before the shuffle. The others gain little from
    that, so they are repartitioned by customer once for all their aggregations. This reads the orders twice.
    """
    if hot_ids:
        is_hot = hot_ids.is_hot(["customer_id"])
        inputs = (customers, orders, favourites_from)
        result = build_report_rows(
            *(df.where(~is_hot).repartition("customer_id") for df in inputs),
            favourites_per,
        )
        if hot_ids.any_in(["customer_id"]):
            result = result.unionByName(
                build_report_rows(*(df.where(is_hot) for df in inputs), favourites_per)
            )
        return result
    favourites = compute_favourites(favourites_from, favourites_per)
    return (
        monthly_measures(orders)
        .join(favourites, list(favourites_per), "left")
        .join(customers, "customer_id")
    )
