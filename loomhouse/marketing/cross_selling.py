"""Market basket analysis for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions.text import normalize_text
from loomhouse.operators.cooccurrence import find_top_cooccurring_items
from loomhouse.operators.sizing import small_tasks
from loomhouse.schemas import PRODUCT
from loomhouse.sources.star import StarSchema
from loomhouse.storage.scratch import materialize

# Sentinel for "any category", added to every basket. Real category names are never empty.
_ANY_CATEGORY = ""


def compute_category_affinity(star: StarSchema) -> DataFrame:
    """Compute the shared customer count, confidence and lift for each ordered pair of co-purchased categories.

    Basket size is bounded by the number of categories. Identical baskets are aggregated before being
    exploded into pairs, and no basket produces more category pairs than the result has rows.
    """
    baskets = (
        star.with_attribute(PRODUCT, "category", normalize_text("product_type"))
        .purchases()
        .where(F.isnotnull("category"))
        .groupBy("customer_id")
        .agg(
            F.array_append(
                F.sort_array(F.collect_set("category")), _ANY_CATEGORY
            ).alias("basket")
        )
    )
    # The pair (A, sentinel) counts all buyers of A. The confidence of (sentinel, B) is the support of B,
    # i.e. its share of all buyers.
    a, b, customers_both, confidence = map(
        F.col, ("category_a", "category_b", "customers_both", "confidence")
    )
    customers_a = F.max(F.when(b == _ANY_CATEGORY, customers_both)).over(
        Window.partitionBy(a)
    )
    support_b = F.max(F.when(a == _ANY_CATEGORY, confidence)).over(
        Window.partitionBy(b)
    )
    return (
        star.of_known_customers(baskets)
        .groupBy("basket")
        .count()
        .withColumn("category_a", F.explode("basket"))
        .withColumn("category_b", F.explode("basket"))
        .groupBy(a, b)
        .agg(F.sum("count").alias("customers_both"))
        .withColumn("confidence", customers_both / customers_a)
        .withColumn("lift", confidence / support_b)
        .where((a != b) & (F.least(a, b) != _ANY_CATEGORY))
    )


def craftsmen_bought_together(
    facts: DataFrame, top_n: int, min_shared: int
) -> DataFrame:
    """For each craftsman, return the `top_n` others with the most shared buyers, including wholesale buyers."""
    interactions = facts.select("craftsman_id", "customer_id").toDF("item", "user_id")
    with small_tasks(facts):
        top_pairs = materialize(
            find_top_cooccurring_items(interactions, top_n, min_shared).select(
                "item", "place", "partner", "shared"
            )
        )
    return top_pairs.toDF(
        "craftsman_id", "place", "other_craftsman_id", "shared_buyers"
    )
