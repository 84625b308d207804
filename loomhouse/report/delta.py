"""Change detection. The delta is the set of orders whose fact or any dimension row was loaded after the watermark.

A watermark is a date, compared as the start of that day, so the next refresh reprocesses rows loaded during
the day. This costs time but never double-counts, since a refresh recomputes rows rather than incrementing them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import any_of
from loomhouse.functions.dates import start_of_day
from loomhouse.operators.frames import union_all
from loomhouse.operators.joins import MAX_BROADCAST_IDS, with_group_aggregates
from loomhouse.schemas import DIMENSIONS, FACTS
from loomhouse.sources.star import StarSchema
from loomhouse.storage.scratch import materialize

# Used when no watermark has been logged yet.
INITIAL_WATERMARK = date(1900, 1, 1)

ORDER_DETAIL_COLUMNS = (
    "order_id",
    "customer_id",
    "craftsman_id",
    "product_id",
    "product_type",
    "product_price",
    "order_status",
    "report_period",
    "diff_order_date",
)


def latest_dimension_load_time() -> Column:
    return F.greatest(*(f"{dimension.entity}_load_dttm" for dimension in DIMENSIONS))


def latest_load_time() -> Column:
    return F.greatest("fact_load_dttm", latest_dimension_load_time())


def loaded_after_flags(watermark: date) -> dict[str, Column]:
    """Return a flag per star table (e.g. `fact_newer`) for whether the order's row was loaded after the watermark."""
    prefixes = ("fact", *(dimension.entity for dimension in DIMENSIONS))
    return {
        f"{prefix}_newer": F.col(f"{prefix}_load_dttm") > start_of_day(watermark)
        for prefix in prefixes
    }


def changed_since(watermark: date) -> Column:
    """Return a predicate for orders in the delta. Its negation splits into four filters pushed down to the scans."""
    return any_of(loaded_after_flags(watermark).values())


def delta_orders(
    star: StarSchema, watermark: date, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the orders changed since the watermark.

    The predicate spans four tables, so Spark would join every fact before evaluating it. Instead, newer facts are
    filtered at the scan. Older ones are read only if a dimension changed, and are filtered by the changed ids.
    """
    if watermark > INITIAL_WATERMARK:
        star = star.with_facts(
            _prefilter_changed_facts(star, watermark, max_broadcast_ids)
        )
    return star.orders().where(changed_since(watermark))


def get_delta_with_counts(star: StarSchema, watermark: date) -> DataFrame:
    """Return each delta order with its customer's delta order counts for that product type and that craftsman."""
    delta = materialize(delta_orders(star, watermark).select(*ORDER_DETAIL_COLUMNS))
    result = delta
    for name, column in (("type", "product_type"), ("craftsman", "craftsman_id")):
        counts = {f"count_product_for_{name}": F.count("*")}
        result = with_group_aggregates(
            result, ["customer_id", column], "order_id", counts, summarised=delta
        )
    return result


def _prefilter_changed_facts(
    star: StarSchema, watermark: date, max_broadcast_ids: int
) -> DataFrame:
    is_newer = F.col("load_dttm") > start_of_day(watermark)
    changed_ids = {
        dimension.id: df.where(is_newer).select(dimension.id)
        for dimension, df in star.dimensions.items()
    }
    changed_columns = union_all(
        ids.select(F.lit(column).alias("column")) for column, ids in changed_ids.items()
    )
    change_counts = dict(changed_columns.groupBy("column").count().collect())
    if not change_counts:
        return star.facts.where(is_newer)
    if sum(change_counts.values()) > max_broadcast_ids:
        return star.facts
    older_facts = star.facts.where(~is_newer | F.isnull("load_dttm"))
    for column in sorted(change_counts):
        flagged_ids = changed_ids[column].withColumn(f"{column}_changed", F.lit(True))
        older_facts = older_facts.join(F.broadcast(flagged_ids), column, "left")
    affected_facts = older_facts.where(
        any_of(F.col(f"{column}_changed") for column in change_counts)
    )
    return star.facts.where(is_newer).unionByName(affected_facts.select(*FACTS.columns))
