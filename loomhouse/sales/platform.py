"""Reports on platform revenue and the acquired site's contribution to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.columns import all_not_null
from loomhouse.functions.dates import date_to_period, month_number_to_period
from loomhouse.functions.orders import created_on, has_created_date
from loomhouse.operators.joins import splittable_join
from loomhouse.operators.winners import value_counts
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, ORDER_KEY, Dimension
from loomhouse.sources.extracts import Extract
from loomhouse.sources.star import StarSchema

# Aggregation levels of a cube over month and product type, indexed by grouping ID.
ROLLUP_LEVELS = ["month_type", "month", "type", "total"]


def compute_revenue_rollup(star: StarSchema) -> DataFrame:
    """Aggregate sales, commission and exact buyer and seller counts by month and product type, with all subtotals."""
    cube_columns = ["month_number", "product_type"]
    person_id_columns = ["customer_id", "craftsman_id"]
    # A cube with two distinct counts would expand every order into twelve rows. Pre-aggregating to one row
    # per month, type and person shrinks the cube's input and turns the distinct counts into plain counts.
    counts_df = value_counts(
        star.orders().where(has_created_date()),
        cube_columns,
        person_id_columns,
        money=money.total("product_price"),
    )
    grouping_sets = [
        [*level, *person_id_columns]
        for level in (cube_columns, cube_columns[:1], cube_columns[1:], [])
    ]
    # Each order appears once for its buyer and once for its seller. Sum only buyer rows to avoid double counting.
    is_buyer = F.col("counted") == "customer_id"
    per_person_df = counts_df.groupingSets(
        grouping_sets, *cube_columns, *person_id_columns
    ).agg(
        (2 * F.grouping("month_number") + F.grouping("product_type")).alias("level"),
        F.sum(F.when(is_buyer, F.col("frequency"))).alias("orders"),
        money.total(F.when(is_buyer, F.col("money"))).alias("money"),
    )
    totals_df = per_person_df.groupBy("level", *cube_columns).agg(
        F.sum("orders").alias("count_order"),
        F.count("customer_id").alias("customers"),
        F.count("craftsman_id").alias("craftsmen"),
        money.total("money").alias("customer_money"),
    )
    return star.computed(totals_df).select(
        F.get(F.lit(ROLLUP_LEVELS), "level").alias("level"),
        month_number_to_period("month_number").alias("report_period"),
        "product_type",
        "count_order",
        "customers",
        "craftsmen",
        "customer_money",
        money.commission(F.col("customer_money")).alias("platform_money"),
    )


def compute_acquisition_impact(
    extract: Extract, customers_df: DataFrame, craftsmen_df: DataFrame
) -> DataFrame:
    """Aggregate a new source's monthly orders and revenue by whether the customer and craftsman already exist."""
    orders_df = (
        extract.wide_rows().where(all_not_null(ORDER_KEY)).select(*ORDER_KEY).distinct()
    )
    per_customer_df = (
        _with_known_flag(orders_df, CRAFTSMAN, craftsmen_df)
        .groupBy(
            date_to_period(created_on()).alias("report_period"),
            "known_craftsman",
            *CUSTOMER.key,
        )
        .agg(F.count("*").alias("orders"), money.total("product_price").alias("money"))
    )
    return (
        _with_known_flag(per_customer_df, CUSTOMER, customers_df)
        .groupBy("report_period", "known_customer", "known_craftsman")
        .agg(
            F.sum("orders").alias("count_order"),
            F.count("*").alias("customers"),
            money.total("money").alias("customer_money"),
            money.commission(money.total("money")).alias("platform_money"),
        )
    )


def _with_known_flag(
    df: DataFrame, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    flag_column = f"known_{dimension.entity}"
    known_keys_df = (
        dimension_df.select(*dimension.key)
        .distinct()
        .withColumn(flag_column, F.lit(True))
    )
    return splittable_join(df, known_keys_df, dimension.key, "left").fillna(
        False, flag_column
    )
