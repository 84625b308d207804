"""Customer time series. Window functions run over monthly aggregates, never over individual orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.dates import month_number, month_number_to_period
from loomhouse.functions.orders import created_on, has_created_date
from loomhouse.operators.winners import first_by
from loomhouse.sources.star import StarSchema


def compute_cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly retention and spend for each first-order cohort, up to the latest month in the data."""
    activity = (
        _aggregate_active_months(star, has_created_date())
        .withColumn(
            "first_month", F.min("month_number").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month_number")
        .agg(F.count("*").alias("customers"), F.sum("money").alias("money"))
    )
    # Only one row per (cohort, active month) remains. Each is exploded to fill the inactive months after it.
    cohort_window = Window.partitionBy("first_month").orderBy("month_number")
    latest_month = F.max("month_number").over(Window.partitionBy())
    gap_end = F.coalesce(F.lead("month_number").over(cohort_window) - 1, latest_month)
    is_active = F.col("month") == F.col("month_number")
    active_customers = F.when(is_active, F.col("customers")).otherwise(0)
    return (
        activity.withColumns(
            {
                "cohort_size": F.first("customers").over(cohort_window),
                "idle_until": gap_end,
            }
        )
        .withColumn("month", F.explode(F.sequence("month_number", "idle_until")))
        .select(
            month_number_to_period("first_month").alias("cohort"),
            (F.col("month") - F.col("first_month")).alias("months_since"),
            "cohort_size",
            active_customers.alias("active_customers"),
            (active_customers / F.col("cohort_size")).alias("retention"),
            money.amount_or_zero(F.when(is_active, F.col("money"))).alias(
                "customer_money"
            ),
        )
    )


def compute_spend_trend(star: StarSchema) -> DataFrame:
    """Return each active month's spend with prior-month, prior-year, rolling three-month and lifetime spend."""

    def sum_spend(start_offset: int, end_offset: int) -> Column:
        return money.amount_or_zero(
            F.sum("money").over(
                _customer_month_window().rangeBetween(start_offset, end_offset)
            )
        )

    return _aggregate_active_months(star, has_created_date()).select(
        "customer_id",
        month_number_to_period("month_number").alias("report_period"),
        F.col("money").alias("customer_money"),
        sum_spend(-1, -1).alias("previous_month_money"),
        sum_spend(-12, -12).alias("previous_year_money"),
        sum_spend(-2, 0).alias("three_month_money"),
        sum_spend(Window.unboundedPreceding, 0).alias("lifetime_money"),
    )


def compute_purchase_streaks(star: StarSchema, last_day: date) -> DataFrame:
    """Compute each customer's longest and current streaks of consecutive active months, up to `last_day`."""
    return (
        _aggregate_active_months(star, created_on() <= last_day)
        # Gaps and islands: month number minus row number is constant within a streak, so it serves as its id.
        .withColumn(
            "streak",
            F.col("month_number") - F.row_number().over(_customer_month_window()),
        )
        .groupBy("customer_id", "streak")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.min("month_number").alias("first_month"),
            (F.max("month_number") == month_number(F.lit(last_day))).alias(
                "is_current"
            ),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("months").cast("int").alias("active_months"),
            F.count("*").cast("int").alias("streaks"),
            F.max("months").alias("longest_months"),
            month_number_to_period(first_by("first_month", F.negative("months"))).alias(
                "longest_start"
            ),
            F.max(F.when(F.col("is_current"), F.col("months")).otherwise(0)).alias(
                "current_months"
            ),
        )
    )


def _customer_month_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month_number")


def _aggregate_active_months(star: StarSchema, order_filter: Column) -> DataFrame:
    grouped = (
        star.purchases().where(order_filter).groupBy("customer_id", "month_number")
    )
    return star.of_known_customers(
        grouped.agg(money.amount_or_zero(F.sum("product_price")).alias("money"))
    )
