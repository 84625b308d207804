"""Refresh diagnostics: causes of large deltas, watermark progression and restatements of past months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions.columns import alias_columns
from loomhouse.functions.dates import month_number, month_number_to_period
from loomhouse.functions.orders import created_on, has_created_date
from loomhouse.operators.frames import create_small_df
from loomhouse.report.delta import (
    loaded_after_flags,
    latest_dimension_load_time,
    latest_load_time,
)
from loomhouse.sources.star import StarSchema


def summarize_delta_causes(star: StarSchema, watermark: date) -> DataFrame:
    """Count orders, customers and report rows per combination of tables changed since the watermark."""
    flags = loaded_after_flags(watermark)
    combinations = (
        star.orders()
        .groupBy(*alias_columns(flags), "customer_id", "month_number")
        .count()
        .groupBy(*flags)
        .agg(
            F.sum("count").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.count("month_number").alias("customer_months"),
        )
    )
    # The unpartitioned window is safe: four flags produce at most 16 rows.
    return combinations.withColumn(
        "share", F.col("orders") / F.sum("orders").over(Window.partitionBy())
    )


def simulate_next_watermarks(
    star: StarSchema, watermarks: Sequence[date], run_date: date
) -> DataFrame:
    """Simulate a refresh from each watermark, returning the delta size, next watermark and orders to reprocess."""
    watermarks = sorted(set(watermarks))
    # An order is in the delta of every watermark up to this one. A load at midnight counts as the previous day.
    last_watermark = (latest_load_time() - F.expr("INTERVAL 1 MICROSECOND")).cast(
        "date"
    )
    deltas = (
        star.orders()
        .groupBy(last_watermark.alias("last_mark"))
        .agg(
            F.count("*").alias("orders"),
            F.max(latest_dimension_load_time()).cast("date").alias("dimension_day"),
            F.max(latest_load_time()).cast("date").alias("any_day"),
        )
        .withColumn("mark", F.explode(F.lit(watermarks)))
        .where(F.col("last_mark") >= F.col("mark"))
        .withColumn(
            "reread",
            F.col("last_mark")
            >= F.max("dimension_day").over(Window.partitionBy("mark")),
        )
    )
    empty_deltas = create_small_df(
        deltas.sparkSession, "mark date", [(watermark,) for watermark in watermarks]
    )
    logged_date = F.coalesce(F.max("dimension_day"), F.lit(run_date))
    return (
        deltas.unionByName(empty_deltas, allowMissingColumns=True)
        .groupBy("mark")
        .agg(
            F.zeroifnull(F.sum("orders")).alias("delta_orders"),
            logged_date.alias("logged_date"),
            F.coalesce(F.max("any_day"), F.lit(run_date)).alias(
                "logged_date_with_facts"
            ),
            F.greatest("mark", logged_date).alias("next_mark"),
            F.sum(F.when(F.col("reread"), F.col("orders")).otherwise(0)).alias(
                "reread_orders"
            ),
        )
    )


def summarize_restatements(facts: DataFrame) -> DataFrame:
    """Count facts per load month and creation month, with the cumulative share of each creation month loaded."""
    period_window = Window.partitionBy("created")
    cumulative_share = F.sum("facts").over(period_window.orderBy("loaded")) / F.sum(
        "facts"
    ).over(period_window)
    return (
        facts.where(has_created_date())
        .groupBy(
            month_number("load_dttm").alias("loaded"),
            month_number(created_on()).alias("created"),
        )
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            month_number_to_period("loaded").alias("load_month"),
            month_number_to_period("created").alias("report_period"),
            (F.col("loaded") - F.col("created")).alias("months_back"),
            "facts",
            "customers",
            cumulative_share.alias("settled_share"),
        )
    )
