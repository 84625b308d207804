"""Reports per craftsman."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.orders import created_on, has_created_date, is_done, is_open
from loomhouse.operators.winners import MostFrequent, first_by, value_counts
from loomhouse.report.measures import MEDIAN_DAYS_TYPE
from loomhouse.sources.star import StarSchema
from loomhouse.storage.scratch import materialize


def build_monthly_report(star: StarSchema) -> DataFrame:
    """Aggregate sales, commission, buyers, completion time and top category per craftsman and order month."""
    group_key = ["craftsman_id", "report_period"]
    counts_df = value_counts(
        star.orders().where(has_created_date()),
        group_key,
        ["product_type", "customer_id", "diff_order_date"],
        money=money.total("product_price"),
        done=F.count_if(is_done()),
        not_done=F.count_if(~is_done()),
    )
    # Each order is counted three times, once per column, so sum only the product_type rows.
    top_category = MostFrequent("product_type")
    total_sales = money.total(top_category.own(F.col("money")))
    median_days = F.percentile("diff_order_date", 0.5, F.col("frequency"))
    report_df = counts_df.groupBy(group_key).agg(
        total_sales.alias("sales_money"),
        money.commission(total_sales).alias("platform_money"),
        top_category.total().alias("count_order"),
        F.count("customer_id").alias("customers"),
        median_days.cast(MEDIAN_DAYS_TYPE).alias("median_time_order_completed"),
        F.sum(top_category.own(F.col("done"))).alias("count_order_done"),
        F.sum(top_category.own(F.col("not_done"))).alias("count_order_not_done"),
        top_category.value().alias("top_product_category"),
    )
    return star.computed(report_df)


def compute_backlog(star: StarSchema, as_of: date) -> DataFrame:
    """Summarize open orders per craftsman and status: age buckets, total value and oldest order."""
    age_days = F.datediff(F.lit(as_of), created_on())
    return (
        star.orders()
        .where(is_open() & (created_on() <= as_of))
        .groupBy("craftsman_id", "order_status")
        .agg(
            F.count("*").alias("open_orders"),
            F.count_if(age_days <= 7).alias("age_0_7"),
            F.count_if(age_days.between(8, 30)).alias("age_8_30"),
            F.count_if(age_days.between(31, 90)).alias("age_31_90"),
            F.count_if(age_days > 90).alias("age_over_90"),
            money.total("product_price").alias("open_money"),
            first_by("order_id", created_on()).alias("oldest_order_id"),
            F.max(age_days).alias("oldest_days"),
        )
    )


def compute_buyer_loyalty(star: StarSchema) -> DataFrame:
    """Compute buyers, repeat buyers, median days to repeat purchase and fans per craftsman.

    Repeat buyers ordered on at least two distinct dates. `fans` counts the customers who order from
    this craftsman most often.
    """
    # The date set and the median's counters are bounded by the number of calendar days, not by order volume.
    second_order_date = F.get(F.sort_array(F.collect_set(created_on())), 1)
    days_to_return = F.datediff(second_order_date, F.min(created_on()))
    craftsman_customer_df = materialize(
        star.orders()
        .where(has_created_date())
        .groupBy("craftsman_id", "customer_id")
        .agg(F.count("*").alias("orders"), days_to_return.alias("days_to_return"))
    )
    top_craftsman_counts_df = (
        craftsman_customer_df.groupBy("customer_id")
        .agg(first_by("craftsman_id", F.negative("orders")).alias("craftsman_id"))
        .groupBy("craftsman_id")
        .agg(F.count("*").alias("fans"))
    )
    buyer_stats_df = craftsman_customer_df.groupBy("craftsman_id").agg(
        F.count("*").alias("buyers"),
        F.count("days_to_return").alias("repeat_buyers"),
        F.median("days_to_return")
        .cast(MEDIAN_DAYS_TYPE)
        .alias("median_days_to_return"),
    )
    return buyer_stats_df.join(top_craftsman_counts_df, "craftsman_id", "left").fillna(
        0, "fans"
    )
