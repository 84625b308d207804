"""Streaming jobs over the fact table. Each fact arrives exactly once, possibly out of order.

Dimensions are reloaded for every micro-batch, so long-running streams always see current product data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.money import MONEY_TYPE, PRICE_TYPE
from loomhouse.functions.orders import created_on, has_created_date, is_done
from loomhouse.operators.joins import splittable_join
from loomhouse.operators.upsert import exclude_matching_keys
from loomhouse.report import measures
from loomhouse.report.measures import REPORT_KEY
from loomhouse.schemas import FACTS, PRODUCT, Table, bucket_partition_expr
from loomhouse.sources.star import StarSchema, read_dimensions, with_products
from loomhouse.sources.tables import StreamingTableSource
from loomhouse.storage.warehouse import Transaction
from loomhouse.streaming.job import StreamJob

OVERDUE_AFTER_DAYS = 30
DEMAND_WINDOW_DAYS = 7
SPEND_MILESTONES = (500, 2000, 10000)

_CUSTOMER_MONTH_COLUMNS = {"customer_id": "bigint", "report_period": "string"}
_SPEND_COLUMNS = {"count_order": "bigint", "customer_money": MONEY_TYPE}

ORDER_AGGREGATES = Table(
    "order_tallies",
    {
        **_CUSTOMER_MONTH_COLUMNS,
        "diff_order_date": "int",
        "money": MONEY_TYPE,
        **dict.fromkeys(measures.PARTIAL_AGG_COUNT_COLUMNS, "bigint"),
    },
    partition_by="report_period",
)
MONTHLY_MEASURES = Table(
    "monthly_measures",
    {
        **_CUSTOMER_MONTH_COLUMNS,
        "customer_money": MONEY_TYPE,
        "platform_money": "bigint",
        "count_order": "bigint",
        "avg_price_order": PRICE_TYPE,
        "median_time_order_completed": measures.MEDIAN_DAYS_TYPE,
        **dict.fromkeys(measures.STATUS_COUNT_COLUMNS, "bigint"),
    },
    partition_by="report_period",
)
HOURLY_LOADS = Table(
    "hourly_loads",
    {
        "window_start": "timestamp_ntz",
        **dict.fromkeys(
            ("facts", "done_facts", "undated_facts", "old_facts"), "bigint"
        ),
        "oldest_created": "date",
    },
)
CATEGORY_DEMAND = Table(
    "category_demand", {"window_end": "date", "product_type": "string"} | _SPEND_COLUMNS
)
DAILY_SPEND = Table(
    "daily_spend",
    {"customer_id": "bigint", "day": "date"} | _SPEND_COLUMNS,
    bucket_partition_expr("customer_id"),
)
MILESTONES = Table(
    "spend_milestones",
    {
        "customer_id": "bigint",
        "milestone": "int",
        "reached_on": "date",
        "total_money": MONEY_TYPE,
        "count_order": "bigint",
    },
    partition_by=bucket_partition_expr("customer_id"),
)


def monthly_measures_job(feeds: StreamingTableSource) -> StreamJob:
    """Build a job that incrementally updates the report's monthly measures.

    Medians are not additive, so each batch is stored as partial aggregates, and every affected customer-month
    is recomputed from all of its partial aggregates.
    """

    def update_measures(batch: DataFrame, transaction: Transaction) -> None:
        star = StarSchema(batch, read_dimensions(feeds))
        transaction.append(
            ORDER_AGGREGATES,
            star.of_known_customers(
                measures.compute_partial_aggregates(star.purchases())
            ),
        )
        new_aggregates = transaction.last_written(ORDER_AGGREGATES)
        affected_keys = new_aggregates.select(*REPORT_KEY).distinct()
        prior_aggregates = transaction.base.read(ORDER_AGGREGATES, near=new_aggregates)
        prior_aggregates = splittable_join(
            prior_aggregates, affected_keys, REPORT_KEY, "left_semi"
        )
        updates = measures.finalize_measures(
            new_aggregates.unionByName(
                measures.merge_partial_aggregates(prior_aggregates)
            )
        )
        transaction.rewrite(
            MONTHLY_MEASURES,
            near=new_aggregates,
            change=lambda existing: exclude_matching_keys(
                existing, affected_keys, REPORT_KEY
            ).unionByName(updates),
        )

    return StreamJob(
        "monthly_measures",
        feeds.stream(FACTS).where(has_created_date()),
        update_measures,
    )


def load_monitor_job(feeds: StreamingTableSource) -> StreamJob:
    """Build a job that counts total, completed, undated and overdue facts per hourly load window."""
    hourly_counts = (
        feeds.stream(FACTS)
        .groupBy(F.window("load_dttm", "1 hour"))
        .agg(
            F.count("*").alias("facts"),
            F.count_if(is_done()).alias("done_facts"),
            F.count_if(~has_created_date()).alias("undated_facts"),
            F.count_if(
                F.datediff("load_dttm", created_on()) > OVERDUE_AFTER_DAYS
            ).alias("old_facts"),
            F.min(created_on()).alias("oldest_created"),
        )
        .withColumn("window_start", F.col("window.start"))
        .select(HOURLY_LOADS.columns)
    )

    def overwrite_counts(all_counts: DataFrame, transaction: Transaction) -> None:
        transaction.replace(HOURLY_LOADS, all_counts)

    return StreamJob(
        "load_monitor",
        hourly_counts,
        overwrite_counts,
        output_mode="complete",
        state_partitions=8,
    )


def category_demand_job(
    feeds: StreamingTableSource, days: int = DEMAND_WINDOW_DAYS
) -> StreamJob:
    """Build a job that tracks order count and spend per product type over a rolling window of `days` days."""

    def update_demand(batch: DataFrame, transaction: Transaction) -> None:
        daily_spend = _aggregate_daily_spend(
            with_products(batch, feeds.read(PRODUCT.table)), "product_type"
        )
        # Explode pre-aggregated daily totals into their windows; a sliding window would replicate every order.
        windowed_spend = daily_spend.withColumn(
            "window_end", F.explode(F.sequence("day", F.date_add("day", days - 1)))
        )
        windowed_spend = transaction.read(CATEGORY_DEMAND).unionByName(
            windowed_spend.drop("day")
        )
        transaction.replace(
            CATEGORY_DEMAND, _sum_spend(windowed_spend, "window_end", "product_type")
        )

    return StreamJob(
        "category_demand", feeds.stream(FACTS).where(has_created_date()), update_demand
    )


def milestones_job(
    feeds: StreamingTableSource, milestones: Sequence[int] = SPEND_MILESTONES
) -> StreamJob:
    """Build a job that tracks when each customer's cumulative spend on completed orders reached each milestone.

    A late-arriving order can move that date earlier, so spend is stored per day and milestones are recomputed
    for the customers in each batch.
    """

    def update_milestones(batch: DataFrame, transaction: Transaction) -> None:
        priced_products = feeds.read(PRODUCT.table).where(F.col("product_price") > 0)
        transaction.append(
            DAILY_SPEND,
            _aggregate_daily_spend(
                with_products(batch, priced_products), "customer_id"
            ),
        )
        new_spend = transaction.last_written(DAILY_SPEND)
        affected_keys = new_spend.select("customer_id").distinct()
        prior_spend = transaction.base.read(DAILY_SPEND, near=new_spend)
        prior_spend = splittable_join(
            prior_spend, affected_keys, ["customer_id"], "left_semi"
        )
        updates = _find_reached_milestones(
            new_spend.unionByName(_sum_spend(prior_spend, "customer_id", "day")),
            milestones,
        )
        transaction.rewrite(
            MILESTONES,
            near=new_spend,
            change=lambda existing: exclude_matching_keys(
                existing, affected_keys, ["customer_id"]
            ).unionByName(updates),
        )

    return StreamJob(
        "milestones",
        feeds.stream(FACTS).where(is_done() & has_created_date()),
        update_milestones,
    )


def _aggregate_daily_spend(orders: DataFrame, group_column: str) -> DataFrame:
    return orders.groupBy(group_column, created_on().alias("day")).agg(
        F.count("*").alias("count_order"),
        money.total("product_price").alias("customer_money"),
    )


def _sum_spend(spend: DataFrame, *group_columns: str) -> DataFrame:
    return spend.groupBy(*group_columns).agg(
        F.sum("count_order").alias("count_order"),
        money.total("customer_money").alias("customer_money"),
    )


def _find_reached_milestones(
    daily_spend: DataFrame, milestones: Sequence[int]
) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy("day")
    running_totals = {
        "spent": F.sum("customer_money").over(window),
        "ordered": F.sum("count_order").over(window),
    }
    return (
        daily_spend.withColumns(running_totals)
        .withColumn("milestone", F.explode(F.lit(list(milestones))))
        .where(F.col("spent") >= F.col("milestone"))
        # Only positive prices are included, so running totals increase and every minimum comes from the earliest day.
        .groupBy("customer_id", "milestone")
        .agg(
            F.min("day").alias("reached_on"),
            F.min("spent").cast(MONEY_TYPE).alias("total_money"),
            F.min("ordered").alias("count_order"),
        )
    )
