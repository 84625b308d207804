"""Update-only refresh keyed on customer, for a report whose rows must never be inserted or deleted.

Prefer the regular refresh, which matches on customer and month, wherever inserts are allowed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.money import MONEY_TYPE
from loomhouse.functions.orders import has_created_date
from loomhouse.report.delta import changed_since
from loomhouse.report.measures import REPORT_KEY, compute_monthly_spend
from loomhouse.schemas import Table
from loomhouse.sources.star import StarSchema
from loomhouse.storage.warehouse import Warehouse

SPEND_REPORT = Table(
    "customer_spend",
    {
        "customer_id": "bigint",
        "report_period": "string",
        "customer_money": MONEY_TYPE,
        "count_order": "bigint",
    },
)
_UPDATE_COLUMNS = ("report_period", "customer_money", "count_order")


def update_stored_spend(
    star: StarSchema, warehouse: Warehouse, watermark: date
) -> DataFrame:
    """Overwrite the spend report with the result of `update_by_customer` and return it with its audit columns."""
    audited_table = SPEND_REPORT.with_columns(action="string", months_missing="bigint")
    with warehouse.transaction() as transaction:
        transaction.replace(
            audited_table,
            update_by_customer(transaction.read(SPEND_REPORT), star, watermark),
        )
    return transaction.read(audited_table)


def update_by_customer(
    existing: DataFrame, star: StarSchema, watermark: date
) -> DataFrame:
    """Update a monthly spend report by joining on customer only, where the match is unambiguous.

    Customers with an order changed since `watermark` are recomputed. If they have a single month, their row is
    'updated'. With several, an update by customer would overwrite every month with an arbitrary one, so
    their rows are 'refused'. Other rows are 'kept'. No rows are inserted: `months_missing` counts the
    recomputed months that are missing from the report.
    """
    spend = compute_monthly_spend(
        star.orders().where(has_created_date()),
        changed=F.bool_or(changed_since(watermark)),
    )
    is_recomputed = F.isnotnull("count_order")
    changed_customers = (
        spend.join(
            existing.select(*REPORT_KEY, F.lit(True).alias("is_stored")),
            list(REPORT_KEY),
            "full",
        )
        .groupBy("customer_id")
        .agg(
            F.bool_or("changed").alias("changed"),
            ((F.count_if(is_recomputed) == 1) & (F.count("is_stored") == 1)).alias(
                "is_safe"
            ),
            F.count_if(F.isnull("is_stored")).alias("months_missing"),
            *(
                F.min(F.when(is_recomputed, F.col(name))).alias(f"new_{name}")
                for name in _UPDATE_COLUMNS
            ),
        )
        .where("changed")
    )
    is_safe = F.col("is_safe")
    return existing.join(changed_customers, "customer_id", "left").select(
        "customer_id",
        *(
            F.when(is_safe, F.col(f"new_{name}")).otherwise(F.col(name)).alias(name)
            for name in _UPDATE_COLUMNS
        ),
        F.when(is_safe, "updated")
        .when(F.col("changed"), "refused")
        .otherwise("kept")
        .alias("action"),
        F.zeroifnull("months_missing").alias("months_missing"),
    )
