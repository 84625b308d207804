"""Mailing lists for birthday and win-back campaigns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.columns import alias_columns
from loomhouse.functions.dates import nullify_unknown_birthday
from loomhouse.functions.orders import created_on, has_created_date
from loomhouse.functions.text import normalize_text
from loomhouse.operators.joins import splittable_join
from loomhouse.operators.winners import first_by, top_n_per_key
from loomhouse.schemas import CUSTOMER
from loomhouse.sources.star import StarSchema
from loomhouse.storage.scratch import materialize

MIN_ORDERS_FOR_REGULAR = 3
LAPSED_AFTER = timedelta(days=180)
ACTIVE_SELLER_WINDOW = timedelta(days=90)


def build_birthday_list(star: StarSchema, first_day: date, days: int) -> DataFrame:
    """Return customers with a birthday in the `days` days starting on `first_day`, with their top category.

    Accounts are deduplicated by email address, keeping the most recently loaded. In non-leap years,
    29 February birthdays fall on the 28th.
    """
    birthday = nullify_unknown_birthday("customer_birthday")
    birthday_this_year, birthday_next_year = (
        F.add_months(birthday, 12 * (first_day.year + year_offset - F.year(birthday)))
        for year_offset in (0, 1)
    )
    send_date = F.when(birthday_this_year >= first_day, birthday_this_year).otherwise(
        birthday_next_year
    )
    candidates = star.customers.withColumns(
        {"email": normalize_text("customer_email"), "send_date": send_date}
    )
    candidates = candidates.where(
        F.isnotnull("email") & (send_date < first_day + timedelta(days))
    )
    recipients = materialize(
        top_n_per_key(candidates, ["email"], [F.desc("load_dttm"), "customer_id"], 1)
    )
    preferences = (
        star.with_dimension(CUSTOMER, recipients)
        .orders()
        .groupBy("customer_id", "product_type")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("count_order"),
            first_by("product_type", F.negative("count")).alias("top_product_category"),
        )
    )
    return (
        recipients.join(preferences, "customer_id", "left")
        .select(
            "email",
            "customer_id",
            "customer_name",
            "send_date",
            "count_order",
            "top_product_category",
        )
        .fillna(0, "count_order")
    )


def build_winback_list(star: StarSchema, as_of: date) -> DataFrame:
    """Return lapsed regular customers, each with the active craftsman they ordered from most often."""
    active_craftsmen = (
        star.orders()
        .where(created_on() >= as_of - ACTIVE_SELLER_WINDOW)
        .select("craftsman_id")
        .distinct()
        .withColumn("selling_id", F.col("craftsman_id"))
    )
    customer_craftsman_stats = (
        star.purchases()
        .where(has_created_date())
        .groupBy("customer_id", "craftsman_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("product_price").alias("money"),
            F.max(created_on()).alias("last_day"),
        )
    )
    aggregations = {
        "last_order_date": F.max("last_day"),
        "count_order": F.sum("orders"),
        "customer_money": money.amount_or_zero(F.sum("money")),
        "suggested_craftsman_id": first_by("selling_id", F.negative("orders")),
    }
    return (
        splittable_join(
            customer_craftsman_stats, active_craftsmen, ["craftsman_id"], "left"
        )
        .groupBy("customer_id")
        .agg(*alias_columns(aggregations))
        .where(F.col("count_order") >= MIN_ORDERS_FOR_REGULAR)
        .where(F.col("last_order_date") < as_of - LAPSED_AFTER)
        .join(star.customers, "customer_id")
        .select("customer_id", "customer_email", *aggregations)
    )
