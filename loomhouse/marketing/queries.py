"""Loyalty and campaign queries on a folder of star schema tables or a warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loomhouse.marketing import campaigns, cross_selling, loyalty, timelines
from loomhouse.schemas import FACTS
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import open_tables

AS_OF = date(2024, 12, 1)
CAMPAIGN_START = date(2024, 12, 15)


def customer_loyalty_tiers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign each customer a loyalty tier by spend on completed orders in the last twelve months."""
    return loyalty.assign_loyalty_tiers(StarSchema.open(spark, data_dir), as_of)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value, for campaign targeting."""
    return loyalty.compute_rfm_scores(StarSchema.open(spark, data_dir), as_of)


def top_customers_by_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top spenders in each month and category, for rewards."""
    return loyalty.get_top_spenders(StarSchema.open(spark, data_dir), count)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for customer cohorts defined by first order month."""
    return timelines.compute_cohort_retention(StarSchema.open(spark, data_dir))


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per customer with prior-month, prior-year, rolling three-month and lifetime spend."""
    return timelines.compute_spend_trend(StarSchema.open(spark, data_dir))


def purchase_streaks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's longest and current monthly purchase streaks before `as_of`, for bonuses."""
    return timelines.compute_purchase_streaks(
        StarSchema.open(spark, data_dir), last_day=as_of - timedelta(days=1)
    )


def birthday_campaign(
    spark: SparkSession, data_dir: str, first_day: date = CAMPAIGN_START, days: int = 30
) -> DataFrame:
    """Build the mailing list for upcoming birthdays: one row per email address, with a top category to offer."""
    return campaigns.build_birthday_list(
        StarSchema.open(spark, data_dir), first_day, days
    )


def lapsed_customer_winback(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return lapsed regular customers, each with the active craftsman they ordered from most often."""
    return campaigns.build_winback_list(StarSchema.open(spark, data_dir), as_of)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories purchased by the same customers, for cross-selling."""
    return cross_selling.compute_category_affinity(StarSchema.open(spark, data_dir))


def craftsmen_bought_together(
    spark: SparkSession, data_dir: str, count: int = 5, min_shared: int = 3
) -> DataFrame:
    """For each craftsman, find the others with the most shared buyers, for "also bought from" suggestions."""
    facts = open_tables(spark, data_dir).read(FACTS)
    return cross_selling.craftsmen_bought_together(facts, count, min_shared)
