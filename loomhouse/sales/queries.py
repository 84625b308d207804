"""Sales queries that run against a directory of star schema tables or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loomhouse.sales import craftsmen, platform, products
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, FACTS, PRODUCT
from loomhouse.sources.extracts import ACQUIRED_SITE, read_extracts
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import TableFolder, open_tables

AS_OF = date(2024, 12, 1)


def craftsman_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics per craftsman and month, the seller-side counterpart of the customer report."""
    return craftsmen.build_monthly_report(StarSchema.open(spark, data_dir))


def open_order_backlog(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each craftsman's open order counts by status and age, with their total value."""
    return craftsmen.compute_backlog(StarSchema.open(spark, data_dir), as_of)


def craftsman_loyal_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer loyalty metrics per craftsman: repeat buyers, time to second purchase and `fans`."""
    return craftsmen.compute_buyer_loyalty(StarSchema.open(spark, data_dir))


def platform_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and commission by month and category, with subtotals and a grand total."""
    return platform.compute_revenue_rollup(StarSchema.open(spark, data_dir))


def acquisition_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the acquired site's monthly orders and revenue, split by new and existing customers and craftsmen."""
    (extract,) = read_extracts(TableFolder(spark, data_dir), [ACQUIRED_SITE])
    tables = open_tables(spark, warehouse_dir or data_dir)
    return platform.compute_acquisition_impact(
        extract, tables.read(CUSTOMER.table), tables.read(CRAFTSMAN.table)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each item's price history from the product rows created by its price changes."""
    tables = open_tables(spark, data_dir)
    return products.build_price_history(tables.read(FACTS), tables.read(PRODUCT.table))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct buyers per category."""
    tables = open_tables(spark, data_dir)
    return products.estimate_monthly_buyers(
        tables.read(FACTS), tables.read(PRODUCT.table)
    )


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail percentiles of days to completion per category and month."""
    tables = open_tables(spark, data_dir)
    return products.compute_completion_percentiles(
        tables.read(FACTS), tables.read(PRODUCT.table)
    )
