"""Queries on the customer report and its refresh, run against a folder of star schema tables or a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions.orders import has_created_date
from loomhouse.operators.numbering import with_global_row_numbers
from loomhouse.report import coverage, delta, diagnostics, favourites
from loomhouse.report.measures import REPORT_KEY, monthly_measures
from loomhouse.schemas import FACTS
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import open_tables

RUN_DATE = date(2025, 1, 1)
DEFAULT_WATERMARK = date(2024, 11, 1)
TRIAL_WATERMARKS = (
    delta.INITIAL_WATERMARK,
    DEFAULT_WATERMARK,
    date(2024, 11, 30),
    date(2024, 12, 1),
    date(2024, 12, 15),
)


def customer_monthly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, commission, mean price, median completion time and status counts per customer and month."""
    star = StarSchema.open(spark, data_dir)
    return star.computed(
        star.of_known_customers(
            monthly_measures(star.purchases().where(has_created_date()))
        )
    )


def report_delta(
    spark: SparkSession, data_dir: str, mark: date = DEFAULT_WATERMARK
) -> DataFrame:
    """Return the orders changed since the watermark, with the counts that determine each customer's favourites."""
    return delta.get_delta_with_counts(StarSchema.open(spark, data_dir), mark)


def report_delta_causes(
    spark: SparkSession, data_dir: str, mark: date = DEFAULT_WATERMARK
) -> DataFrame:
    """Count the orders and report rows affected by each combination of tables changed since the watermark."""
    return diagnostics.summarize_delta_causes(StarSchema.open(spark, data_dir), mark)


def report_next_mark(
    spark: SparkSession,
    data_dir: str,
    marks: Sequence[date] = TRIAL_WATERMARKS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Simulate the watermark a refresh would log from each starting watermark, with and without fact load times."""
    return diagnostics.simulate_next_watermarks(
        StarSchema.open(spark, data_dir), marks, run_date
    )


def late_fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which past report months are restated by late-arriving and corrected facts, and with what lag."""
    return diagnostics.summarize_restatements(open_tables(spark, data_dir).read(FACTS))


def report_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every value that the report table would reject as null or too large, without writing to it."""
    return coverage.find_constraint_violations(StarSchema.open(spark, data_dir))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly order counts and amounts included in and excluded from the report."""
    return coverage.coverage(StarSchema.open(spark, data_dir))


def report_row_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic ids to report rows, ordered by period and then customer."""
    star = StarSchema.open(spark, data_dir)
    counts = (
        star.purchases()
        .where(has_created_date())
        .groupBy(*REPORT_KEY)
        .agg(F.count("*").alias("count_order"))
    )
    numbered, _ = with_global_row_numbers(
        star.of_known_customers(counts), "id", ["report_period", "customer_id"]
    )
    return numbered


def customer_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's favourite category and craftsman over their full order history."""
    return favourites.compute_lifetime_favourites(StarSchema.open(spark, data_dir))


def monthly_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's favourite category and craftsman per month, flagging category changes."""
    return favourites.compute_monthly_favourites(StarSchema.open(spark, data_dir))


def favourites_drift(
    spark: SparkSession, data_dir: str, mark: date = DEFAULT_WATERMARK
) -> DataFrame:
    """Find customers whose favourites differ between an incremental refresh (delta only) and a full rebuild."""
    return favourites.find_favourites_drift(StarSchema.open(spark, data_dir), mark)
