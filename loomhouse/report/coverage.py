"""Coverage checks that explain the gap between report totals and fact table totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.dates import date_to_period
from loomhouse.functions.orders import created_on
from loomhouse.report.measures import REPORT_KEY
from loomhouse.report.rows import build_report_rows
from loomhouse.report.tables import REPORT_CONSTRAINTS
from loomhouse.sources.star import StarSchema


def find_constraint_violations(star: StarSchema) -> DataFrame:
    """Return each value that would cause a full build to reject a report row."""
    rejected = _build_candidate_rows(star).where(REPORT_CONSTRAINTS.are_broken())
    return star.computed(
        rejected.select(*REPORT_KEY, F.inline(REPORT_CONSTRAINTS.violations()))
    )


def coverage(star: StarSchema) -> DataFrame:
    """Count, per creation month, the facts a full build reports, rejects, or drops due to a broken foreign key."""
    fact_counts = star.facts.groupBy(
        date_to_period(created_on()).alias("report_period")
    ).count()
    is_accepted = F.col("is_accepted")
    order_count = F.col("count_order")
    spend = F.col("customer_money")
    return star.computed(
        _build_candidate_rows(star)
        .withColumn("is_accepted", ~REPORT_CONSTRAINTS.are_broken())
        .unionByName(fact_counts, allowMissingColumns=True)
        .groupBy("report_period")
        .agg(
            F.sum("count").alias("facts"),
            F.zeroifnull(F.sum(F.when(is_accepted, order_count))).alias(
                "reported_orders"
            ),
            F.zeroifnull(F.sum(F.when(~is_accepted, order_count))).alias(
                "refused_orders"
            ),
            (F.sum("count") - F.zeroifnull(F.sum(order_count))).alias(
                "unlinked_orders"
            ),
            money.amount_or_zero(F.sum(F.when(is_accepted, spend))).alias(
                "reported_money"
            ),
            money.amount_or_zero(F.sum(F.when(~is_accepted, spend))).alias(
                "refused_money"
            ),
        )
    )


def _build_candidate_rows(star: StarSchema) -> DataFrame:
    purchases = star.purchases()
    return build_report_rows(star.customers, purchases, favourites_from=purchases)
