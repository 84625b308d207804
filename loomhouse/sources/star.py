"""The star schema: the order fact table and its craftsman, customer and product dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from loomhouse.functions.dates import month_number, date_to_period
from loomhouse.functions.orders import days_to_complete
from loomhouse.operators.salting import SaltedJoiner, sample_rows
from loomhouse.operators.sizing import small_tasks
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, DIMENSIONS, FACTS, PRODUCT, Dimension
from loomhouse.sources.tables import TableSource, open_tables
from loomhouse.storage.scratch import materialize


def read_dimensions(tables: TableSource) -> dict[Dimension, DataFrame]:
    return {dimension: tables.read(dimension.table) for dimension in DIMENSIONS}


def with_products(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Inner-join facts to products, for jobs that need no other dimension. See `StarSchema.joined_to`."""
    return StarSchema(facts_df, {PRODUCT: products_df}).joined_to(PRODUCT)


class StarSchema:
    """A point-in-time view of the fact and dimension tables. Derived instances share its detected hot keys."""

    def __init__(
        self,
        facts_df: DataFrame,
        dimensions: Mapping[Dimension, DataFrame],
        hot_ids: SaltedJoiner | None = None,
    ) -> None:
        self.facts = facts_df
        self.dimensions = dimensions
        self.hot_ids = hot_ids or SaltedJoiner(
            sample_rows(facts_df),
            [[dimension.id] for dimension in dimensions],
            "order_id",
        )

    @classmethod
    def read(cls, tables: TableSource) -> StarSchema:
        return cls(tables.read(FACTS), read_dimensions(tables))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        return cls.read(open_tables(spark, data_dir))

    @property
    def customers(self) -> DataFrame:
        return self.dimensions[CUSTOMER]

    def with_facts(self, facts_df: DataFrame) -> StarSchema:
        return StarSchema(facts_df, self.dimensions, self.hot_ids)

    def with_dimension(
        self, dimension: Dimension, dimension_df: DataFrame
    ) -> StarSchema:
        return StarSchema(
            self.facts, {**self.dimensions, dimension: dimension_df}, self.hot_ids
        )

    def with_attribute(
        self, dimension: Dimension, name: str, value: Column
    ) -> StarSchema:
        """Add a column to a dimension, so that it is computed per dimension row rather than per order."""
        return self.with_dimension(
            dimension, self.dimensions[dimension].withColumn(name, value)
        )

    def orders(self) -> DataFrame:
        """Inner-join the facts to all three dimensions, keeping the columns of all four tables."""
        return self.joined_to(CUSTOMER, CRAFTSMAN, PRODUCT)

    def purchases(self) -> DataFrame:
        """Like `orders`, but without the customer join. Intended for per-customer aggregations.

        Join the customers after aggregating, using `of_known_customers`. This avoids one full shuffle
        of the fact table, on its most skewed key.
        """
        return self.joined_to(CRAFTSMAN, PRODUCT)

    def of_known_customers(self, df: DataFrame) -> DataFrame:
        """Filter aggregated rows to customers that exist in the customer dimension."""
        return df.join(self.customers, "customer_id", "left_semi")

    def computed(self, result_df: DataFrame) -> DataFrame:
        """Eagerly materialize a high-cardinality aggregation, keeping task size bounded as the fact table grows."""
        with small_tasks(self.facts):
            return materialize(result_df)

    def joined_to(self, *dimensions: Dimension, how: str = "inner") -> DataFrame:
        """Join the facts to the given dimensions.

        Load timestamps are prefixed by table, e.g. `fact_load_dttm`. Also adds the order creation month
        (`report_period` and `month_number`) and the days to completion (`diff_order_date`).
        """
        df = self.facts.withColumnRenamed("load_dttm", "fact_load_dttm")
        for dimension in dimensions:
            dimension_df = self.dimensions[dimension].withColumnRenamed(
                "load_dttm", f"{dimension.entity}_load_dttm"
            )
            df = self.hot_ids.join(df, dimension_df, [dimension.id], how)
        return df.withColumns(
            {
                "report_period": date_to_period("order_created_date"),
                "month_number": month_number("order_created_date"),
                "diff_order_date": days_to_complete(),
            }
        )
