"""Per-group selection: maximum row, most frequent value and top N rows.

Each operator reduces groups map-side before the shuffle, so no task has to hold an entire group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions.columns import alias_columns


def max_row_per_key(
    df: DataFrame, key: Sequence[str], ranked: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the maximum tuple of the `ranked` columns per key. Nulls sort lowest; strings sort by code point."""
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct(*ranked)).alias("_winner"), *alias_columns(aggregates))
        .select(*key, "_winner.*", *aggregates)
    )


def first_by(column: str, order_by: Column | str) -> Column:
    """Aggregate to the first non-null value of `column` by ascending `order_by`. Ties go to the smallest value."""
    return F.min(F.when(F.isnotnull(column), F.struct(order_by, column)))[column]


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `place`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task shuffles only its local top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def value_counts(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Count the values of several columns per key in one pass.

    Each output row gives the `frequency` of one value of the column named in `counted`; the other columns are null.
    """
    # Unlike grouping sets, explode preserves any existing partitioning by the key.
    column_index = F.col("_which")
    value_cols = {
        column: F.when(column_index == index, F.col(column))
        for index, column in enumerate(columns)
    }
    return (
        df.withColumn("_which", F.explode(F.lit(list(range(len(columns))))))
        .groupBy(*key, *alias_columns(value_cols), column_index)
        .agg(F.count("*").alias("frequency"), *alias_columns(aggregates))
        .select(
            *key,
            *columns,
            F.get(F.lit(list(columns)), column_index).alias("counted"),
            "frequency",
            *aggregates,
        )
    )


@dataclass(frozen=True)
class MostFrequent:
    """Aggregates over `value_counts` output that describe the mode (most frequent value) of `column`.

    Null counts as a value. Ties go to the smallest value, with nulls last.
    """

    column: str
    frequency: str = "frequency"

    def value(self) -> Column:
        return F.min(self._candidate(F.negative(self.frequency)))[self.column]

    def count(self) -> Column:
        return F.max(self.own(F.col(self.frequency)))

    def is_tied(self) -> Column:
        last_mode = F.max(self._candidate(F.col(self.frequency)))[self.column]
        return ~F.equal_null(self.value(), last_mode)

    def total(self) -> Column:
        """Return the total row count across all values."""
        return F.sum(self.own(F.col(self.frequency)))

    def own(self, expression: Column) -> Column:
        """Return `expression` for rows that hold this column's counts, and null otherwise."""
        return F.when(F.col("counted") == self.column, expression)

    def _candidate(self, sort_key: Column) -> Column:
        return self.own(F.struct(sort_key, F.isnull(self.column), self.column))
