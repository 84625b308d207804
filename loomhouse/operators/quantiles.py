"""Exact quantiles for low-cardinality columns, such as durations in days.

Pre-aggregating to value counts reduces a group of any size to one row per distinct value. Quantiles are then
computed from cumulative counts, at half the cost of `percentile` when there are many small groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Histogram:
    """Quantile aggregates over rows that each represent `frequency` occurrences of `value`. Nulls are ignored."""

    value: str
    frequency: str

    def group(self, counts: DataFrame, key: Sequence[str]) -> GroupedData:
        """Add cumulative counts and group by `key`, so that quantiles can be computed alongside other aggregates."""
        non_null_count = F.sum(F.when(F.isnotnull(self.value), F.col(self.frequency)))
        window = Window.partitionBy(*key).orderBy(self.value)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        count_cols = {
            "_up_to": non_null_count.over(cumulative_window),
            "_in_group": non_null_count.over(full_window),
        }
        return counts.withColumns(count_cols).groupBy(*key)

    def percentile(self, percent: int) -> Column:
        """Return the smallest value whose cumulative frequency is at least `percent` percent of the total."""
        return self._first_where(F.col("_up_to") * 100 >= F.col("_in_group") * percent)

    def median(self) -> Column:
        """Return the median, averaging the two middle values when the count is even."""
        return (
            self.percentile(50)
            + self._first_where(F.col("_up_to") * 2 > F.col("_in_group"))
        ) / 2

    def _first_where(self, condition: Column) -> Column:
        return F.min(F.when(condition, F.col(self.value)))
