"""Sketch-based data profiling that scans a table without shuffling its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.sketches import distinct_sketch
from loomhouse.schemas import Table

_PROFILE_TYPE = (
    "struct<table_name:string, column_name:string, row_count:bigint, null_count:bigint,"
    " blank_count:bigint, max_length:int, distinct_values:bigint>"
)


def profile_columns(table: Table, df: DataFrame) -> DataFrame:
    """Return each column's exact null and blank counts, maximum string length and approximate distinct count."""
    return df.select(
        F.inline(F.array([_profile_column(table, column) for column in table.columns]))
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the IDs that account for at least `min_share` of the rows in each ID column, with exact counts.

    The first pass finds at most 2 / `min_share` candidates per column, with no false negatives. The second pass
    counts only those candidates.
    """
    total_rows = df.count()
    candidates = df.freqItems(list(columns), min_share / 2).first()
    candidate_columns = [
        F.when(F.col(column).isin(candidate_ids), F.col(column)).alias(column)
        for column, candidate_ids in zip(columns, candidates, strict=True)
    ]
    return (
        df.select(candidate_columns)
        .unpivot([], list(columns), "column_name", "id")
        .where(F.isnotnull("id"))
        .groupBy("column_name", "id")
        .agg(
            F.count("*").alias("estimated_orders"),
            F.lit(total_rows).cast("bigint").alias("total_orders"),
        )
        .where(F.try_divide("estimated_orders", "total_orders") >= min_share)
    )


def _profile_column(table: Table, column: str) -> Column:
    blank_count = max_length = F.lit(None)
    if table.types[column] == "string":
        blank_count = F.count_if(F.trim(column) == "")
        max_length = F.max(F.length(column))
    null_count = F.count_if(F.isnull(column))
    distinct_count = F.hll_sketch_estimate(distinct_sketch(column))
    profile = F.struct(
        F.lit(table.name),
        F.lit(column),
        F.count("*"),
        null_count,
        blank_count,
        max_length,
        distinct_count,
    )
    return profile.cast(_PROFILE_TYPE)
