"""Post-load checks of the star schema's key constraints and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null
from loomhouse.operators.frames import union_all
from loomhouse.schemas import FACT_KEY, FACTS, Dimension, Table
from loomhouse.sources.star import StarSchema


def check_star_integrity(star: StarSchema) -> DataFrame:
    """Return a row per table and check: null keys, duplicate keys, unused dimension rows and broken foreign keys."""
    checks = [_check_keys(FACTS, star.facts, FACT_KEY)]
    for dimension, dimension_df in star.dimensions.items():
        checks.append(_check_keys(dimension.table, dimension_df, dimension.key))
        checks.append(_check_foreign_keys(star.facts, dimension, dimension_df))
    return union_all(checks)


def _check_keys(table: Table, df: DataFrame, key: Sequence[str]) -> DataFrame:
    row_count = F.col("count")
    key_not_null = all_not_null(key)
    return _run_checks(
        df.groupBy(*key).count(),
        _build_check(
            table,
            "null_key",
            checked=row_count,
            failed=F.when(~key_not_null, row_count),
        ),
        _build_check(
            table,
            "repeated_key",
            checked=row_count,
            failed=F.when(key_not_null, row_count - 1),
        ),
    )


def _check_foreign_keys(
    facts: DataFrame, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    fact_count = F.col("count")
    dim_count = F.col("held")
    dimension_ids = dimension_df.select(dimension.id, F.lit(1).alias("held"))
    return _run_checks(
        facts.groupBy(dimension.id).count().join(dimension_ids, dimension.id, "full"),
        _build_check(
            dimension.table,
            "unused",
            checked=dim_count,
            failed=F.when(F.isnull(fact_count), dim_count),
        ),
        _build_check(
            FACTS,
            f"missing_{dimension.entity}",
            checked=fact_count,
            failed=F.when(F.isnull(dim_count), fact_count),
        ),
    )


def _build_check(table: Table, name: str, checked: Column, failed: Column) -> Column:
    return F.struct(
        F.lit(table.name),
        F.lit(name),
        F.zeroifnull(F.sum(checked)),
        F.zeroifnull(F.sum(failed)),
    )


def _run_checks(df: DataFrame, *checks: Column) -> DataFrame:
    results = df.select(F.inline(F.array(*checks)))
    return results.toDF("table_name", "check_name", "checked_rows", "failed_rows")
