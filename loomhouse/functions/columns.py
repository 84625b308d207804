"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true when all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return all_of(F.isnotnull(column) for column in columns)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array([F.when(condition, name) for name, condition in conditions.items()])
    )


def has_multiple_values(columns: Iterable[str]) -> Column:
    """Aggregate function: return whether a group's rows differ in these columns. Null counts as a value."""
    values = F.struct(*columns)
    return F.min(values) != F.max(values)
