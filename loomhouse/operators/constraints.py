"""Table constraints that Parquet does not enforce: not null, decimal precision and uniqueness."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from loomhouse.functions.columns import any_of
from loomhouse.schemas import Table

VIOLATIONS_TYPE = "array<struct<column_name:string,violation:string>>"
_MAX_ERROR_EXAMPLES = 5


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key that must be unique."""


@dataclass(frozen=True)
class RowConstraints:
    """Row-level checks for nulls outside the `nullable` columns and for decimal overflow."""

    table: Table
    nullable: Collection[str] = ()

    def are_broken(self) -> Column:
        return any_of(self._checks().values()).eqNullSafe(True)

    def violations(self) -> Column:
        """Return an array of (column_name, violation), empty for valid rows. A violation is 'null' or 'overflow'."""
        violation_structs = [
            F.when(is_violated, F.struct(*map(F.lit, violation)))
            for violation, is_violated in self._checks().items()
        ]
        return F.array_compact(F.array(violation_structs)).cast(VIOLATIONS_TYPE)

    def _checks(self) -> dict[tuple[str, str], Column]:
        checks = {}
        for field in StructType.fromDDL(self.table.ddl):
            if field.name not in self.nullable:
                checks[field.name, "null"] = F.isnull(field.name)
            if isinstance(field.dataType, DecimalType):
                limit = 10 ** (field.dataType.precision - field.dataType.scale)
                checks[field.name, "overflow"] = F.abs(field.name) >= limit
        return checks


def require_unique(df: DataFrame, key: Sequence[str], dataset_name: str) -> None:
    """Raise DuplicateKeyError with a few example keys if `key` is not unique."""
    duplicates = (
        df.groupBy(*key)
        .count()
        .where(F.col("count") > 1)
        .orderBy(*key)
        .take(_MAX_ERROR_EXAMPLES)
    )
    if duplicates:
        examples = "; ".join(
            f"{tuple(row)[:-1]} in {row['count']} rows" for row in duplicates
        )
        raise DuplicateKeyError(
            f"{dataset_name}: ({', '.join(key)}) is not unique, for example {examples}"
        )
