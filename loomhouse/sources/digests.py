"""Compact hash digests of order text columns, for steps that need only equality comparisons."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, DIMENSIONS

KEY_DIGESTS = {dimension: f"{dimension.entity}_key" for dimension in DIMENSIONS}
_DIGEST_INPUTS = {name: dimension.key for dimension, name in KEY_DIGESTS.items()} | {
    f"{dimension.entity}_details": dimension.values
    for dimension in (CRAFTSMAN, CUSTOMER)
}


class ColumnHasher:
    """Replaces each natural key, and each person's address and birthday, with a keyed SHA-256 truncated to 128 bits.

    Each instance generates its own secret, which prevents crafted collisions. The probability of an accidental
    collision among ten billion distinct values is below 1e-18. Digests are comparable only within one instance.
    """

    def __init__(self) -> None:
        self._secret = secrets.token_urlsafe(16)

    def shorten(self, df: DataFrame) -> DataFrame:
        """Replace natural keys and personal details with digests. `df` must have the declared column types.

        Rows with a null in a natural key can never match and are dropped.
        """
        digest_inputs = _get_available_digests(df.columns)
        for name in KEY_DIGESTS.values():
            if name in digest_inputs:
                df = df.where(all_not_null(digest_inputs[name]))
        digests = {
            name: self._digest(columns) for name, columns in digest_inputs.items()
        }
        return df.withColumns(digests).select(self.columns(df.columns))

    @staticmethod
    def columns(columns: Collection[str]) -> list[str]:
        """Return the column names that `shorten` outputs for the given input columns."""
        digest_inputs = _get_available_digests(columns)
        return [
            *(
                name
                for name in columns
                if not any(name in inputs for inputs in digest_inputs.values())
            ),
            *digest_inputs,
        ]

    def _digest(self, columns: Sequence[str]) -> Column:
        # Length prefixes make column boundaries unambiguous and distinguish null from the empty string.
        values = (F.col(name).cast("string") for name in columns)
        parts = (
            part
            for value in values
            for part in (
                F.coalesce(F.octet_length(value), F.lit(-1)).cast("string"),
                value,
            )
        )
        hex_digest = F.sha2(F.concat_ws(":", F.lit(self._secret), *parts), 256)
        # Make the result non-nullable, otherwise each join would recompute the digest just for its null check.
        return F.coalesce(F.unhex(F.substring(hex_digest, 1, 32)), F.lit(b""))


def _get_available_digests(columns: Collection[str]) -> dict[str, tuple[str, ...]]:
    return {
        name: inputs
        for name, inputs in _DIGEST_INPUTS.items()
        if set(inputs) <= set(columns)
    }
