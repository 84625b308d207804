"""Text expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def digest(columns: Iterable[str]) -> Column:
    """Return a SHA-256 hash to use in place of the full column values in a shuffle or an index.

    Some values are seller-supplied, so the hash must resist deliberate collisions. Column names are included
    in the hash input.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
