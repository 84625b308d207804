"""HyperLogLog sketches for mergeable approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 buckets give a standard error of 0.8% in at most 16 KB.
LOG2_BUCKETS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate function: build an HLL sketch of the column's non-null values, for `hll_sketch_estimate`."""
    # Hash the values first: the sketch does not support dates or decimals and ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), LOG2_BUCKETS
    )
