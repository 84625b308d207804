"""Validate and deduplicate embeddings."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.llm.arrays import flatten_lists
from loomhouse.llm.frames import long_id
from loomhouse.operators.numbering import with_global_row_numbers


def is_valid_vector(column: str = "embedding") -> Column:
    """Check that a vector is not null, empty or zero, and that all its components are finite."""
    all_finite = F.forall(column, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        all_finite & F.exists(column, lambda value: value != 0), F.lit(False)
    )


def deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per distinct valid `embedding`, along with the row count.

    Each row has the vector's `dimensions`, occurrence count (`copies`) and minimum id (`least_id`). `node`
    numbers the rows from 1 in deterministic hash order, so `node % n` gives balanced, pseudorandom groups.
    """
    distinct = (
        vectors.where(is_valid_vector())
        .select(long_id("vec_id"), "embedding")
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("dimensions", F.size("embedding"))
    )
    return with_global_row_numbers(
        distinct, "node", [F.xxhash64("embedding"), "embedding"]
    )


def to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    values, lengths = flatten_lists(embeddings)
    return values.to_numpy().astype(np.float64).reshape(len(lengths), -1)
