"""Helpers for building small synthetic corpora, plus reference implementations of shared steps."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.operators.frames import create_small_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "variant key row node bucket block host shard score spans copies kept rank metadata label size start a.b"
).split()


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names conflict with internal operator columns."""
    conflicting_columns = (
        F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return (
        create_small_df(spark, ddl, list(rows))
        .repartition(3)
        .select("*", *conflicting_columns)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    return table(spark, "vec_id bigint, embedding array<double>", rows)


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioulmnrstké", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in `range(num_nodes)`."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components


def get_min_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)
