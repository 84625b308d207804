"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import alias_columns, all_of, all_not_null
from loomhouse.operators.frames import get_shuffle_partitions

# After broadcasting this many of the largest groups, any other group either has at most 0.1% of the rows
# or is too small to cause skew.
MAX_HOT_GROUPS = 1000
HOT_GROUP_MIN_ROWS = 200
# Ids are pushed down as an IN filter up to the first limit, and broadcast up to the second (about 50 MB).
MAX_IN_LIST_IDS = 1000
MAX_BROADCAST_IDS = 2_000_000

IdPrefilter = Callable[[DataFrame], DataFrame]


def build_id_prefilter(ids: DataFrame, num_ids: int) -> IdPrefilter:
    """Build a cheap prefilter that restricts a DataFrame to the given ids before any shuffle.

    A short id list also enables data skipping on sorted files. With too many ids the filter is a no-op, so it
    must be followed by a join.
    """
    (id_col,) = ids.columns
    if num_ids <= MAX_IN_LIST_IDS:
        in_id_list = F.col(id_col).isin([value for (value,) in ids.collect()])
        return lambda rows: rows.where(in_id_list)
    if num_ids <= MAX_BROADCAST_IDS:
        return lambda rows: rows.join(F.broadcast(ids), id_col, "left_semi")
    return lambda rows: rows


def null_safe_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str,
    shuffle_by: str | None = None,
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, semi and anti joins.

    `shuffle_by` names a key column with few rows per value, such as the customer in a monthly report.
    Partitioning by it alone co-locates those rows, so their repeated strings compress well in the shuffle.
    """
    aliases = {column: f"_other_{column}" for column in key}
    condition = all_of(F.equal_null(column, alias) for column, alias in aliases.items())
    if shuffle_by:
        # Express the other comparisons as a sum so that Spark does not use them as shuffle keys.
        mismatch_count = sum(
            (~F.equal_null(column, alias)).cast("int")
            for column, alias in aliases.items()
        )
        condition = F.equal_null(shuffle_by, aliases[shuffle_by]) & (
            mismatch_count == 0
        )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def splittable_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which adaptive query execution (AQE) can always split the hot keys of `rows`.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Grouping the lookup by the key, or grouping by the key after the join,
    silently sends an entire hot key to one task. Null-safe equality partitions by different expressions,
    which avoids both cases. Null keys still never match, because they are filtered out of the lookup first.
    """
    return null_safe_join(rows, lookup.where(all_not_null(key)), key, how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, tile_rows: int
) -> DataFrame:
    """Perform a many-to-many equi-join that distributes each large key's output across many tasks.

    AQE only considers the size of a join's input. Each key's left rows are hashed on `spread_by` into
    tiles of about `tile_rows` rows, and its right rows are replicated to every tile.
    """
    large_keys = (
        left.groupBy(key)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_tiles"))
        .where(F.col("_tiles") > 1)
    )
    num_tiles = F.coalesce("_tiles", F.lit(1))
    left, right = (
        splittable_join(side, large_keys, [key], "left") for side in (left, right)
    )
    left = left.withColumn("_tile", F.pmod(F.xxhash64(spread_by), num_tiles)).drop(
        "_tiles"
    )
    right = right.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).drop("_tiles")
    # An explicit partition count stops AQE from coalescing the tiles based on their small input size.
    left, right = (
        side.repartition(get_shuffle_partitions(side), key, "_tile")
        for side in (left, right)
    )
    return left.join(right, [key, "_tile"]).drop("_tile")


def with_group_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    spread_by: str,
    aggregates: Mapping[str, Column],
    summarised: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group to one task, as a window would.

    Aggregates for the largest groups are broadcast, and their rows are salted on `spread_by` to avoid skewing
    the shuffle join used for all other groups. Null is treated as a regular key value.
    `rows` is read twice, unless `summarised` provides the same rows in a form that is cheaper to aggregate.
    """
    group_aggregates = (
        (rows if summarised is None else summarised)
        .groupBy(*key)
        .agg(F.count("*").alias("_rows"), *alias_columns(aggregates))
    )
    hot_groups = (
        group_aggregates.where(F.col("_rows") >= HOT_GROUP_MIN_ROWS)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_GROUPS)
    )
    hot_aggregates = F.broadcast(
        hot_groups.select(*key, F.struct(*aggregates).alias("_hot"))
    )
    salt = F.when(F.isnull("_hot"), 0).otherwise(F.xxhash64(spread_by))
    salted = null_safe_join(rows, hot_aggregates, key, "left").withColumn("_salt", salt)
    joined = null_safe_join(
        salted, group_aggregates.withColumn("_salt", F.lit(0)), [*key, "_salt"], "left"
    )
    aggregate_cols = {name: F.coalesce(f"_hot.{name}", name) for name in aggregates}
    return joined.select(*rows.columns, *alias_columns(aggregate_cols))
