"""Salted joins between a large, skewed table and its lookup tables.

Adaptive query execution (AQE) splits a hot key only once it reaches hundreds of megabytes, and only with the
right configuration. Joins that process every order therefore detect and salt their hot keys
explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_of, all_not_null
from loomhouse.operators.frames import fits_broadcast, get_shuffle_partitions
from loomhouse.operators.joins import splittable_join

# Sampling only determines which keys are salted. Every row is still joined, so results are unaffected.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 10
MAX_HOT_KEYS = 500


def sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(SAMPLE_FRACTION, seed=0)


class SaltedJoiner:
    """Joins the sampled table, or a DataFrame derived from it, on any of `join_keys`, salting hot values.

    A key value is hot if it has at least half the rows of an average shuffle partition. The sample is read
    once, and only when a join first encounters a lookup that is too large to broadcast.
    """

    def __init__(
        self, sample: DataFrame, join_keys: Sequence[Sequence[str]], spread_by: str
    ) -> None:
        self._sample = sample
        self._keys = [tuple(key) for key in join_keys]
        self._spread_by = spread_by

    def join(
        self, df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform an inner or left equi-join, salting hot keys with a hash of the `spread_by` column.

        Only lookup rows with hot keys are replicated, once per salt. Key types must match on both sides.
        """
        if fits_broadcast(lookup):
            return df.join(lookup, list(key), how)
        if (
            df.isStreaming
            or fits_broadcast(lookup.select(*key))
            or not self.any_in(key)
        ):
            return splittable_join(df, lookup, key, how)
        left, right = self.salted(df, lookup, key)

        # Shuffling and sorting on one hash is fast, and Spark need not store it. Keys are still compared exactly.
        aliases = {column: f"_lookup_{column}" for column in (*key, "_salt")}
        keys_match = all_of(
            F.col(column) == F.col(alias) for column, alias in aliases.items()
        )
        condition = (
            F.xxhash64(*aliases) == F.xxhash64(*aliases.values())
        ) & F.coalesce(keys_match, F.lit(False))
        return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
            "_salt", *aliases.values()
        )

    def salted(
        self, df: DataFrame, lookup: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return both sides with a `_salt` column to add to the join key. Identical rows get the same salt."""
        if df.select(*key).dtypes != lookup.select(*key).dtypes:
            raise TypeError(
                f"the two sides of a salted join differ in the type of ({', '.join(key)})"
            )
        num_salts = (
            F.when(self.is_hot(key), get_shuffle_partitions(df))
            .otherwise(1)
            .cast("bigint")
        )
        return (
            df.withColumn("_salt", F.pmod(F.xxhash64(self._spread_by), num_salts)),
            lookup.where(all_not_null(key)).withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            ),
        )

    def any_in(self, key: Sequence[str]) -> bool:
        return bool(self._hashes[tuple(key)])

    def is_hot(self, key: Sequence[str]) -> Column:
        """Return whether the row's key value is hot. The result is never null."""
        return F.xxhash64(*key).isin(self._hashes[tuple(key)])

    @cached_property
    def _hashes(self) -> dict[tuple[str, ...], list[int]]:
        """Map each join key to the hashes of its hot values."""
        hashes = F.array([F.xxhash64(*key) for key in self._keys])
        sampled_hashes = self._sample.select(F.posexplode(hashes).alias("key", "hash"))
        # The subtotal rows, where the hash is null, give the total sample size.
        counts = sampled_hashes.groupingSets(
            [["key", "hash"], ["key"]], "key", "hash"
        ).count()
        frequent_hashes = counts.where(F.col("count") >= MIN_SAMPLE_COUNT)
        top_counts = frequent_hashes.orderBy(F.desc("count")).take(
            MAX_HOT_KEYS + len(self._keys)
        )
        sample_size = max((count for _, _, count in top_counts), default=0)
        hot_threshold = sample_size / (2 * get_shuffle_partitions(self._sample))
        hot_hashes = {key: [] for key in self._keys}
        for key_index, hash_value, count in top_counts:
            if hash_value is not None and count >= hot_threshold:
                hot_hashes[self._keys[key_index]].append(hash_value)
        return hot_hashes
