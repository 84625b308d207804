"""Surrogate key lookup and fact table upserts for staged orders."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null, has_multiple_values
from loomhouse.functions.orders import has_created_date
from loomhouse.load.merge import (
    DEFAULT_POLICY,
    MergeCounts,
    MergePolicy,
    OnDuplicate,
    merge,
)
from loomhouse.operators.frames import fits_broadcast, union_all
from loomhouse.operators.salting import SaltedJoiner, sample_rows
from loomhouse.operators.winners import max_row_per_key
from loomhouse.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    FACT_KEY,
    FACT_VALUES,
    FACTS,
    PRODUCT,
    Dimension,
    Table,
)
from loomhouse.sources.digests import KEY_DIGESTS, ColumnHasher
from loomhouse.storage.warehouse import Transaction

FACT_STAGING = Table(
    "staged_facts", {column: FACTS.types[column] for column in FACT_KEY + FACT_VALUES}
)
_KEY_BY_DATE = ("order_created_date", "customer_id", "craftsman_id", "product_id")


def resolve_keys(
    staged: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    sample: DataFrame | None = None,
    all_known: bool = False,
    digests: ColumnHasher | None = None,
) -> DataFrame:
    """Replace the natural keys of staged rows with surrogate keys, returning one row per matching combination.

    Hot keys are detected from a sample of `staged`. Pass a separate `sample` if scanning it twice is expensive.

    Set `all_known` only if the dimensions contain every fully non-null staged key, as they do after their merge.
    If the dimension keys have no hash collisions, the joins can then use hashes and avoid shuffling text columns.
    That shuffle is also avoided if `staged` and `sample` were shortened by `digests`, which does not require `all_known`.
    """
    sample = sample_rows(staged) if sample is None else sample
    join_keys = {dimension: dimension.key for dimension in dimensions}
    if digests:
        join_keys = {dimension: (KEY_DIGESTS[dimension],) for dimension in dimensions}
        dimensions = {
            dim: _with_digest_keys(df.select(dim.id, *dim.key), digests)
            for dim, df in dimensions.items()
        }
    elif (
        all_known
        and not all(map(fits_broadcast, dimensions.values()))
        and _hashes_are_collision_free(staged, dimensions)
    ):
        join_keys = {
            dimension: (f"_{dimension.entity}_hash",) for dimension in dimensions
        }
        hashes = {
            name: _key_hash(dimension) for dimension, (name,) in join_keys.items()
        }
        staged = staged.withColumns(hashes)
        sample = sample.withColumns(hashes)
        dimensions = {
            dim: dimensions[dim].withColumn(name, hashes[name])
            for dim, (name,) in join_keys.items()
        }

    joiner = SaltedJoiner(sample, list(join_keys.values()), "order_id")
    df = staged.drop(*(dimension.id for dimension in dimensions))
    # Join products first so that their long descriptions are shuffled only once.
    for dimension in (PRODUCT, CRAFTSMAN, CUSTOMER):
        df = joiner.join(
            df,
            dimensions[dimension].select(dimension.id, *join_keys[dimension]),
            join_keys[dimension],
        )
    return df.select(*FACT_STAGING.columns)


def _with_digest_keys(lookup: DataFrame, digests: ColumnHasher) -> DataFrame:
    """Replace keys with digests. Spark overestimates digest sizes, so broadcast based on the original lookup's size."""
    hashed_lookup = digests.shorten(lookup)
    return F.broadcast(hashed_lookup) if fits_broadcast(lookup) else hashed_lookup


def _key_hash(dimension: Dimension) -> Column:
    return F.when(all_not_null(dimension.key), F.xxhash64(*dimension.key))


def _hashes_are_collision_free(
    staged: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> bool:
    """Check that key types match on both sides, so equal keys hash equally, and no dimension has a hash collision."""
    if any(
        staged.select(*dim.key).dtypes != df.select(*dim.key).dtypes
        for dim, df in dimensions.items()
    ):
        return False
    hashes = union_all(
        df.where(all_not_null(dim.key))
        .groupBy(_key_hash(dim).alias("hash"))
        .agg(has_multiple_values(dim.key).alias("shared"))
        for dim, df in dimensions.items()
    )
    return hashes.where("shared").count() == 0


def merge_facts(
    transaction: Transaction,
    resolved: DataFrame,
    run_time: datetime,
    policy: MergePolicy = DEFAULT_POLICY,
) -> MergeCounts:
    """Upsert the order fact table on its three dimension ids and created date.

    The latest version of an order is the one with the greatest completion date, then status. Rows without a created
    date cannot be matched, so they are always inserted. Only monthly partitions with updates or inserts are written.
    """
    incoming = resolved.withColumn("conflicting", F.lit(False))
    if policy.on_duplicate is OnDuplicate.LATEST:
        dated_orders = resolved.where(has_created_date())
        latest = max_row_per_key(
            dated_orders,
            FACT_KEY,
            FACT_VALUES,
            conflicting=has_multiple_values(FACT_VALUES),
        )
        incoming = latest.unionByName(incoming.where(~has_created_date()))
    return merge(
        transaction,
        FACTS,
        incoming,
        _KEY_BY_DATE,
        FACT_VALUES,
        run_time,
        policy,
        key_follows_layout=True,
    )
