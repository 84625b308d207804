"""Distributed id and row number generation without a single-partition bottleneck.

Both operators write each row's index within its partition to a scratch table and derive the number from the
stored index, so task retries cannot produce inconsistent or duplicate numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.operators.frames import observe_metrics, create_small_df
from loomhouse.storage.scratch import ScratchSpace, materialize


def with_new_ids(
    df: DataFrame, id_col: str, last_id: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Assign each row a unique id greater than `last_id`, without a shuffle. Ids may have gaps.

    Also returns the upper bound of the allocated id range, which must be passed as `last_id` to the next call.
    """
    indexed, observation = observe_metrics(
        _with_partition_row_index(df),
        partitions=F.max("_partition") + 1,
        longest=F.max("_row"),
    )
    materialized = scratch.table(indexed)
    metrics = observation.get
    num_partitions = metrics["partitions"] or 0
    stride = metrics["longest"] or 0
    new_id = F.col("_partition") * stride + F.col("_row") + last_id
    return (
        materialized.select(new_id.alias(id_col), *df.columns),
        last_id + num_partitions * stride,
    )


def with_global_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[str | Column]
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers from 1 in the given order. Also returns the row count.

    Use a unique sort key: it makes the numbering deterministic and spreads a hot value across many partitions.
    """
    materialized = materialize(_with_partition_row_index(df.orderBy(*order_by)))
    # Only one row per shuffle partition is collected and broadcast.
    partition_sizes = dict(sorted(materialized.groupBy("_partition").count().collect()))
    *start_offsets, total_rows = accumulate(partition_sizes.values(), initial=0)
    offsets_df = create_small_df(
        df.sparkSession,
        "_partition bigint, _start bigint",
        list(zip(partition_sizes, start_offsets, strict=True)),
    )
    row_number = (F.col("_start") + F.col("_row")).alias(output_col)
    return (
        materialized.join(F.broadcast(offsets_df), "_partition").select(
            row_number, *df.columns
        ),
        total_rows,
    )


def _with_partition_row_index(df: DataFrame) -> DataFrame:
    # The lower 33 bits of this id hold the row index within the partition.
    row_index = F.monotonically_increasing_id() % (1 << 33) + 1
    return df.withColumns(
        {"_partition": F.spark_partition_id().cast("bigint"), "_row": row_index}
    )
