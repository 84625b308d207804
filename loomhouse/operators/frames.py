"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomhouse.functions.columns import alias_columns
from loomhouse.schemas import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def replicate_rows(
    rows: DataFrame, index_col: str, num_copies: int | Column
) -> DataFrame:
    """Repeat each row `num_copies` times, numbering the copies from 0 in `index_col`. The count must be positive."""
    return rows.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(num_copies).cast("bigint") - 1))
    )


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics and return the DataFrame with an Observation that its next action populates.

    Observe after the last shuffle; in earlier stages, retried tasks can be counted more than once.
    """
    observation = Observation()
    return rows.observe(observation, *alias_columns(metrics)), observation


def create_small_df(
    spark: SparkSession, ddl: str, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from a few rows, such as log entries. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a table, this is the total size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimated_bytes(rows) <= max(threshold, 0)
