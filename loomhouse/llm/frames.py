"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.llm.arrays import SLICE_BYTES, iter_slices
from loomhouse.operators.joins import splittable_join
from loomhouse.session import settings
from loomhouse.storage.scratch import ScratchSpace

_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class CompressedScratch(ScratchSpace):
    """Scratch space for corpus-sized tables that uses zstd compression and cleans up upstream shuffle files."""

    def table(self, rows: DataFrame) -> DataFrame:
        with settings(rows.sparkSession, _LOW_DISK_CONF):
            return super().table(rows)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    text_column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to Arrow batch slices of whole rows, each with about `size` bytes in `text_column`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[text_column], size):
                yield func(batch[row_slice])

    return rows.mapInArrow(process_batches, schema)


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and replace malformed UTF-8 so that Python can decode the column."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def long_id(column: str = "doc_id") -> Column:
    return F.col(column).cast("bigint").alias(column)


def text_variant() -> Column:
    """Return a text hash that distinguishes documents with a duplicate or null `doc_id` but different text."""
    return F.xxhash64("text").alias("variant")


def select_documents(
    docs: DataFrame, doc_keys: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `doc_id` and `variant` in `doc_keys`."""
    # A struct key makes the join null-safe and lets deduplication and the join share one shuffle of the texts.
    keyed_docs = docs.select(
        F.struct(long_id(), text_variant(), *also_by).alias("key"),
        F.struct("*").alias("row"),
    )
    join_keys = doc_keys.select(F.struct("doc_id", "variant", *also_by).alias("key"))
    return keyed_docs.dropDuplicates(["key"]).join(join_keys, "key").select("row.*")


def min_per_component(nodes: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Return each `node` with its component's minimum `column` value as `least`. Unlabelled nodes are singletons."""
    labelled = with_component(nodes.select("node", column), labels)
    min_values = labelled.groupBy("component").agg(F.min(column).alias("least"))
    return splittable_join(labelled, min_values, ["component"]).select("node", "least")


def with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node id if it has no label."""
    labelled = splittable_join(rows, labels, ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))
