"""Write a stream to a warehouse with exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loomhouse.storage.warehouse import Snapshot, Transaction, Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Spark replays any batch whose completion was not checkpointed. The batch id is committed atomically with
    the batch's writes, so replays are detected and skipped.
    """

    name: str
    stream: DataFrame
    apply_batch: Callable[[DataFrame, Transaction], None]
    output_mode: str = "append"
    # Set this when state is small; otherwise each of the session's shuffle partitions commits a state file per batch.
    state_partitions: int | None = None

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "5 minutes"). If unset, process available data and stop."""
        checkpoint = f"{warehouse.root}/_streams/{self.name}"
        if warehouse.snapshot().has_finished(self.name) and not warehouse.files.exists(
            checkpoint
        ):
            raise RuntimeError(
                f"{checkpoint} is gone; new batches would be mistaken for published ones"
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if warehouse.snapshot().has_finished(self.name, batch_id):
                # A replayed batch must still be evaluated for the state store to advance.
                batch.write.format("noop").mode("append").save()
                return
            with warehouse.transaction() as transaction:
                self.apply_batch(batch, transaction)
                transaction.mark_finished(self.name, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        with _override_shuffle_partitions(
            self.stream.sparkSession, self.state_partitions
        ):
            return writer.start(checkpointLocation=checkpoint)

    def catch_up(self, warehouse: Warehouse) -> Snapshot:
        """Process all available data, stop, and return the resulting snapshot."""
        self.start(warehouse).awaitTermination()
        return warehouse.snapshot()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the number of shuffle partitions.

    A streaming query copies the session config at startup, so the override is only needed while it starts.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    if partitions is None or original_partitions == str(partitions):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
