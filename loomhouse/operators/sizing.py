"""Partition sizing that limits per-task memory when aggregating narrow rows.

Spark sizes tasks by compressed bytes. A fact row takes about ten bytes compressed but hundreds in an
aggregation's hash table, so with typical settings one task aggregates millions of rows and spills.
"""

from __future__ import annotations

import re
import threading
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from loomhouse.operators.frames import estimated_bytes, get_shuffle_partitions
from loomhouse.session import settings

TASK_BYTES = 8 << 20
# Capped because size estimates for joins can be far too high. A higher session setting still takes precedence.
MAX_PARTITIONS = 10_000
_PARTITION_SIZE_CONFIGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_config_stacks: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


@contextmanager
def small_tasks(table: DataFrame, *others: DataFrame) -> Iterator[None]:
    """Temporarily cap the partition size so that larger inputs produce more tasks rather than larger ones.

    Contexts may overlap across threads. The session configuration is restored when the last one exits.
    """
    spark = table.sparkSession
    num_partitions = min(
        2 * sum(map(estimated_bytes, (table, *others))) // TASK_BYTES, MAX_PARTITIONS
    )
    with _lock:
        overrides = {
            name: str(min(_parse_bytes(spark.conf.get(name)), TASK_BYTES))
            for name in _PARTITION_SIZE_CONFIGS
        }
        overrides["spark.sql.shuffle.partitions"] = str(
            max(get_shuffle_partitions(table), num_partitions)
        )
        _config_stacks[spark].enter_context(settings(spark, overrides))
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _config_stacks.pop(spark).close()


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
