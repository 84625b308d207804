"""Tests for merging batches that are too large to broadcast."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from loomhouse.load import merge
from loomhouse.load.facts import FACT_STAGING, merge_facts
from loomhouse.operators.frames import create_small_df
from loomhouse.operators.upsert import effective
from loomhouse.schemas import FACTS
from loomhouse.session import settings
from tests.rows import LOAD_TIME, make_fact
from tests.support import to_multiset

RUN_TIME = datetime(2025, 1, 1)
STORED_FACTS = [
    make_fact(
        order_id,
        product_id=order_id,
        order_created_date=date(2024, 1 + order_id % 3, 1),
    )
    for order_id in range(900)
]


def facts(spark, rows, table=FACTS):
    return create_small_df(
        spark, table.ddl, [[row[name] for name in table.columns] for row in rows]
    )


@pytest.fixture
def stocked(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(FACTS, facts(spark, STORED_FACTS))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield warehouse


def test_change_detection_skips_partitions_where_probe_finds_changes(
    spark, stocked, monkeypatch
):
    compared_row_counts = []

    def effective_spy(incoming_df, stored_df, *columns):
        compared_row_counts.append(stored_df.count())
        return effective(incoming_df, stored_df, *columns)

    monkeypatch.setattr(merge, "effective", effective_spy)
    monkeypatch.setattr(merge, "PROBE_ROWS", 30, raising=False)
    # Change every January order, one February order and no March orders.
    changed_ids = {1, *range(0, 900, 3)}
    batch = [
        row | {"order_status": "done"} if row["order_id"] in changed_ids else row
        for row in STORED_FACTS
    ]
    files_before = set(stocked.read(FACTS).inputFiles())
    with stocked.transaction() as transaction:
        merge_facts(
            transaction,
            facts(spark, batch, FACT_STAGING),
            RUN_TIME,
            merge.MergePolicy(changed_only=True),
        )

    assert 600 <= sum(compared_row_counts) < 700
    expected = {
        (n, "done", RUN_TIME) if n in changed_ids else (n, "created", LOAD_TIME): 1
        for n in range(900)
    }
    assert (
        to_multiset(stocked.read(FACTS).select("order_id", "order_status", "load_dttm"))
        == expected
    )
    assert files_before & set(stocked.read(FACTS).inputFiles()) == {
        path for path in files_before if "2024-03" in path
    }


def test_merge_task_count_scales_with_data_size(spark, stocked, monkeypatch):
    monkeypatch.setattr("loomhouse.operators.sizing.TASK_BYTES", 1024)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        with stocked.transaction() as transaction:
            merge_facts(transaction, facts(spark, STORED_FACTS, FACT_STAGING), RUN_TIME)
    task_ids = {
        path.rsplit("/", 1)[1].split("-")[1]
        for path in stocked.read(FACTS).inputFiles()
    }
    assert len(task_ids) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert to_multiset(stocked.read(FACTS).select("order_id", "load_dttm")) == {
        (n, RUN_TIME): 1 for n in range(900)
    }
