"""Streaming jobs produce the same tables regardless of arrival order, batch boundaries and crashes."""

from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from loomhouse.load.adoption import adopt_star
from loomhouse.registry import STREAMS
from loomhouse.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    FACTS,
    PRODUCT,
    S1_WIDE,
    S2_LISTINGS,
    S2_ORDERS,
)
from loomhouse.session import settings
from loomhouse.sources.extracts import ORDER_SYSTEMS
from loomhouse.sources.tables import TableFolder
from loomhouse.statements import statement
from loomhouse.storage.warehouse import Snapshot, Warehouse
from loomhouse.streaming import facts, orders
from tests.awkward import generate_edge_case_tables
from tests.rows import craftsman, customer, make_fact, product, make_wide_order
from tests.support import assert_matches_sql, to_multiset, write_tables

ORDER_TABLES = [system.orders for system in ORDER_SYSTEMS]
# Stream name -> (streaming input tables, output table, SQL statement that gives the expected output).
CASES = {
    "staging": (ORDER_TABLES, orders.STREAMED_ORDERS, "stream_consolidate_sources"),
    "listing_join": (
        [S2_ORDERS, S2_LISTINGS],
        orders.LISTED_ORDERS,
        "stream_order_listing_join",
    ),
    "order_states": (ORDER_TABLES, orders.ORDER_STATES, "stream_order_state"),
    "monthly_measures": ([FACTS], facts.MONTHLY_MEASURES, "stream_customer_report"),
    "load_monitor": ([FACTS], facts.HOURLY_LOADS, "stream_load_monitor"),
    "category_demand": ([FACTS], facts.CATEGORY_DEMAND, "stream_category_demand"),
    "milestones": ([FACTS], facts.MILESTONES, "stream_spend_milestones"),
}


class CrashingWarehouse(Warehouse):
    """Fails its first transaction just before it is published, and its second just after."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self._attempts = count()

    @contextmanager
    def transaction(self):
        with super().transaction() as transaction:
            yield transaction
            if next(self._attempts) == 0:
                raise OSError("crashed before publishing")
        raise OSError("crashed after publishing")


@pytest.mark.parametrize("name", CASES)
def test_processes_rows_exactly_once_despite_out_of_order_data_and_crashes(
    spark, tmp_path, warehouse, name
):
    streaming_tables, output_table, statement_name = CASES[name]
    tables = generate_edge_case_tables()
    input_dir = tmp_path / "arriving"
    for table in streaming_tables:
        random.Random(4).shuffle(tables[table])
    write_tables(
        input_dir,
        {
            table: rows
            for table, rows in tables.items()
            if table not in streaming_tables
        },
    )
    job = STREAMS[name](TableFolder(spark, str(input_dir)))

    write_tables(input_dir, {table: tables[table][0::3] for table in streaming_tables})
    job.catch_up(warehouse)

    write_tables(input_dir, {table: tables[table][1::3] for table in streaming_tables})
    crashing_warehouse = CrashingWarehouse(warehouse)
    for crash_point in ("before", "after"):
        with pytest.raises(StreamingQueryException, match=f"crashed {crash_point}"):
            job.catch_up(crashing_warehouse)

    write_tables(input_dir, {table: tables[table][2::3] for table in streaming_tables})
    snapshot = job.catch_up(warehouse)
    assert snapshot.manifest.version == 3
    assert_matches_sql(
        snapshot.read(output_table).drop("row_digest"),
        str(input_dir),
        statement(statement_name),
    )


@pytest.mark.parametrize(
    "name",
    ["staging", "listing_join", "customer_upsert", "monthly_measures", "milestones"],
)
def test_single_row_batch_avoids_full_state_scan_and_rewrite(
    spark, tmp_path, warehouse, monkeypatch, name
):
    def make_order(index: int, **overrides) -> dict:
        created_date = date(2023 + index % 24 // 12, index % 12 + 1, 1)
        completed_order = make_wide_order(
            index, buyer=index, order_status="done", order_created_date=created_date
        )
        return completed_order | product(index, "600") | overrides

    def count_rows(segments) -> int:
        return sum(segment.amendments or segment.rows for segment in segments)

    streaming_tables = (S1_WIDE, S2_ORDERS, S2_LISTINGS, FACTS)
    tables = dict.fromkeys(
        (*streaming_tables, CUSTOMER.table, PRODUCT.table),
        list(map(make_order, range(1000))),
    )
    job = STREAMS[name](
        TableFolder(
            spark,
            write_tables(tmp_path / "in", tables | {CRAFTSMAN.table: [craftsman(1)]}),
        )
    )
    segments_before = set().union(*job.catch_up(warehouse).manifest.segments.values())

    scanned_segments = set()
    original_scan = Snapshot._scan
    monkeypatch.setattr(
        Snapshot,
        "_scan",
        lambda *args: scanned_segments.update(args[-1]) or original_scan(*args),
    )
    write_tables(
        tmp_path / "in",
        dict.fromkeys(
            streaming_tables, [make_order(7, order_id=5000, customer_address="new")]
        ),
    )
    segments_after = set().union(*job.catch_up(warehouse).manifest.segments.values())
    assert (
        0
        < count_rows(scanned_segments & segments_before)
        < count_rows(segments_before) / 10
    )
    assert (
        0
        < count_rows(segments_after - segments_before)
        < count_rows(segments_before) / 20
    )


def test_late_arriving_order_does_not_overwrite_newer_address(
    spark, tmp_path, warehouse
):
    def make_order(customer_id: int, day: int, address: str) -> dict:
        return make_wide_order(
            day,
            customer_id,
            order_created_date=date(2024, 5, day),
            customer_address=address,
        )

    def get_values_by_customer_name(column: str) -> dict:
        return dict(
            warehouse.read(CUSTOMER.table).select("customer_name", column).collect()
        )

    first_batch = [
        make_order(1, 20, "newest"),
        make_order(2, 10, "older"),
        make_wide_order(9, customer_email=None),
    ]
    tables = {CUSTOMER.table: [customer(1)], S1_WIDE: first_batch}
    folder = TableFolder(spark, write_tables(tmp_path / "in", tables))
    adopt_star(warehouse, folder, [CUSTOMER.table])
    job = orders.customer_upsert_job(folder)
    job.catch_up(warehouse)
    original_ids = get_values_by_customer_name("customer_id")

    write_tables(
        tmp_path / "in",
        {S1_WIDE: [make_order(1, 5, "older"), make_order(2, 15, "newest")]},
    )
    job.catch_up(warehouse)
    assert get_values_by_customer_name("customer_address") == {
        "customer 1": "newest",
        "customer 2": "newest",
    }
    assert get_values_by_customer_name("customer_id") == original_ids
    assert to_multiset(
        warehouse.read(orders.ORDERS_WITHOUT_CUSTOMER_KEY).select("order_id")
    ) == {(9,): 1}


def test_running_stream_picks_up_products_added_after_start(spark, tmp_path, warehouse):
    input_dir = write_tables(
        tmp_path / "in", {PRODUCT.table: [product(1)], FACTS: [make_fact(1)]}
    )
    query = facts.category_demand_job(TableFolder(spark, input_dir), days=1).start(
        warehouse, "1 second"
    )
    try:
        query.processAllAvailable()
        write_tables(
            tmp_path / "in",
            {PRODUCT.table: [product(2)], FACTS: [make_fact(2, product_id=2)]},
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(facts.CATEGORY_DEMAND).first().count_order == 2


def test_load_monitor_limits_state_partitions_without_changing_session_config(
    spark, sample_dir, warehouse
):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        query = facts.load_monitor_job(TableFolder(spark, sample_dir)).start(warehouse)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 8


def test_start_fails_when_checkpoint_for_published_batches_is_missing(
    spark, empty_dir, warehouse
):
    job = facts.load_monitor_job(TableFolder(spark, empty_dir))
    with warehouse.transaction() as transaction:
        transaction.mark_finished(job.name, 5)
    with pytest.raises(RuntimeError, match="is gone"):
        job.start(warehouse)
