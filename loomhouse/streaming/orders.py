"""Streaming jobs that ingest data from the source order systems."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null
from loomhouse.functions.orders import status_rank
from loomhouse.functions.text import digest
from loomhouse.load.dimensions import merge_dimension
from loomhouse.operators.frames import union_all
from loomhouse.operators.winners import max_row_per_key
from loomhouse.schemas import (
    CREATED_MONTH_PARTITION_EXPR,
    CUSTOMER,
    ORDER_STATE_COLUMNS,
    S1_WIDE,
    S2_LISTINGS,
    S2_ORDERS,
    WIDE_COLUMNS,
    Table,
    bucket_partition_expr,
)
from loomhouse.session import run_concurrently
from loomhouse.sources.extracts import (
    ORDER_SYSTEMS,
    S2_LISTING,
    read_extracts,
    wide_rows,
)
from loomhouse.sources.tables import StreamingTableSource
from loomhouse.storage.warehouse import Transaction
from loomhouse.streaming.job import StreamJob


def _get_wide_column_types(*columns: str) -> dict[str, str]:
    return {column: WIDE_COLUMNS[column] for column in columns}


STREAMED_ORDERS = Table(
    "streamed_orders",
    WIDE_COLUMNS | {"row_digest": "binary"},
    CREATED_MONTH_PARTITION_EXPR,
)

SEEN_ORDERS = Table(
    "s2_seen_orders",
    _get_wide_column_types(
        "order_id", "order_created_date", "order_status", "customer_id", *S2_LISTING.key
    ),
    partition_by=bucket_partition_expr(*S2_LISTING.key),
)
SEEN_LISTINGS = Table(
    "s2_seen_listings",
    _get_wide_column_types(
        *S2_LISTING.key,
        "craftsman_email",
        "product_name",
        "product_type",
        "product_price",
    ),
    partition_by=bucket_partition_expr(*S2_LISTING.key),
)
LISTED_ORDERS = Table("s2_listed_orders", SEEN_ORDERS.types | SEEN_LISTINGS.types)

_CUSTOMER_VERSION_COLUMNS = ("order_created_date", *CUSTOMER.values)
CUSTOMER_VERSIONS = Table(
    "newest_customer_versions",
    _get_wide_column_types(*CUSTOMER.key, *_CUSTOMER_VERSION_COLUMNS),
    partition_by=bucket_partition_expr(*CUSTOMER.key),
    key=CUSTOMER.key,
)
# Bucket the dimension like CUSTOMER_VERSIONS so each batch reads only the buckets containing its keys.
_BUCKETED_CUSTOMER = replace(
    CUSTOMER,
    table=replace(CUSTOMER.table, partition_by=bucket_partition_expr(*CUSTOMER.key)),
)
ORDERS_WITHOUT_CUSTOMER_KEY = Table("orders_without_customer_key", WIDE_COLUMNS)

ORDER_STATES = Table(
    "order_states",
    {
        "source": "string",
        "order_id": "bigint",
        "stage": "int",
        **ORDER_STATE_COLUMNS,
        "rows_seen": "bigint",
    },
    # Source order ids are sequential, so a batch spans only a few ranges of about a million ids. The modulo
    # bounds the number of partitions regardless of the id values.
    partition_by="concat(source, '-', pmod(shiftright(order_id, 20), 256))",
)


def staging_job(feeds: StreamingTableSource) -> StreamJob:
    """Build a job that stages wide rows, deduplicated across all sources however late the duplicates arrive.

    Lookup tables are read as of the start of the stream.
    """

    def append_deduplicated(batch: DataFrame, transaction: Transaction) -> None:
        is_initial_load = not transaction.row_count(STREAMED_ORDERS)
        if is_initial_load:
            # The initial backlog is the largest batch. One shuffle both co-locates duplicates and clusters by month.
            batch = batch.repartitionByRange("order_created_date", "order_id")
        rows = batch.distinct().withColumn("row_digest", digest(WIDE_COLUMNS))
        if not is_initial_load:
            # Read stored digests only for the batch's months. A small batch is broadcast, so they are not shuffled.
            rows = transaction.scratch.table(rows)
            duplicates = transaction.read(STREAMED_ORDERS, near=rows).join(
                rows, "row_digest", "left_semi"
            )
            rows = rows.join(duplicates, "row_digest", "left_anti")
        transaction.append(STREAMED_ORDERS, rows, arranged=is_initial_load)

    extracts = read_extracts(feeds, read_orders=feeds.stream)
    return StreamJob("staging", wide_rows(extracts).drop("source"), append_deduplicated)


def listing_join_job(feeds: StreamingTableSource) -> StreamJob:
    """Build a job that joins orders to listings, emitting each match once regardless of arrival order or delay.

    A native stream-stream join would keep all orders for a popular listing in one state partition indefinitely.
    """
    join_key = list(S2_LISTING.key)
    is_order = F.col("is_order")

    def append_matches(batch: DataFrame, transaction: Transaction) -> None:
        run_concurrently(
            transaction.spark,
            lambda: transaction.append(
                SEEN_ORDERS, batch.where(is_order).select(SEEN_ORDERS.columns)
            ),
            lambda: transaction.append(
                SEEN_LISTINGS, batch.where(~is_order).select(SEEN_LISTINGS.columns)
            ),
        )
        new_orders, new_listings = map(
            transaction.last_written, (SEEN_ORDERS, SEEN_LISTINGS)
        )
        new_order_matches = new_orders.join(
            transaction.read(SEEN_LISTINGS, near=new_orders), join_key
        )
        prior_order_matches = transaction.base.read(
            SEEN_ORDERS, near=new_listings
        ).join(new_listings, join_key)
        transaction.append(
            LISTED_ORDERS, new_order_matches.unionByName(prior_order_matches)
        )

    orders = feeds.stream(S2_ORDERS).select(
        *SEEN_ORDERS.columns, F.lit(True).alias("is_order")
    )
    listings = feeds.stream(S2_LISTINGS).select(
        *SEEN_LISTINGS.columns, F.lit(False).alias("is_order")
    )
    return StreamJob(
        "listing_join",
        orders.unionByName(listings, allowMissingColumns=True),
        append_matches,
    )


def customer_upsert_job(
    feeds: StreamingTableSource, clock: Callable[[], datetime] = datetime.now
) -> StreamJob:
    """Build a job that upserts the customer dimension from source 1 orders, using `clock` for load timestamps.

    The dimension does not record which order its values came from, so the latest version of each customer is
    tracked in a separate table. This prevents late-arriving rows from restoring stale values, such as an old address.
    """
    key = list(CUSTOMER.key)
    has_key = all_not_null(CUSTOMER.key)

    def upsert_customers(batch: DataFrame, transaction: Transaction) -> None:
        incoming, _ = run_concurrently(
            transaction.spark,
            lambda: transaction.scratch.table(
                max_row_per_key(batch.where(has_key), key, _CUSTOMER_VERSION_COLUMNS)
            ),
            lambda: transaction.append(
                ORDERS_WITHOUT_CUSTOMER_KEY, batch.where(~has_key)
            ),
        )
        existing = transaction.read(CUSTOMER_VERSIONS, near=incoming).join(
            incoming, key, "left_semi"
        )
        versions = existing.withColumn("known", F.lit(True)).unionByName(
            incoming, allowMissingColumns=True
        )
        action = F.when(F.count("known") > 0, "updated").otherwise("inserted")
        latest_versions = transaction.scratch.table(
            max_row_per_key(versions, key, _CUSTOMER_VERSION_COLUMNS, action=action)
        )
        run_concurrently(
            transaction.spark,
            lambda: transaction.amend(CUSTOMER_VERSIONS, latest_versions),
            lambda: merge_dimension(
                transaction, _BUCKETED_CUSTOMER, latest_versions, clock()
            ),
        )

    return StreamJob("customer_upsert", feeds.stream(S1_WIDE), upsert_customers)


def order_state_job(feeds: StreamingTableSource) -> StreamJob:
    """Build a job that tracks the most advanced state of each source order, handling out-of-order updates."""
    key = ["source", "order_id"]
    ranking_columns = [
        "stage",
        "order_completion_date",
        "order_created_date",
        "order_status",
    ]

    def update_order_states(batch: DataFrame, transaction: Transaction) -> None:
        def merge_states(existing: DataFrame) -> DataFrame:
            return max_row_per_key(
                existing.unionByName(batch),
                key,
                ranking_columns,
                rows_seen=F.sum("rows_seen"),
            )

        transaction.rewrite(ORDER_STATES, near=batch, change=merge_states)

    event_columns = {"stage": status_rank("order_status"), "rows_seen": F.lit(1)}
    order_events = union_all(
        feeds.stream(system.orders)
        .withColumns(event_columns | {"source": F.lit(system.name)})
        .select(ORDER_STATES.columns)
        for system in ORDER_SYSTEMS
    )
    return StreamJob("order_states", order_events, update_order_states)
