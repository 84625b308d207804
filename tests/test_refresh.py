"""Tests for incremental refreshes of the stored report."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date, datetime

import pytest

from loomhouse.plans.maintenance import compact_tables
from loomhouse.plans.refresh import (
    REFRESH_LOG,
    FavouritesScope,
    RefreshPolicy,
    refresh_report,
)
from loomhouse.report.delta import delta_orders
from loomhouse.report.tables import WATERMARK_LOG, QUARANTINE, REPORT
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, FACTS, PRODUCT
from loomhouse.session import settings
from loomhouse.sources.star import StarSchema
from tests.rows import LOAD_TIME, craftsman, customer, make_fact, product
from tests.support import to_multiset, get_final_plan, write_tables

RUN_DATE = date(2025, 1, 1)
LATER_LOAD_TIME = datetime(2024, 4, 1)
FEBRUARY = date(2024, 2, 1)
TOY_FACTS = [make_fact(1), make_fact(2)]
SOAP_FACT = make_fact(
    3, product_id=2, order_created_date=FEBRUARY, load_dttm=LATER_LOAD_TIME
)


@pytest.fixture
def star_of(spark, tmp_path_factory):
    def build_star_schema(facts, customers=(customer(1), customer(2))) -> StarSchema:
        tables = {
            FACTS: facts,
            CUSTOMER.table: customers,
            CRAFTSMAN.table: [craftsman(1)],
            PRODUCT.table: [
                product(1),
                product(2, product_type="soap"),
                product(3, price="999999999.99"),
            ],
        }
        return StarSchema.open(
            spark, write_tables(tmp_path_factory.mktemp("star"), tables)
        )

    return build_star_schema


def read_report(warehouse, *columns: str) -> dict:
    rows = (
        warehouse.read(REPORT)
        .select("customer_id", "report_period", *columns)
        .collect()
    )
    return {row[:2]: row[2:] for row in rows}


def test_refresh_adds_month_for_existing_customer_and_preserves_ids(warehouse, star_of):
    initial_facts = [*TOY_FACTS, make_fact(9, customer_id=2)]
    refresh_report(star_of(initial_facts), warehouse, RUN_DATE)
    initial_ids = read_report(warehouse, "id")

    updated_customer = customer(
        1, customer_address="new home", load_dttm=LATER_LOAD_TIME
    )
    status = refresh_report(
        star_of([*initial_facts, SOAP_FACT], [updated_customer, customer(2)]),
        warehouse,
        RUN_DATE,
    )

    assert read_report(warehouse, "customer_address", "count_order") == {
        (1, "2024-01"): ("new home", 2),
        (1, "2024-02"): ("new home", 1),
        (2, "2024-01"): ("2 Loom Lane", 1),
    }
    assert initial_ids.items() < read_report(warehouse, "id").items()
    assert astuple(status) == (
        RUN_DATE,
        LOAD_TIME.date(),
        LATER_LOAD_TIME.date(),
        3,
        1,
        1,
        1,
        0,
    )
    assert astuple(status) in to_multiset(warehouse.read(REFRESH_LOG))
    assert set(to_multiset(warehouse.read(WATERMARK_LOG))) == {
        (1, LOAD_TIME.date()),
        (2, LATER_LOAD_TIME.date()),
    }


@pytest.mark.parametrize(
    ("scope", "january", "february"),
    [
        (FavouritesScope.DELTA, "soap", "soap"),
        (FavouritesScope.HISTORY, "toys", "toys"),
        (FavouritesScope.MONTH, "toys", "soap"),
    ],
)
def test_favourites_use_configured_scope(warehouse, star_of, scope, january, february):
    for facts in (TOY_FACTS, [*TOY_FACTS, SOAP_FACT]):
        refresh_report(star_of(facts), warehouse, RUN_DATE, RefreshPolicy(scope))
    expected = {(1, "2024-01"): (january, 2), (1, "2024-02"): (february, 1)}
    assert read_report(warehouse, "top_product_category", "count_order") == expected


def test_incremental_refresh_with_history_scope_matches_full_rebuild(
    spark, sample_dir, warehouse
):
    star = StarSchema.open(spark, sample_dir)
    policy = RefreshPolicy(FavouritesScope.HISTORY, mark_follows_facts=True)
    for cutoff_date in ("2024-01-01", "2024-11-01", "2025-01-01"):
        load_filter = f"load_dttm < '{cutoff_date}'"
        dimensions_at_cutoff = {
            dimension: df.where(load_filter)
            for dimension, df in star.dimensions.items()
        }
        refresh_report(
            StarSchema(star.facts.where(load_filter), dimensions_at_cutoff),
            warehouse,
            RUN_DATE,
            policy,
        )
    quarantined_df = warehouse.read(QUARANTINE)
    refreshed_df = warehouse.read(REPORT).join(
        quarantined_df, ["customer_id", "report_period"], "left_anti"
    )

    refresh_report(star, warehouse, RUN_DATE, rebuild=True)
    assert to_multiset(refreshed_df.select(REPORT.columns), ["id"]) == to_multiset(
        warehouse.read(REPORT), ["id"]
    )
    assert to_multiset(quarantined_df, ["violations"]) == to_multiset(
        warehouse.read(QUARANTINE), ["violations"]
    )


def test_refresh_writes_only_affected_customer_rows(warehouse, star_of):
    customers = list(map(customer, range(60)))
    facts = [make_fact(10 + n, customer_id=n) for n in range(60)]
    refresh_report(star_of(facts, customers), warehouse, RUN_DATE)
    files_before = set(warehouse.read(REPORT).inputFiles())
    refresh_report(star_of([*facts, SOAP_FACT], customers), warehouse, RUN_DATE)

    files_after = set(warehouse.read(REPORT).inputFiles())
    assert files_before < files_after
    assert to_multiset(
        warehouse.spark.read.parquet(*files_after - files_before).select("customer_id")
    ) == {(1,): 2}
    refreshed_rows = to_multiset(warehouse.read(REPORT))
    assert refreshed_rows.total() == warehouse.snapshot().row_count(REPORT) == 61
    assert read_report(warehouse, "top_product_category")[1, "2024-01"] == ("soap",)

    compact_tables(warehouse)
    assert "Join" not in get_final_plan(warehouse.read(REPORT))
    assert to_multiset(warehouse.read(REPORT)) == refreshed_rows


@pytest.mark.parametrize(
    ("customer_loaded", "fact_scans"), [(LOAD_TIME, 1), (LATER_LOAD_TIME, 2)]
)
def test_older_facts_are_scanned_only_if_a_dimension_changed(
    spark, star_of, customer_loaded, fact_scans
):
    delta_df = delta_orders(
        star_of([*TOY_FACTS, SOAP_FACT], [customer(1, load_dttm=customer_loaded)]),
        LOAD_TIME.date(),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = [
            line
            for line in get_final_plan(delta_df).splitlines()
            if "f_order.parquet" in line
        ]
    assert len(scans) == fact_scans
    assert "GreaterThan(load_dttm,2024-03-01" in scans[0]


def test_empty_delta_leaves_report_unchanged_and_logs_run_date(warehouse, star_of):
    star = star_of(TOY_FACTS)
    refresh_report(star, warehouse, RUN_DATE)
    rows_before = to_multiset(warehouse.read(REPORT))
    status = refresh_report(star, warehouse, RUN_DATE)
    assert (status.delta_orders, status.mark_logged) == (0, RUN_DATE)
    assert to_multiset(warehouse.read(REPORT)) == rows_before


@pytest.mark.parametrize(
    ("follows_facts", "mark"),
    [(False, LOAD_TIME.date()), (True, LATER_LOAD_TIME.date())],
)
def test_watermark_uses_fact_load_time_only_when_enabled(
    warehouse, star_of, follows_facts, mark
):
    policy = RefreshPolicy(mark_follows_facts=follows_facts)
    assert (
        refresh_report(star_of([SOAP_FACT]), warehouse, RUN_DATE, policy).mark_logged
        == mark
    )


def test_quarantined_row_keeps_stored_version_until_corrected(warehouse, star_of):
    refresh_report(star_of(TOY_FACTS), warehouse, RUN_DATE)

    refresh_report(
        star_of([*TOY_FACTS, make_fact(3, product_id=3, load_dttm=LATER_LOAD_TIME)]),
        warehouse,
        RUN_DATE,
    )
    assert read_report(warehouse, "count_order") == {(1, "2024-01"): (2,)}
    (quarantined_row,) = warehouse.read(QUARANTINE).collect()
    assert (quarantined_row.count_order, quarantined_row.violations) == (
        3,
        [("avg_price_order", "overflow")],
    )

    refresh_report(
        star_of([*TOY_FACTS, make_fact(3, load_dttm=LATER_LOAD_TIME)]),
        warehouse,
        RUN_DATE,
    )
    assert read_report(warehouse, "count_order") == {(1, "2024-01"): (3,)}
    assert warehouse.read(QUARANTINE).count() == 0


@pytest.mark.parametrize(("max_ids", "is_weeded"), [(1000, True), (0, False)])
def test_changed_ids_are_broadcast_only_within_limit(
    spark, awkward_dir, max_ids, is_weeded
):
    star = StarSchema.open(spark, awkward_dir)
    watermark = date(2024, 11, 1)
    expected = to_multiset(delta_orders(star, watermark).select("order_id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        delta_df = delta_orders(star, watermark, max_broadcast_ids=max_ids).select(
            "order_id"
        )
        assert ("Broadcast" in get_final_plan(delta_df)) == is_weeded
        assert to_multiset(delta_df) == expected
