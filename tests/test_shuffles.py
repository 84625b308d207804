"""Tests for shuffles, broadcasts and task sizing in large jobs, reproducing their plans on small tables."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loomhouse.load.facts import resolve_keys
from loomhouse.operators.edit_join import edit_distance_join
from loomhouse.operators.frames import estimated_bytes, create_small_df
from loomhouse.operators.joins import null_safe_join
from loomhouse.operators.salting import SaltedJoiner
from loomhouse.operators.sizing import TASK_BYTES, small_tasks
from loomhouse.operators.upsert import upsert, upsert_in_order
from loomhouse.plans.load import backfill
from loomhouse.plans.refresh import FavouritesScope, RefreshPolicy, refresh_report
from loomhouse.registry import QUERIES
from loomhouse.report.rows import build_report_rows
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, PRODUCT, S1_WIDE, Table
from loomhouse.session import settings
from loomhouse.sources.extracts import (
    ACQUIRED_SITE,
    consolidate_extracts,
    read_extracts,
    wide_rows,
)
from loomhouse.sources.star import StarSchema, read_dimensions
from loomhouse.sources.tables import TableFolder
from loomhouse.statements import statement
from loomhouse.storage.scratch import materialize
from tests.rows import product, make_wide_order
from tests.support import assert_matches_sql, to_multiset, get_final_plan, write_tables
from tests.test_queries import GENERATED_IDS


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame the test writes as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning expressions of each shuffle in the plan."""
    return re.findall(r"- Exchange \w+partitioning\((.*)", plan)


def test_signatures_are_limited_to_large_blocks_and_never_broadcast(spark):
    left_df = create_small_df(
        spark,
        "block int, a string",
        [(1, "loom"), (1, "kiln"), (2, "wool"), (None, "wool")],
    )
    right_df = create_small_df(
        spark, "block int, b string", [(1, "look"), (2, "wood"), (None, "wool")]
    )
    direct_df, hybrid_df = (
        edit_distance_join(left_df, "a", right_df, "b", ["block"], *limit)
        for limit in ([], [2])
    )
    assert "_signature" not in get_final_plan(direct_df)
    assert re.search("SortMergeJoin.*_signature", get_final_plan(hybrid_df))
    assert (
        to_multiset(direct_df)
        == to_multiset(hybrid_df)
        == {(1, "loom", "look", 1): 1, (2, "wool", "wood", 1): 1}
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_join_partitioned_by_key_subset_matches_on_full_key(spark, no_broadcasts, how):
    join_keys = ["buyer", "month"]
    ddl = "buyer int, month string"
    left_df = create_small_df(
        spark, ddl, [(1, "a"), (1, "b"), (1, None), (None, "a"), (None, "b"), (2, "a")]
    )
    right_df = create_small_df(
        spark,
        f"{ddl}, found int",
        [(1, "a", 1), (1, "a", 2), (1, None, 3), (None, "b", 4)],
    )
    joined_df = null_safe_join(left_df, right_df, join_keys, how, shuffle_by="buyer")
    assert [
        "month" in keys for keys in get_shuffle_keys(get_final_plan(joined_df))
    ] == [False, False]
    assert to_multiset(joined_df) == to_multiset(
        null_safe_join(left_df, right_df, join_keys, how)
    )


def test_deduplication_reuses_account_lookup_shuffle(spark, no_broadcasts, awkward_dir):
    extracts = read_extracts(TableFolder(spark, awkward_dir))
    staged_df = consolidate_extracts(extracts)
    assert not any(
        "order_status" in keys for keys in get_shuffle_keys(get_final_plan(staged_df))
    )
    assert to_multiset(staged_df) == to_multiset(
        wide_rows(extracts).drop("source").distinct()
    )


def test_account_linkage_does_not_shuffle_text_columns_per_blocking_key(
    spark, awkward_dir, written_plans
):
    QUERIES["customer_linkage_model"](spark, awkward_dir)
    generate_nodes = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if re.search(r"Generate.*\[key#", line)
    ]
    assert generate_nodes and all(
        re.search(r"\[key#\d+L\]", line) for line in generate_nodes
    )


@pytest.mark.parametrize("if_changed", [[], ["value"]])
def test_upsert_in_order_matches_upsert_and_shuffles_once(spark, if_changed):
    ddl = "id int, key int, value string"
    target_df = create_small_df(
        spark,
        ddl,
        [(1, 1, "a"), (2, 1, None), (3, 2, "c"), (4, None, "d"), (4, None, "d")],
    )
    incoming_df = create_small_df(
        spark, ddl, [(5, 1, None), (6, 3, "e"), (7, 3, "f"), (4, None, "g")]
    )
    merged_df = upsert_in_order(target_df, incoming_df, ["key"], ["value"], if_changed)
    assert len(get_shuffle_keys(get_final_plan(merged_df))) == 1
    assert to_multiset(merged_df) == to_multiset(
        upsert(target_df, incoming_df, ["key"], ["value"], if_changed)
    )


def assert_query_matches_sql(spark, name: str, folder: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, folder),
        folder,
        statement(name),
        GENERATED_IDS.get(name, ()),
    )


def test_large_load_shuffles_stored_facts_once(
    spark, no_broadcasts, awkward_dir, written_plans
):
    assert_query_matches_sql(spark, "warehouse_load", awkward_dir)
    assert [
        len(get_shuffle_keys(plan)) for plan in written_plans if "undated" in plan
    ] == [1]


def test_shuffle_keys_include_report_period_only_for_hot_customers(spark, awkward_dir):
    star = StarSchema.open(spark, awkward_dir)
    orders_df = materialize(star.purchases())
    hot_customer_df = spark.range(50).selectExpr(
        f"{star.orders().first().customer_id}L AS customer_id"
    )
    no_hot_key_df, hot_key_df = (
        build_report_rows(
            star.customers,
            orders_df,
            orders_df,
            hot_ids=SaltedJoiner(sample_df, [["customer_id"]], "order_id"),
        )
        for sample_df in (hot_customer_df.limit(0), hot_customer_df)
    )
    assert not any(
        "report_period" in keys
        for keys in get_shuffle_keys(get_final_plan(no_hot_key_df))
    )
    assert any(
        "report_period" in keys for keys in get_shuffle_keys(get_final_plan(hot_key_df))
    )
    assert (
        to_multiset(no_hot_key_df)
        == to_multiset(hot_key_df)
        == to_multiset(build_report_rows(star.customers, orders_df, orders_df))
    )


def test_overlapping_small_tasks_contexts_restore_config(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    first_context = small_tasks(spark.range(1))
    first_context.__enter__()
    with small_tasks(spark.range(1)):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == str(TASK_BYTES)
    assert spark.conf.get(conf_key) == original_value


def test_scratch_and_published_tables_use_zstd_compression(spark, warehouse):
    table = Table("numbers", {"id": "bigint"})
    with warehouse.transaction() as transaction:
        transaction.replace(table, spark.range(9))
    for df in (warehouse.read(table), materialize(spark.range(9))):
        assert {path.split(".")[-2] for path in df.inputFiles()} == {"zstd"}


def test_refresh_joins_historical_orders_to_products_once(
    spark, awkward_dir, warehouse, written_plans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        policy = RefreshPolicy(FavouritesScope.HISTORY)
        refresh_report(
            StarSchema.open(spark, awkward_dir), warehouse, date(2025, 1, 1), policy
        )
    assert [
        plan.count("d_product.parquet")
        for plan in written_plans
        if "d_product.parquet" in plan
    ] == [1, 1]


def test_amendment_compaction_adds_no_extra_shuffle(
    spark, no_broadcasts, warehouse, written_plans
):
    table = Table(
        "months",
        dict.fromkeys(("buyer", "month", "spent"), "int"),
        key=("buyer", "month"),
    )
    table = replace(table, shuffle_by="buyer")
    with warehouse.transaction() as transaction:
        transaction.replace(
            table, create_small_df(spark, table.ddl, [(1, 1, 5), (1, 2, 5)])
        )
        transaction.amend(
            table,
            create_small_df(
                spark, f"{table.ddl}, action string", [(1, 2, 7, "updated")]
            ),
        )
    assert all(
        "buyer" in node and "month" not in node
        for node in re.findall("- Exchange.*", written_plans[-1])
    )
    assert to_multiset(warehouse.read(table)) == {(1, 1, 5): 1, (1, 2, 7): 1}


@pytest.mark.parametrize("colliding", [False, True])
def test_known_keys_are_shuffled_as_hashes_unless_hashes_collide(
    spark, no_broadcasts, tmp_path, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            "loomhouse.load.facts._key_hash",
            lambda dimension: F.length(dimension.key[0]),
        )
    tables = dict.fromkeys(
        (S1_WIDE, CUSTOMER.table, CRAFTSMAN.table), [make_wide_order(1)]
    )
    folder = TableFolder(
        spark,
        write_tables(tmp_path, tables | {PRODUCT.table: [product(1), product(2)]}),
    )
    resolved_df = resolve_keys(
        folder.read(S1_WIDE), read_dimensions(folder), all_known=True
    )
    assert (
        any(
            "product_description" in keys
            for keys in get_shuffle_keys(get_final_plan(resolved_df))
        )
        == colliding
    )
    assert [row.product_id for row in resolved_df.collect()] == [1]


def test_craftsman_attributes_are_joined_to_facts_last(
    spark, no_broadcasts, awkward_dir
):
    facts_df = QUERIES["warehouse_first_load"](spark, awkward_dir)
    assert "craftsman_id" in get_shuffle_keys(get_final_plan(facts_df))[0]
    assert_matches_sql(
        facts_df, awkward_dir, statement("warehouse_first_load"), ["order_id"]
    )


def test_large_merge_of_changed_facts_shuffles_once(
    spark, no_broadcasts, awkward_dir, written_plans
):
    assert_query_matches_sql(spark, "merge_fact_changed_only", awkward_dir)
    assert len(get_shuffle_keys(written_plans[-1])) == 1


@pytest.fixture
def tiny_tasks(spark, awkward_dir, monkeypatch):
    """Lower the target task size so the small fact table needs about 12 tasks."""
    fact_bytes = estimated_bytes(StarSchema.open(spark, awkward_dir).facts)
    monkeypatch.setattr("loomhouse.operators.sizing.TASK_BYTES", fact_bytes // 6)


def assert_more_partitions(spark, plan: str) -> None:
    partition_counts = {
        int(re.search(r"(\d+)\), [A-Z_]+, ", keys)[1])
        for keys in get_shuffle_keys(plan)
    }
    assert min(partition_counts) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_craftsman_report_scales_partitions_with_input_size(
    spark, awkward_dir, tiny_tasks, written_plans
):
    assert_query_matches_sql(spark, "craftsman_monthly_report", awkward_dir)
    assert_more_partitions(spark, written_plans[-1])


def test_backfill_finds_years_without_reading_account_text_columns(
    spark, awkward_dir, warehouse, monkeypatch
):
    (extract,) = read_extracts(TableFolder(spark, awkward_dir), [ACQUIRED_SITE])
    error_expr = F.raise_error(F.col("customer_name")).cast("string")
    years = []
    lookups = {
        lookup: df.withColumn("customer_name", error_expr)
        for lookup, df in extract.lookups.items()
    }
    monkeypatch.setattr(
        "loomhouse.plans.load.load_warehouse",
        lambda *_, batch, **kwargs: years.append(batch),
    )
    backfill(replace(extract, lookups=lookups), warehouse, datetime(2025, 1, 1))
    order_dates = extract.wide_rows().select("order_created_date").collect()
    assert years == sorted(
        {order_date.year if order_date else 0 for (order_date,) in order_dates}
    )


def test_revenue_rollup_scales_partitions_with_input_size(
    spark, awkward_dir, tiny_tasks, written_plans
):
    assert_query_matches_sql(spark, "platform_revenue_rollup", awkward_dir)
    assert_more_partitions(spark, written_plans[-1])


def test_large_merge_of_timestamped_facts_shuffles_once(
    spark, no_broadcasts, awkward_dir, written_plans
):
    assert_query_matches_sql(spark, "merge_fact_order", awkward_dir)
    assert len(get_shuffle_keys(written_plans[-1])) == 1


def test_key_resolution_needs_no_deduplication_shuffle(
    spark, no_broadcasts, awkward_dir, written_plans
):
    assert_query_matches_sql(spark, "resolve_fact_keys", awkward_dir)
    assert not any(
        "order_status" in keys for keys in get_shuffle_keys(written_plans[-1])
    )


def test_monthly_measures_scale_partitions_with_input_size(
    spark, awkward_dir, tiny_tasks, written_plans
):
    assert_query_matches_sql(spark, "customer_monthly_measures", awkward_dir)
    assert_more_partitions(spark, written_plans[-1])


def test_monthly_favourites_scale_partitions_with_input_size(
    spark, awkward_dir, tiny_tasks, written_plans
):
    assert_query_matches_sql(spark, "monthly_favourites", awkward_dir)
    assert_more_partitions(spark, written_plans[-1])


def test_staging_stream_backlog_is_shuffled_once(spark, awkward_dir, written_plans):
    assert_query_matches_sql(spark, "stream_consolidate_sources", awkward_dir)
    assert [len(get_shuffle_keys(plan)) for plan in written_plans] == [1]


def test_shared_buyer_counts_scale_partitions_with_input_size(
    spark, awkward_dir, tiny_tasks, written_plans
):
    assert_query_matches_sql(spark, "craftsmen_bought_together", awkward_dir)
    assert_more_partitions(spark, written_plans[-1])


def test_status_transitions_join_stored_facts_on_ids(spark, no_broadcasts, awkward_dir):
    transitions_df = QUERIES["order_status_transitions"](spark, awkward_dir)
    assert any(
        "product_id" in keys and "order_created_date" in keys
        for keys in get_shuffle_keys(get_final_plan(transitions_df))
    )
    assert_matches_sql(
        transitions_df, awkward_dir, statement("order_status_transitions")
    )
