"""Tests for large-scale query plans, reproduced on small tables by disabling broadcasts and lowering thresholds."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from loomhouse.load.facts import resolve_keys
from loomhouse.operators.frames import create_small_df
from loomhouse.operators.joins import (
    MAX_BROADCAST_IDS,
    build_id_prefilter,
    splittable_join,
)
from loomhouse.operators.salting import SaltedJoiner, sample_rows
from loomhouse.operators.upsert import upsert
from loomhouse.operators.winners import top_n_per_key
from loomhouse.report.measures import monthly_measures
from loomhouse.sales.craftsmen import compute_backlog
from loomhouse.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    EXT_CUSTOMERS,
    EXT_ORDERS,
    FACTS,
    PRODUCT,
    S1_WIDE,
)
from loomhouse.session import settings
from loomhouse.sources.extracts import ACQUIRED_SITE, read_extracts, wide_rows
from loomhouse.sources.star import StarSchema, read_dimensions
from loomhouse.sources.tables import TableFolder
from tests.rows import craftsman, customer, product, make_wide_order
from tests.support import to_multiset, get_final_plan, write_tables

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
SKEW_JOIN_NODE = "SortMergeJoin(skew=true)"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> TableFolder:
    """Build tables where one customer, one craftsman and one product each have a different third of the orders."""
    folder = tmp_path_factory.mktemp("skewed")
    dimension_ids = range(500)
    orders = []
    for order_id in range(24_000):
        ids = [order_id % prime for prime in (499, 491, 487)]
        ids[order_id % 3] = 0
        orders.append(
            make_wide_order(order_id, ids[0]) | craftsman(ids[1]) | product(ids[2])
        )
    for part in range(8):
        write_tables(
            folder, dict.fromkeys((FACTS, S1_WIDE, EXT_ORDERS), orders[part::8])
        )
    factories = {
        CUSTOMER.table: customer,
        EXT_CUSTOMERS: customer,
        CRAFTSMAN.table: craftsman,
    }
    tables = {
        table: list(map(factory, dimension_ids))
        for table, factory in (factories | {PRODUCT.table: product}).items()
    }
    return TableFolder(spark, write_tables(folder, tables))


def get_largest_task_share(df) -> float:
    """Return the fraction of rows in the final stage's largest partition, with AQE disabled."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_partition = to_multiset(df.select(F.spark_partition_id()))
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.mark.parametrize(
    "dimension", DIMENSIONS, ids=lambda dimension: dimension.entity
)
def test_dimension_join_mitigates_key_skew(skewed, dimension):
    star = StarSchema.read(skewed)
    assert (
        get_largest_task_share(
            star.facts.join(star.dimensions[dimension], dimension.id)
        )
        > 0.33
    )
    assert get_largest_task_share(star.joined_to(dimension)) < 0.1


def test_key_lookup_mitigates_natural_key_skew(skewed):
    assert (
        get_largest_task_share(
            resolve_keys(skewed.read(S1_WIDE), read_dimensions(skewed))
        )
        < 0.1
    )


def test_source_lookup_mitigates_account_skew(skewed):
    assert (
        get_largest_task_share(wide_rows(read_extracts(skewed, [ACQUIRED_SITE]))) < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    # The hot keys are null, 0 (duplicated in the lookup) and 1 (missing from the lookup).
    key_expr = "CASE id % 5 WHEN 2 THEN NULL WHEN 3 THEN id ELSE id % 2 END AS key"
    df = spark.range(20_000).selectExpr("id", key_expr)
    lookup_df = spark.range(-1, 500).selectExpr(
        "id AS found", "nullif(greatest(id, 0), 1) AS key"
    )
    joiner = SaltedJoiner(sample_rows(df), [["key"]], spread_by="id")
    joined_df = joiner.join(df, lookup_df, ["key"], how)
    assert "_salt" in get_final_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, "key", how).select(joined_df.columns)
    )
    with pytest.raises(TypeError, match="differ in the type"):
        joiner.join(
            df, lookup_df.withColumn("key", F.col("key").cast("int")), ["key"], how
        )


def test_key_with_ten_percent_of_rows_is_salted_at_low_parallelism(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    df = spark.range(40_000).selectExpr("id", "if(id % 10 = 0, 0, id) AS key")
    counts_df = df.groupBy("key").count()
    assert (
        get_largest_task_share(
            SaltedJoiner(sample_rows(df), [["key"]], "id").join(df, counts_df, ["key"])
        )
        < 0.06
    )


def test_unsampled_hot_key_falls_back_to_aqe_skew_join(skewed):
    facts_df = skewed.read(FACTS)
    joiner = SaltedJoiner(facts_df.limit(0), [["customer_id"]], "order_id")
    assert SKEW_JOIN_NODE in get_final_plan(
        joiner.join(
            facts_df, facts_df.groupBy("customer_id").count(), ["customer_id"], "left"
        )
    )


@pytest.mark.parametrize(
    ("count", "sign"), [(3, "In(customer_id"), (5000, "BroadcastHashJoin")]
)
def test_id_prefilter_avoids_shuffle(spark, skewed, count, sign):
    facts_df = skewed.read(FACTS)
    ids_df = spark.range(3).toDF("customer_id")
    plan = get_final_plan(build_id_prefilter(ids_df, count)(facts_df))
    assert sign in plan and "hashpartitioning" not in plan
    assert build_id_prefilter(ids_df, MAX_BROADCAST_IDS + 1)(facts_df) is facts_df


def test_broadcast_lookups_are_not_salted(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "_salt" not in get_final_plan(StarSchema.read(skewed).orders())


def test_upsert_uses_skew_join_for_hot_target_key(skewed):
    target_df = skewed.read(FACTS)
    incoming_df = target_df.dropDuplicates(["customer_id"])
    assert SKEW_JOIN_NODE in get_final_plan(
        upsert(target_df, incoming_df, ["customer_id"], ["order_status"])
    )


def test_small_batch_upsert_does_not_shuffle_target(spark, skewed):
    target_df = skewed.read(FACTS)
    incoming_df = create_small_df(spark, FACTS.ddl, target_df.take(3))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_final_plan(
            upsert(target_df, incoming_df, ["order_id"], ["order_status"])
        )
    _, below_first_shuffle = plan.split("Exchange hashpartitioning", 1)
    assert "LeftSemi, BuildRight" in below_first_shuffle
    assert "LeftOuter, BuildRight" in plan


def test_splittable_join_enables_aqe_skew_join(skewed):
    facts_df = skewed.read(FACTS)
    counts_df = facts_df.groupBy("customer_id").count()
    assert SKEW_JOIN_NODE not in get_final_plan(facts_df.join(counts_df, "customer_id"))
    assert SKEW_JOIN_NODE in get_final_plan(
        splittable_join(facts_df, counts_df, ["customer_id"])
    )


def test_measures_are_partially_aggregated_before_customer_shuffle(skewed):
    plan = get_final_plan(monthly_measures(StarSchema.read(skewed).purchases()))
    below_first_shuffle = plan.rsplit("Exchange hashpartitioning(customer_id", 1)[
        1
    ].splitlines()[1]
    assert "partial_count" in below_first_shuffle
    assert "SinglePartition" not in plan


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_final_plan(
        top_n_per_key(skewed.read(FACTS), ["customer_id"], ["order_id"], 3)
    )
    assert "row_number(), 3, Partial" in plan


def test_backlog_uses_predicate_pushdown_and_column_pruning(spark, skewed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            compute_backlog(StarSchema.read(skewed), date(2024, 12, 1))
        )
    assert "LessThanOrEqual(order_created_date,2024-12-01)" in plan
    assert "In(order_status" in plan
    assert "product_description" not in plan
