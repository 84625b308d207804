"""Tests for the generic operators against hand-computed results and brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loomhouse.operators.components import connected_components
from loomhouse.operators.constraints import (
    DuplicateKeyError,
    RowConstraints,
    require_unique,
)
from loomhouse.operators.cooccurrence import (
    make_mask_search_udf,
    find_top_cooccurring_items,
)
from loomhouse.operators.edit_join import edit_distance_join
from loomhouse.operators.frames import create_small_df
from loomhouse.operators.joins import (
    HOT_GROUP_MIN_ROWS,
    splittable_join,
    tiled_join,
    with_group_aggregates,
)
from loomhouse.operators.numbering import with_new_ids, with_global_row_numbers
from loomhouse.operators.quantiles import Histogram
from loomhouse.operators.upsert import upsert, exclude_matching_keys
from loomhouse.operators.winners import MostFrequent, max_row_per_key, value_counts
from loomhouse.schemas import Table
from loomhouse.session import settings
from loomhouse.storage.scratch import ScratchSpace
from tests.support import to_multiset

KEY_VALUE_SCHEMA = "key int, value string"


def test_upsert_updates_all_duplicates_and_never_matches_null_keys(spark):
    stored_df = create_small_df(
        spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    incoming_df = create_small_df(
        spark, KEY_VALUE_SCHEMA, [(1, None), (3, "e"), (None, "d")]
    )
    expected = [(1, None, "updated")] * 2 + [(2, "c", "kept"), (None, "d", "kept")]
    expected += [(3, "e", "inserted"), (None, "d", "inserted")]
    assert to_multiset(upsert(stored_df, incoming_df, ["key"], ["value"])) == Counter(
        expected
    )


def test_upsert_with_if_changed_skips_unchanged_rows(spark):
    stored_df = create_small_df(
        spark,
        f"{KEY_VALUE_SCHEMA}, stamp int",
        [(1, "a", 0), (2, None, 0), (3, None, 0)],
    )
    incoming_df = create_small_df(
        spark, f"{KEY_VALUE_SCHEMA}, stamp int", [(1, "a", 1), (2, None, 1), (3, "", 1)]
    )
    merged_df = upsert(
        stored_df, incoming_df, ["key"], ["value", "stamp"], if_changed=["value"]
    )
    assert set(to_multiset(merged_df)) == {
        (1, "a", 0, "kept"),
        (2, None, 0, "kept"),
        (3, "", 1, "updated"),
    }


def test_exclude_matching_keys_is_null_safe(spark):
    stored_df = create_small_df(
        spark, KEY_VALUE_SCHEMA, [(1, "a"), (None, "b"), (2, "c")]
    )
    keys_df = create_small_df(spark, "key int", [(None,), (2,)])
    assert to_multiset(exclude_matching_keys(stored_df, keys_df, ["key"])) == {
        (1, "a"): 1
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splittable_join_matches_standard_join(spark, how):
    df = create_small_df(
        spark, KEY_VALUE_SCHEMA, [(0, "a"), (1, "b"), (1, "c"), (2, "d"), (None, "e")]
    )
    lookup_df = create_small_df(
        spark, "key int, found string", [(0, "w"), (1, "x"), (1, "y"), (None, "z")]
    )
    assert to_multiset(splittable_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_tiled_join_matches_standard_join_and_spreads_skewed_key_across_partitions(
    spark,
):
    left_df = spark.range(300).select(
        F.when(F.col("id") < 240, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    right_df = left_df.toDF("key", "other")
    joined_df = tiled_join(left_df, right_df, "key", "id", tile_rows=10)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    rows_per_partition = to_multiset(joined_df.select(F.spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_group_aggregates_are_added_for_hot_and_regular_keys(spark):
    keys = [None, 7] * HOT_GROUP_MIN_ROWS + [
        key for key in range(500) for _ in range(1 + key % 3)
    ]
    df = create_small_df(spark, "id int, key int", list(enumerate(keys)))
    group_sizes = Counter(keys)
    result_df = with_group_aggregates(df, ["key"], "id", {"size": F.count("*")})
    assert to_multiset(result_df) == Counter(
        (index, key, group_sizes[key]) for index, key in enumerate(keys)
    )


def test_global_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    values = [
        (0 if index % 3 == 0 else index * 7919 % 101, index) for index in range(3000)
    ]
    expected = Counter(
        (row_number, *row) for row_number, row in enumerate(sorted(values), start=1)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for num_partitions in (1, 7):
            df = create_small_df(spark, "value int, id int", values).repartition(
                num_partitions
            )
            numbered_df, row_count = with_global_row_numbers(
                df, "position", ["value", "id"]
            )
            assert (to_multiset(numbered_df), row_count) == (expected, len(values))


def test_new_ids_are_unique_and_within_reported_range(spark):
    skewed_df = spark.range(0, 1000, 1, 7).where("id < 200 OR id > 900")
    with ScratchSpace(spark) as scratch:
        numbered_df, id_upper_bound = with_new_ids(
            skewed_df, "new_id", 1 << 40, scratch
        )
        ids = [row.new_id for row in numbered_df.collect()]
        assert (
            with_new_ids(skewed_df.limit(0), "new_id", id_upper_bound, scratch)[1]
            == id_upper_bound
        )
    assert len(set(ids)) == 299
    assert 1 << 40 < min(ids) and max(ids) <= id_upper_bound


def test_max_row_per_key_ranks_nulls_lowest_and_strings_by_code_point(spark):
    df = create_small_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, None), (1, ""), (2, "￮"), (2, "\U0001f3e0"), (3, None)],
    )
    assert set(to_multiset(max_row_per_key(df, ["key"], ["value"]))) == {
        (1, ""),
        (2, "\U0001f3e0"),
        (3, None),
    }


def test_null_can_be_most_frequent_but_loses_ties(spark):
    groups = {
        1: [None, None, "a"],
        2: [None, "z"],
        3: ["b", "a", "b", "a", "c"],
        4: ["b", "b", "a"],
    }
    df = create_small_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(key, value) for key, values in groups.items() for value in values],
    )
    mode = MostFrequent("value")
    counts_df = value_counts(df, ["key"], ["value"])
    result_df = (
        counts_df.groupBy("key")
        .agg(mode.value(), mode.count(), mode.is_tied())
        .toDF(*"kvnt")
    )
    assert set(to_multiset(result_df)) == {
        (1, None, 2, False),
        (2, "z", 1, True),
        (3, "a", 2, True),
        (4, "b", 2, False),
    }


def test_histogram_quantiles_match_exact_quantiles(spark):
    rng = random.Random(1)
    days = [None, *range(-3, 9)]
    counts = [
        (rng.randrange(60), rng.choice(days), rng.randint(1, 4)) for _ in range(200)
    ]
    expected = set()
    for key in {key for key, _, _ in counts}:
        values = sorted(
            value
            for k, value, n in counts
            if k == key and value is not None
            for _ in range(n)
        )
        p90_rank = -(-len(values) * 9 // 10)
        expected.add(
            (key, median(values), values[p90_rank - 1]) if values else (key, None, None)
        )
    histogram = Histogram("value", "n")
    grouped = histogram.group(
        create_small_df(spark, "key int, value int, n int", counts), ["key"]
    )
    assert (
        set(
            to_multiset(
                grouped.agg(histogram.median(), histogram.percentile(90)).toDF(*"kmp")
            )
        )
        == expected
    )


def test_violations_report_nulls_and_decimal_overflow(spark):
    constraints = RowConstraints(
        Table("prices", {"price": "decimal(4,2)", "note": "string"}), nullable=["note"]
    )
    prices = [(Decimal("99.99"), None), (Decimal("-100"), ""), (None, "")]
    df = create_small_df(spark, "price decimal(9,2), note string", prices)
    violations = [
        [tuple(violation) for violation in row[0]]
        for row in df.select(constraints.violations()).collect()
    ]
    assert violations == [[], [("price", "overflow")], [("price", "null")]]
    assert [row[0] for row in df.select(constraints.are_broken()).collect()] == [
        False,
        True,
        True,
    ]


def test_require_unique_reports_duplicate_key_in_error(spark):
    df = create_small_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (7, "b"), (7, "c")])
    require_unique(df, ["key", "value"], "pairs")
    with pytest.raises(DuplicateKeyError, match=r"\(7,\) in 2 rows"):
        require_unique(df, ["key"], "pairs")


@pytest.mark.parametrize(
    ("edges_per_batch", "task_edges"), [(1, 20), (10_000, 500_000)]
)
def test_connected_components_handles_long_paths_and_large_star_graphs(
    spark, edges_per_batch, task_edges
):
    groups = [
        range(600),
        range(600, 1000),
        *(range(start, start + 2) for start in range(1000, 1100, 2)),
    ]
    edges = [(node, node + 1) for node in groups[0][:-1]] + [(5000, 5000)]
    edges += [(node, group[0]) for group in groups[1:] for node in group]
    random.Random(2).shuffle(edges)
    nodes_by_component = defaultdict(set)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    ):
        components_df = connected_components(
            create_small_df(spark, "a long, b long", edges), task_edges
        )
        for node, component in components_df.collect():
            nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(group) for group in groups
    ]


@pytest.mark.parametrize("wide_users", [0, 1, 5, 70])
def test_top_cooccurring_items_match_brute_force_for_any_number_of_high_degree_users(
    spark, wide_users
):
    rng = random.Random(wide_users)
    user_degrees = [rng.randint(12, 30) for _ in range(wide_users)] + [
        rng.randint(1, 7) for _ in range(90)
    ]
    interactions = [
        (item, user)
        for user, degree in enumerate(user_degrees)
        for item in rng.sample(range(40), degree)
    ]
    users_by_item = [
        {user for interacted_item, user in interactions if interacted_item == item}
        for item in range(40)
    ]
    expected = Counter()
    for item, item_users in enumerate(users_by_item):
        ranked = sorted(
            (-len(item_users & other_users), other_item)
            for other_item, other_users in enumerate(users_by_item)
            if other_item != item
        )
        top_pairs = [
            (item, other_item, -negated_count)
            for negated_count, other_item in ranked[:4]
            if -negated_count >= 2
        ]
        expected.update((*row, rank) for rank, row in enumerate(top_pairs, start=1))
    df = create_small_df(
        spark, "item long, user_id long", interactions + interactions[:50]
    )
    assert (
        to_multiset(find_top_cooccurring_items(df, count=4, min_shared=2, wide_from=12))
        == expected
    )


@pytest.mark.parametrize("bits", [6, 30, 63])
def test_mask_search_with_early_termination_matches_brute_force(bits):
    masks = np.random.default_rng(bits).integers(1 << bits, size=1500)
    shared_counts = np.bitwise_count(masks[:300, None] & masks).astype(int)
    expected = {
        (masks[query_index], candidate, shared_counts[query_index, candidate])
        for query_index, top_candidates in enumerate(
            np.argsort(-shared_counts, kind="stable")[:, :5]
        )
        for candidate in top_candidates
        if shared_counts[query_index, candidate] >= 3
    }
    candidates_pdf = pd.DataFrame({"item": range(len(masks)), "mask": masks})
    assert (
        set(
            make_mask_search_udf(5, 3)(candidates_pdf[:300], candidates_pdf).itertuples(
                index=False
            )
        )
        == expected
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def test_edit_distance_join_matches_brute_force(spark):
    rng, alphabet = random.Random(3), "aб\U0001f3e0"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    short_strings = {
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet[:2], repeat=length)
    }
    long_strings = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(4, 24), 90]
    ]
    left_strings = short_strings | {
        apply_random_edits(text) for text in long_strings for _ in range(25)
    }
    right_strings = short_strings | set(long_strings)
    distances = {
        (1, a, b, edit_distance(a, b))
        for a in left_strings
        for b in right_strings
        if abs(len(a) - len(b)) <= 2
    }
    left_df = create_small_df(
        spark,
        "block int, a string",
        [(1, text) for text in [*left_strings, None]] + [(2, "a")],
    )
    right_df = create_small_df(
        spark, "block int, b string", [(1, text) for text in [*right_strings, None]]
    )
    joined_df = edit_distance_join(left_df, "a", right_df, "b", block=["block"])
    assert to_multiset(joined_df) == Counter(row for row in distances if row[-1] <= 2)
    assert to_multiset(
        edit_distance_join(left_df, "a", right_df, "b", block=["block"], crowded_from=2)
    ) == to_multiset(joined_df)
