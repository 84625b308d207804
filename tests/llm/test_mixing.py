from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from loomhouse.llm.training.mixing import (
    MixPolicy,
    entropy,
    compute_entropy,
    mix_documents,
    build_mix_schedule,
)
from tests.llm.support import generate_text, table, words_of
from tests.support import to_multiset, get_final_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SUPPLIES = {1_000_000: 1, 50_000: 3, 2_000: 1}


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["web"] * 1500 + ["books"] * 300 + [None] * 100 + ["law"] * 40
    return [
        (doc_id, generate_text(rng, rng.randrange(30)), source)
        for doc_id, source in enumerate(sources)
    ]


def test_bisection_converges_to_target_entropy():
    exponent = compute_entropy(
        SUPPLIES, MixPolicy(target_entropy=2.0, max_epochs=math.inf)
    )
    weights = [token_count**exponent for token_count in Counter(SUPPLIES).elements()]
    assert -sum(
        w / sum(weights) * math.log2(w / sum(weights)) for w in weights
    ) == pytest.approx(2.0)


def test_max_epochs_overrides_target_entropy():
    exponent = compute_entropy(SUPPLIES, MixPolicy(target_entropy=2.0, max_epochs=3))
    token_counts = list(Counter(SUPPLIES).elements())
    assert sum(token_counts) * 2_000**exponent / sum(
        n**exponent for n in token_counts
    ) / 2_000 == pytest.approx(3)
    assert entropy(SUPPLIES, exponent) < 2.0


@pytest.mark.parametrize(("target", "exponent"), [(0.1, 1.0), (9.0, 0.0)])
def test_unreachable_target_entropy_clamps_exponent(target, exponent):
    assert (
        compute_entropy(SUPPLIES, MixPolicy(target_entropy=target, max_epochs=math.inf))
        == exponent
    )


def test_rejects_token_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="epochs of the whole corpus"):
        compute_entropy(SUPPLIES, MixPolicy(budget_tokens=10**9))


def test_schedule_fills_source_budgets_by_epoch_in_whole_blocks(spark, rows):
    schedule_df = build_mix_schedule(
        table(spark, DOCUMENTS_SCHEMA, rows), MixPolicy(block_documents=16)
    )
    token_counts = Counter()
    streams = defaultdict(list)
    for _, text, source in rows:
        token_counts[source] += len(words_of(text)) + 1
    for entry in schedule_df.orderBy("position").collect():
        streams[entry.source].append(entry)

    for source, stream in streams.items():
        exponent = stream[0].exponent
        weight = token_counts[source] ** exponent / sum(
            n**exponent for n in token_counts.values()
        )
        *offsets, total = accumulate((entry.n_tokens for entry in stream), initial=0)
        assert [entry.token_offset for entry in stream] == offsets
        assert total == pytest.approx(weight * token_counts.total(), abs=16)
        assert all(
            entry.epoch == entry.token_offset // token_counts[source] < 4
            for entry in stream
        )
        assert len({(entry.doc_id, entry.epoch) for entry in stream}) == len(stream)
    assert len(streams["web"]) < 1500 < 20 * len(streams["law"])

    first_epoch, second_epoch = (
        [entry.block for entry in streams["law"] if entry.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert first_epoch == sorted(first_epoch, key=first_epoch.index)


def test_schedule_uses_native_operators_and_is_independent_of_partitioning(spark, rows):
    schedule_df = build_mix_schedule(table(spark, DOCUMENTS_SCHEMA, rows))
    plan = get_final_plan(schedule_df)
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "SinglePartition")
    )
    assert to_multiset(
        build_mix_schedule(table(spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(7))
    ) == to_multiset(schedule_df)


def test_mixing_preserves_columns_and_deduplicates_edge_case_rows(spark):
    unique_rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "no id", "a"),
        (3, "x " * 100_000, "b"),
        (3, "other", "b"),
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, unique_rows + unique_rows[:3])
    mixed_df = mix_documents(docs_df, MixPolicy(flattening=0))
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df.select("doc_id", "text", "source")) == Counter(
        unique_rows
    )


def test_upsamples_small_source(spark):
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "text", "large" if doc_id else "small") for doc_id in range(6)],
    )
    mixed_df = mix_documents(docs_df, MixPolicy(flattening=1), tokens=F.lit(10))
    assert to_multiset(mixed_df.select("source")) == {("large",): 3, ("small",): 3}


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(table(spark, DOCUMENTS_SCHEMA, [])).count() == 0
