"""Tests that each model recovers a known pattern from a small synthetic dataset."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations_with_replacement, count
from string import ascii_lowercase

import pytest

from loomhouse.models import queries, recommendations
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, FACTS, PRODUCT
from tests.rows import craftsman, customer, make_fact, product
from tests.support import write_tables


def test_segmentation_recovers_six_customer_profiles(spark, tmp_path):
    profiles = [
        (order_count, product_id, days_ago)
        for order_count, product_id in ((1, 1), (6, 2), (30, 3))
        for days_ago in (20, 600)
    ]
    order_ids, facts = count(), []
    for customer_id in range(120):
        order_count, product_id, days_ago = profiles[customer_id % 6]
        created_date = queries.AS_OF - timedelta(days_ago + customer_id % 5)
        order = {
            "customer_id": customer_id,
            "product_id": product_id,
            "order_created_date": created_date,
        }
        facts += [make_fact(next(order_ids), **order) for _ in range(order_count)]
    tables = {
        FACTS: [*facts, make_fact(-1, order_created_date=None)],
        CUSTOMER.table: list(map(customer, range(120))),
        CRAFTSMAN.table: [craftsman(1)],
        PRODUCT.table: [product(1, "5"), product(2, "50"), product(3, "500")],
    }
    assignments = queries.customer_segments(
        spark, write_tables(tmp_path, tables)
    ).collect()
    profile_segment_pairs = {(row.customer_id % 6, row.segment) for row in assignments}
    assert (
        len(profile_segment_pairs)
        == len({segment for _, segment in profile_segment_pairs})
        == 6
    )
    assert all(
        profile // 2 == segment // 2 for profile, segment in profile_segment_pairs
    )


def test_inactive_customers_have_higher_churn_probability_than_active_customers(
    spark, tmp_path
):
    order_ids, start_date = count(), date(2023, 1, 1)
    facts = [
        make_fact(
            next(order_ids),
            customer_id=customer_id,
            order_created_date=start_date + timedelta(customer_id + 30 * month),
        )
        for customer_id in range(40)
        for month in range(23 if customer_id % 2 else 5)
    ]
    scores = queries.customer_churn_scores(
        spark, write_tables(tmp_path, {FACTS: facts})
    ).collect()
    assert len(scores) == 40
    assert all(
        (row.churn_probability > 0.5) == row.churned == (row.customer_id % 2 == 0)
        for row in scores
    )


def test_forecast_generalizes_craftsman_delay_to_categories_they_never_sold(
    spark, tmp_path
):
    def make_completed_order(
        order_id: int, craftsman_id: int, product_id: int, days: int
    ) -> dict:
        order = make_fact(
            order_id,
            craftsman_id=craftsman_id,
            product_id=product_id,
            order_status="done",
        )
        return order | {
            "order_completion_date": order["order_created_date"] + timedelta(days)
        }

    train_orders = [(1, 1, 2), (1, 2, 10), (2, 1, 9)] * 30 + [(2, 1, -400)]
    holdout_orders = [(1, 1), (1, 2), (2, 2), (99, 2), (99, 3)]
    facts = [
        make_completed_order(100 + index, *order)
        for index, order in enumerate(train_orders)
    ] + [
        make_fact(
            index,
            craftsman_id=craftsman_id,
            product_id=product_id,
            order_created_date=queries.TRAINING_CUTOFF,
        )
        for index, (craftsman_id, product_id) in enumerate(holdout_orders)
    ]
    products = [
        product(1),
        product(2, product_type="rugs"),
        product(3, product_type=None),
    ]
    folder = write_tables(tmp_path, {FACTS: facts, PRODUCT.table: products})
    forecasts = (
        queries.completion_days_forecast(spark, folder).sort("order_id").collect()
    )
    toy_days, rug_days, slow_rug_days, unknown_craftsman_days, fallback_days = (
        row.predicted_days for row in forecasts
    )
    assert toy_days < rug_days < unknown_craftsman_days < slow_rug_days
    assert 2 < fallback_days < 10


def test_type_prediction_uses_full_name_and_description(spark, tmp_path):
    train_examples = [("Soap ", "Lavender bar", "Мыло"), ("rugs", "Woven mat", "wool")]
    unlabeled_examples = [
        ("WOVEN thing", None),
        (None, "filler " * 5000 + "wool"),
        ("", "мыло, 20 g"),
    ]
    products = [
        product(
            product_id, product_type=label, product_name=name, product_description=text
        )
        for product_id, (label, name, text) in enumerate(
            [*train_examples, *((None, *texts) for texts in unlabeled_examples)]
        )
    ]
    predictions_df = queries.product_type_prediction(
        spark, write_tables(tmp_path, {PRODUCT.table: products})
    )
    assert [
        row.predicted_type for row in predictions_df.sort("product_id").collect()
    ] == ["rugs", "rugs", "soap"]


def test_recommendations_match_brute_force_scoring(spark, tmp_path):
    rng = random.Random(6)
    cutoff = queries.RECOMMENDATION_CUTOFF
    orders = [
        (max(rng.randrange(-15, 30), 0), rng.randrange(25), rng.randint(1, 300))
        for _ in range(400)
    ]
    preferences = defaultdict(Counter)
    long_term_popularity = Counter()
    recent_popularity = Counter()
    for customer_id, craftsman_id, age_days in orders:
        preferences[customer_id][craftsman_id] += 0.5 ** (
            age_days / recommendations.PREFERENCE_HALF_LIFE_DAYS
        )
        long_term_popularity[craftsman_id] += 0.5 ** (
            age_days / recommendations.PREFERENCE_HALF_LIFE_DAYS
        )
        recent_popularity[craftsman_id] += 0.5 ** (
            age_days / recommendations.TREND_HALF_LIFE_DAYS
        )

    def compute_score(customer_id: int, craftsman_id: int) -> float:
        recent_share = recent_popularity[craftsman_id] / recent_popularity.total()
        activity_factor = min(
            recent_share
            / (long_term_popularity[craftsman_id] / long_term_popularity.total()),
            1,
        )
        return (
            preferences[customer_id][craftsman_id] * activity_factor
            + recent_share * recommendations.POPULARITY_PRIOR_WEIGHT
        )

    expected = [
        (
            customer_id,
            rank,
            craftsman_id,
            pytest.approx(compute_score(customer_id, craftsman_id), rel=1e-3),
        )
        for customer_id in sorted(preferences)
        for rank, craftsman_id in enumerate(
            sorted(
                long_term_popularity,
                key=lambda craftsman_id: -compute_score(customer_id, craftsman_id),
            )[:10],
            start=1,
        )
    ]
    facts = [
        make_fact(
            order_id,
            customer_id=customer_id,
            craftsman_id=craftsman_id,
            order_created_date=cutoff - timedelta(age_days),
        )
        for order_id, (customer_id, craftsman_id, age_days) in enumerate(orders)
    ]
    excluded_facts = [
        make_fact(-1, craftsman_id=99, order_created_date=None),
        make_fact(-2, order_created_date=cutoff),
    ]
    folder = write_tables(tmp_path, {FACTS: facts + excluded_facts})
    assert (
        sorted(queries.craftsman_recommendations(spark, folder).collect()) == expected
    )


def test_type_prediction_uses_rare_words_in_large_vocabulary(spark, tmp_path):
    vocabulary = [
        "".join(letters)
        for letters in combinations_with_replacement(ascii_lowercase, 5)
    ]
    filler_texts = [" ".join(vocabulary[start::60]) for start in range(60)]
    train_examples = [
        (label, text) for label in ("toys", "wool") for text in filler_texts
    ] + [("toys", "top"), ("wool", "qiviut")]
    products = [
        product(
            product_id, product_name=None, product_type=label, product_description=text
        )
        for product_id, (label, text) in enumerate(
            [(None, "qiviut"), (None, "unheard"), *train_examples]
        )
    ]
    predictions_df = queries.product_type_prediction(
        spark, write_tables(tmp_path, {PRODUCT.table: products})
    )
    assert len(vocabulary) > 100_000
    assert sorted(predictions_df.collect()) == [(0, None, "wool"), (1, None, "toys")]
