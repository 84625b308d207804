"""Tests for the unsupervised record linkage model, using synthetic customers with known matches."""

from __future__ import annotations

import random
from datetime import date, timedelta
from string import ascii_lowercase

import pytest

from loomhouse.identity.accounts import MATCH_FIELDS, union_accounts
from loomhouse.identity.linkage import (
    COMPARISON_LEVELS,
    train_match_weights,
    build_distinct_records,
)
from loomhouse.identity.queries import customer_linkage_model
from loomhouse.operators.frames import create_small_df
from loomhouse.schemas import CUSTOMER, EXT_CUSTOMERS
from loomhouse.sources.tables import TableFolder
from loomhouse.storage.scratch import ScratchSpace
from tests.rows import customer
from tests.support import to_multiset, write_tables


def generate_people(rng: random.Random, count: int) -> list[dict]:
    """Generate distinct customers whose names, addresses and birthdays occasionally collide."""
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(60)]
    return [
        customer(
            customer_id,
            customer_name=" ".join(rng.sample(words, 2)),
            customer_address=f"{rng.randrange(3 * count)} Loom Lane",
            customer_birthday=date(1960, 1, 1) + timedelta(rng.randrange(9000)),
        )
        for customer_id in range(count)
    ]


def make_duplicate_account(rng: random.Random, person: dict) -> dict:
    name = person["customer_name"]
    changes = [
        {"customer_name": f" {name.upper()}"},
        {"customer_name": name[:3] + name[4:]},
        {"customer_name": name.split()[0] + " married"},
        {"customer_email": f"other{person['customer_id']}@example.test"},
        {"customer_email": None},
        {"customer_address": f"{person['customer_id']} Kiln Row"},
        {"customer_birthday": date(1900, 1, 1)},
    ]
    first_change, second_change = rng.sample(changes, 2)
    return person | first_change | second_change


@pytest.fixture(scope="module")
def two_origins(tmp_path_factory) -> str:
    """Write warehouse and external customer tables that have 400 people in common."""
    rng = random.Random(5)
    people = generate_people(rng, 1500)
    dwh_accounts = people[:1100]
    ext_accounts = [make_duplicate_account(rng, person) for person in people[700:]]
    return write_tables(
        tmp_path_factory.mktemp("people"),
        {CUSTOMER.table: dwh_accounts, EXT_CUSTOMERS: ext_accounts},
    )


def test_matches_duplicate_accounts_with_high_precision_and_recall(spark, two_origins):
    pairs = customer_linkage_model(spark, two_origins).collect()
    is_true_match = [
        pair.customer_id_a == pair.customer_id_b
        for pair in pairs
        if pair.match_probability > 0.5
    ]
    assert sum(is_true_match) >= 0.97 * len(is_true_match)
    assert sum(is_true_match) >= 0.97 * 400


def test_shared_name_or_address_alone_has_low_match_probability(spark, two_origins):
    folder = TableFolder(spark, two_origins)
    accounts_df = union_accounts(
        {"dwh": folder.read(CUSTOMER.table), "ext": folder.read(EXT_CUSTOMERS)}
    )
    with ScratchSpace(spark) as scratch:
        weights = train_match_weights(build_distinct_records(accounts_df, scratch))
    comparison_vectors = [
        ["same" if field == shared_field else "different" for field in MATCH_FIELDS]
        for shared_field in ("name", "address")
    ]
    pairs_df = create_small_df(
        spark,
        ", ".join(f"{name} string" for name in COMPARISON_LEVELS),
        comparison_vectors,
    )
    assert all(
        probability < 0.1
        for (probability,) in pairs_df.select(weights.probability()).collect()
    )


def test_large_block_scores_all_candidates_but_skips_pairs_sharing_only_a_frequent_value(
    spark, tmp_path
):
    def make_shared_email_customer(index: int, **overrides) -> dict:
        birthday = date(1970, 1, 1) + timedelta(index)
        return (
            customer(
                index, customer_email="office@example.test", customer_birthday=birthday
            )
            | overrides
        )

    dwh_accounts = [
        *map(make_shared_email_customer, range(300)),
        make_shared_email_customer(7, customer_id=1000),
        make_shared_email_customer(7, customer_id=1001),
    ]
    candidates = [
        make_shared_email_customer(7, customer_id=2000),
        make_shared_email_customer(7, customer_id=2001),
        make_shared_email_customer(2002, customer_address="7 Loom Lane"),
        make_shared_email_customer(
            7,
            customer_id=2003,
            customer_name="custmoer 7",
            customer_email=None,
            customer_address="away",
        ),
    ]
    folder = write_tables(
        tmp_path,
        {
            CUSTOMER.table: dwh_accounts,
            EXT_CUSTOMERS: [
                *map(make_shared_email_customer, range(300, 600)),
                *candidates,
            ],
        },
    )
    pairs_df = customer_linkage_model(spark, folder).select(
        "customer_id_a", "customer_id_b"
    )
    assert to_multiset(pairs_df) == {
        (a, b): 1 for a in (7, 1000, 1001) for b in range(2000, 2004)
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_pairs_are_unique_and_have_valid_probabilities(spark, request, tables):
    pairs = customer_linkage_model(spark, request.getfixturevalue(tables)).collect()
    assert len({pair[:4] for pair in pairs}) == len(pairs)
    assert all(
        pair.origin_a < pair.origin_b and 0 <= pair.match_probability <= 1
        for pair in pairs
    )
