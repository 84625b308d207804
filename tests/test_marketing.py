"""Tests for marketing edge cases not covered by the default dates and typical spend distribution."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from loomhouse.marketing import queries
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, FACTS, PRODUCT
from tests.rows import craftsman, customer, make_fact, product
from tests.support import to_multiset, write_tables


@pytest.mark.parametrize("celebrated", [date(2024, 2, 29), date(2025, 2, 28)])
def test_birthday_campaign_includes_leap_day_birthdays_every_year(
    spark, tmp_path, celebrated
):
    folder = write_tables(
        tmp_path, {CUSTOMER.table: [customer(1, customer_birthday=date(1996, 2, 29))]}
    )
    (row,) = queries.birthday_campaign(
        spark, folder, first_day=celebrated, days=1
    ).collect()
    assert (row.send_date, row.count_order, row.top_product_category) == (
        celebrated,
        0,
        None,
    )


def test_customers_with_equal_spend_share_rank_tier_and_rfm_scores(spark, tmp_path):
    customer_ids = range(900)
    orders = [
        make_fact(customer_id, customer_id=customer_id, order_status="done")
        for customer_id in customer_ids
    ]
    tables = {
        FACTS: [order | {"product_id": 2} for order in orders[:45]] + orders[45:],
        CUSTOMER.table: list(map(customer, customer_ids)),
        CRAFTSMAN.table: [craftsman(1)],
        PRODUCT.table: [product(1, "10"), product(2, "20")],
    }
    folder = write_tables(tmp_path, tables)
    tiers_df = queries.customer_loyalty_tiers(spark, folder).select(
        "spend_rank", "tier"
    )
    assert to_multiset(tiers_df) == Counter({(1, "gold"): 45, (46, "silver"): 855})
    scores_df = queries.customer_rfm_scores(spark, folder).select(
        "r_score", "f_score", "m_score"
    )
    assert to_multiset(scores_df) == Counter({(1, 1, 5): 45, (1, 1, 1): 855})
