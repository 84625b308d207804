"""Tests that every exact query matches its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from functools import partial

import pytest

from loomhouse.registry import QUERIES
from loomhouse.session import run_concurrently
from loomhouse.statements import statement
from tests.support import assert_matches_sql, run_sql

# These queries have no single correct result. Separate tests check their error bounds and held-out accuracy.
APPROXIMATE_QUERIES = {
    "approx_monthly_buyers",
    "approx_source_profile",
    "completion_days_forecast",
    "craftsman_recommendations",
    "customer_churn_scores",
    "customer_linkage_model",
    "customer_segments",
    "product_type_prediction",
}
GENERATED_IDS = {
    "merge_craftsman": ["craftsman_id"],
    "merge_customer": ["customer_id"],
    "merge_product": ["product_id"],
    "merge_fact_order": ["order_id"],
    "merge_fact_changed_only": ["order_id"],
    "report_first_build": ["id"],
    "stream_customer_upsert": ["customer_id"],
    "warehouse_first_load": ["order_id"],
    "warehouse_load": ["order_id", "product_id", "craftsman_id", "customer_id"],
}
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_query(folder: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folder),
            folder,
            statement(name),
            GENERATED_IDS.get(name, ()),
        )

    run_concurrently(
        spark,
        *(
            partial(check_query, folder)
            for folder in (awkward_dir, sample_dir, empty_dir)
        ),
    )


def test_every_reference_query_returns_rows_on_edge_case_tables(awkward_dir):
    assert [
        name
        for name in EXACT_QUERIES
        if run_sql(awkward_dir, statement(name)).num_rows == 0
    ] == []
