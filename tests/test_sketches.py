"""Tests that sketch estimates stay within their error bounds and all other columns are exact."""

from __future__ import annotations

import pytest

from loomhouse.quality.queries import approx_source_profile
from loomhouse.sales.queries import approx_monthly_buyers
from loomhouse.sources.extracts import SOURCE_TABLES
from loomhouse.statements import statement
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_monthly_buyers_are_within_tolerance(spark, folder):
    estimated = {
        row[:2]: row[2:] for row in approx_monthly_buyers(spark, folder).collect()
    }
    assert estimated == {
        (period, product_type): (
            orders,
            approx_count(buyers),
            approx_count(yearly_buyers),
        )
        for period, product_type, orders, buyers, yearly_buyers in to_multiset(
            run_sql(folder, statement("exact_monthly_buyers"))
        )
    }


def test_source_profile_matches_reference_statistics(spark, folder):
    expected = {}
    for table in SOURCE_TABLES:
        for column, values in run_sql(folder, f"FROM {table.name}").to_pydict().items():
            non_null_values = [value for value in values if value is not None]
            blank_count = max_length = None
            if table.types[column] == "string":
                blank_count = sum(not text.strip(" ") for text in non_null_values)
                max_length = max(map(len, non_null_values), default=None)
            counts = (len(values), len(values) - len(non_null_values))
            expected[table.name, column] = (
                *counts,
                blank_count,
                max_length,
                approx_count(len(set(non_null_values))),
            )
    assert {
        row[:2]: row[2:] for row in approx_source_profile(spark, folder).collect()
    } == expected
