"""Test that replacing string columns with digests does not change how orders are deduplicated or joined."""

from __future__ import annotations

from pyspark.sql import functions as F

from loomhouse.load import queries
from loomhouse.operators.frames import create_small_df
from loomhouse.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    EXT_CUSTOMERS,
    EXT_ORDERS,
    NATURAL_KEYS,
    PRODUCT,
    S1_WIDE,
)
from loomhouse.session import settings
from loomhouse.sources.digests import ColumnHasher
from loomhouse.sources.tables import TableFolder
from loomhouse.statements import statement
from tests.support import assert_matches_sql, get_final_plan, write_tables
from tests.test_exact_text import FIRST, SECOND
from tests.test_shuffles import get_shuffle_keys


def test_resolves_keys_exactly_without_shuffling_on_string_columns(spark, tmp_path):
    overrides = [
        {"customer_address": None},
        {"customer_address": ""},
        {"craftsman_birthday": None},
        {"product_id": 9},
    ]
    unmatched_orders = [
        SECOND,
        FIRST | {"customer_email": None},
        FIRST | {"craftsman_name": "Craftsman 1"},
    ]
    tables = dict.fromkeys(
        (EXT_ORDERS, EXT_CUSTOMERS, CRAFTSMAN.table, PRODUCT.table), [FIRST]
    )
    tables[S1_WIDE] = [
        FIRST,
        FIRST,
        *(FIRST | override for override in overrides),
        *unmatched_orders,
    ]
    tables[CUSTOMER.table] = [
        FIRST,
        FIRST | {"customer_id": 2},
        FIRST | {"customer_id": 3, "customer_email": None},
    ]
    data_dir = write_tables(tmp_path, tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        resolved_df = queries._resolve_staged_facts(TableFolder(spark, data_dir))
        assert not any(
            column in keys
            for keys in get_shuffle_keys(get_final_plan(resolved_df))
            for column in (*NATURAL_KEYS, "address")
        )
        assert (
            sorted(row.customer_id for row in resolved_df.collect())
            == [1] * 5 + [2] * 5
        )
        assert_matches_sql(resolved_df, data_dir, statement("resolve_fact_keys"))


def test_digests_distinguish_keys_that_collide_when_concatenated_or_decoded(spark):
    # Synthetic keys; the last two names are intentionally malformed UTF-8.
    keys = [
        (b"a:", "b"),
        (b"a", ":b"),
        (b"a:1:b", ""),
        (b"a", "b:0:"),
        (b"\xfe", ""),
        (b"\xff", ""),
    ]
    customers_df = create_small_df(
        spark, "customer_name binary, customer_email string", keys
    )
    customers_df = customers_df.withColumn(
        "customer_name", F.col("customer_name").cast("string")
    )
    digests = [
        bytes(key)
        for _ in range(2)
        for (key,) in ColumnHasher().shorten(customers_df).collect()
    ]
    assert len(set(digests)) == 2 * len(keys) and set(map(len, digests)) == {16}
