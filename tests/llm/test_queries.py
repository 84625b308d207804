"""Test the LLM queries against reference SQL, through the CLI, and under shuffle output loss."""

from __future__ import annotations

import duckdb
import pytest

from loomhouse.llm.__main__ import main
from loomhouse.llm.queries import minhash_dedup, read_table, substring_dedup
from loomhouse.session import settings
from loomhouse.statements import statement
from tests.support import to_multiset
from tests.test_lost_executors import SHUFFLE_HEAVY_CONF, losing_shuffle_output


def assert_matches_statement(result, statement_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement(statement_name)).to_arrow_table()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert to_multiset(result) == to_multiset(expected)


def test_minhash_dedup_matches_all_pairs_comparison(spark, larger_dir):
    assert_matches_statement(
        minhash_dedup(spark, larger_dir).toArrow(), "minhash_dedup", larger_dir
    )


def test_substring_dedup_is_unaffected_by_lost_shuffle_output(spark, sample_dir):
    with settings(spark, SHUFFLE_HEAVY_CONF), losing_shuffle_output(
        spark
    ) as affected_jobs:
        result = substring_dedup(spark, sample_dir).toArrow()
    assert affected_jobs
    assert_matches_statement(result, "substring_dedup", sample_dir)


@pytest.mark.parametrize(
    ("name", "table"), [("embedding_dedup", "embeddings"), ("url_verdicts", "pages")]
)
def test_cli_writes_one_row_per_input_row(spark, sample_dir, tmp_path, name, table):
    main([name, "--data", sample_dir, "--output", f"{tmp_path}/result.parquet"])
    assert (
        read_table(spark, str(tmp_path), "result").count()
        == read_table(spark, sample_dir, table).count()
    )
