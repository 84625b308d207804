"""Helpers for writing small test tables and comparing query results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from loomhouse.schemas import STAR_TABLES, Table
from loomhouse.sources.extracts import SOURCE_TABLES

ALL_TABLES = (*SOURCE_TABLES, *STAR_TABLES)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(15,2)": pa.decimal128(15, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Sequence[dict]]) -> str:
    """Append one Parquet file to each given table in `data_dir`. Any other missing tables are created empty."""
    for table in ALL_TABLES:
        path = data_dir / f"{table.name}.parquet"
        if table in rows_by_table or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
            )
            arrow_table = pa.Table.from_pylist(
                list(rows_by_table.get(table, [])), schema
            )
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the result."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_multiset(
    data: DataFrame | pa.Table, exclude_cols: Collection[str] = ()
) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        table[name].to_pylist()
        for name in table.column_names
        if name not in exclude_cols
    ]
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*columns, strict=True)
    )


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, generated_cols: Sequence[str] = ()
) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB result of `sql`.

    The ID values in `generated_cols` are not compared, but the first such column must be unique and non-null.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} in {data_dir}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} is not {expected.schema}"
    actual_rows = to_multiset(actual, generated_cols)
    expected_rows = to_multiset(expected, generated_cols)
    assert (
        actual_rows == expected_rows
    ), f"{data_dir}: surplus {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"
    if generated_cols:
        ids = set(actual[generated_cols[0]].to_pylist()) - {None}
        assert (
            len(ids) == actual.num_rows
        ), f"{generated_cols[0]} is not unique in {data_dir}"


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
