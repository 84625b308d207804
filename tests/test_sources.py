from __future__ import annotations

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from loomhouse.schemas import FACTS, S1_WIDE, S3_CUSTOMERS, Table
from loomhouse.sources.tables import FORMAT_OPTIONS, CatalogTables, TableFolder, export
from tests.support import to_multiset, write_tables


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_edge_case_values_round_trip_in_every_format(
    spark, awkward_dir, tmp_path, file_format
):
    export_folder = TableFolder(spark, str(tmp_path), file_format)
    for table in (S1_WIDE, FACTS):
        original_df = TableFolder(spark, awkward_dir).read(table)
        export(original_df, export_folder.path(table), file_format)
        assert to_multiset(export_folder.read(table)) == to_multiset(original_df)


def test_reading_malformed_csv_row_raises(spark, tmp_path):
    # Synthetic row with a deliberately invalid birthday.
    lines = [
        ",".join(S3_CUSTOMERS.columns),
        "1,Ann,1 Loom Lane,yesterday,ann@example.test",
    ]
    (tmp_path / "s3_customers.csv").write_text("\n".join(lines))
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        TableFolder(spark, str(tmp_path), "csv").read(S3_CUSTOMERS).collect()


def test_catalog_tables_are_cast_to_the_declared_schema(spark):
    table = Table("prices", {"product_id": "bigint", "product_price": "decimal(15,2)"})
    spark.sql(
        "SELECT 12 AS product_price, 'x' AS remark, 7 AS product_id"
    ).createOrReplaceTempView("shop")
    df = CatalogTables(spark, {"prices": "shop"}).read(table)
    assert dict(df.dtypes) == table.types
    assert to_multiset(df) == {(7, Decimal("12.00")): 1}


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="f_order"):
        TableFolder(spark, str(tmp_path)).stream(FACTS)
    assert TableFolder(spark, write_tables(tmp_path, {})).stream(FACTS).isStreaming
