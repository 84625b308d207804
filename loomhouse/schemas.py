"""Schema definitions for the source extracts and the star schema they are loaded into."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from loomhouse.functions.money import PRICE_TYPE


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns and SQL types.

    `partition_by` is a SQL expression whose values are non-null and contain only letters, digits and dashes. The
    warehouse stores one directory per value, so a write replaces only the affected partitions. Files are sorted
    by the `sort_by` column to enable data skipping. A table with a unique `key` supports row-level updates.
    Rows are matched with `null_safe_join`; see that function for `shuffle_by`.
    """

    name: str
    types: dict[str, str] = field(hash=False)
    partition_by: str | None = None
    sort_by: str | None = None
    key: tuple[str, ...] = ()
    shuffle_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def with_columns(self, **types: str) -> Table:
        """Return a copy with the given columns added or their types overridden."""
        return replace(self, types=self.types | types)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: rows are matched on the natural `key`, and a load overwrites their `values`."""

    entity: str
    table: Table
    key: tuple[str, ...]
    values: tuple[str, ...]

    @property
    def id(self) -> str:
        return f"{self.entity}_id"


def ids(*entities: str) -> dict[str, str]:
    """Return the ID column definitions for the given entities."""
    return {f"{entity}_id": "bigint" for entity in entities}


def bucket_partition_expr(*key_columns: str) -> str:
    """Return a hash-bucket `partition_by` expression for tables whose lookup key has no natural ordering."""
    return f"concat('b', pmod(xxhash64({', '.join(key_columns)}), 32))"


def _person_columns(role: str) -> dict[str, str]:
    types_by_suffix = {
        "id": "bigint",
        "name": "string",
        "address": "string",
        "birthday": "date",
        "email": "string",
    }
    return {
        f"{role}_{suffix}": sql_type for suffix, sql_type in types_by_suffix.items()
    }


ORDER_STATE_COLUMNS = {
    "order_created_date": "date",
    "order_completion_date": "date",
    "order_status": "string",
}
ORDER_COLUMNS = ids("order") | ORDER_STATE_COLUMNS
CRAFTSMAN_COLUMNS = _person_columns("craftsman")
CUSTOMER_COLUMNS = _person_columns("customer")
PRODUCT_COLUMNS = ids("product") | {
    "product_name": "string",
    "product_description": "string",
    "product_type": "string",
    "product_price": PRICE_TYPE,
}
LOAD_TIME = {"load_dttm": "timestamp_ntz"}
WIDE_COLUMNS = ORDER_COLUMNS | CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS | CUSTOMER_COLUMNS
CREATED_MONTH_PARTITION_EXPR = (
    "coalesce(date_format(order_created_date, 'yyyy-MM'), 'undated')"
)

S1_WIDE = Table("s1_wide", WIDE_COLUMNS)
S2_LISTINGS = Table("s2_masters_products", CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS)
S2_ORDERS = Table(
    "s2_orders_customers",
    ORDER_COLUMNS | ids("craftsman", "product") | CUSTOMER_COLUMNS,
)
S3_ORDERS = Table(
    "s3_orders", ORDER_COLUMNS | ids("craftsman", "customer") | PRODUCT_COLUMNS
)
S3_CRAFTSMEN = Table("s3_craftsmen", CRAFTSMAN_COLUMNS)
S3_CUSTOMERS = Table("s3_customers", CUSTOMER_COLUMNS)
EXT_ORDERS = Table(
    "ext_products_orders",
    ORDER_COLUMNS | CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS | ids("customer"),
)
EXT_CUSTOMERS = Table("ext_customers", CUSTOMER_COLUMNS)

CRAFTSMAN = Dimension(
    "craftsman",
    Table("d_craftsman", CRAFTSMAN_COLUMNS | LOAD_TIME, key=("craftsman_id",)),
    key=("craftsman_name", "craftsman_email"),
    values=("craftsman_address", "craftsman_birthday"),
)
CUSTOMER = Dimension(
    "customer",
    Table("d_customer", CUSTOMER_COLUMNS | LOAD_TIME, key=("customer_id",)),
    key=("customer_name", "customer_email"),
    values=("customer_address", "customer_birthday"),
)
PRODUCT = Dimension(
    "product",
    Table("d_product", PRODUCT_COLUMNS | LOAD_TIME, key=("product_id",)),
    key=("product_name", "product_description", "product_price"),
    values=("product_type",),
)
DIMENSIONS = (CRAFTSMAN, CUSTOMER, PRODUCT)

FACTS = Table(
    "f_order",
    ids("order", "product", "craftsman", "customer") | ORDER_STATE_COLUMNS | LOAD_TIME,
    partition_by=CREATED_MONTH_PARTITION_EXPR,
    sort_by="customer_id",
)
FACT_KEY = ("product_id", "craftsman_id", "customer_id", "order_created_date")
FACT_VALUES = ("order_completion_date", "order_status")
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACTS)

# IDs are local to each source system, so these columns identify an order across systems.
NATURAL_KEYS = tuple(column for dimension in DIMENSIONS for column in dimension.key)
ORDER_KEY = (*NATURAL_KEYS, "order_created_date")
