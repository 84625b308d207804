"""Definitions of the four source order systems and denormalization of their extracts to a common schema."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse import schemas
from loomhouse.operators.frames import fits_broadcast, union_all
from loomhouse.operators.salting import SaltedJoiner, sample_rows
from loomhouse.schemas import WIDE_COLUMNS, Table
from loomhouse.sources.digests import ColumnHasher
from loomhouse.sources.tables import TableSource


@dataclass(frozen=True)
class Lookup:
    """A lookup table joined to a system's orders on `key`; `role` names the entity its rows represent."""

    role: str
    table: Table
    key: tuple[str, ...]


@dataclass(frozen=True)
class OrderSystem:
    """A source system whose tables together provide every column of the wide order schema."""

    name: str
    orders: Table
    lookups: tuple[Lookup, ...] = ()

    @property
    def tables(self) -> tuple[Table, ...]:
        return (self.orders, *(lookup.table for lookup in self.lookups))


S2_LISTING = Lookup("listing", schemas.S2_LISTINGS, ("craftsman_id", "product_id"))
ACQUIRED_SITE = OrderSystem(
    "ext",
    schemas.EXT_ORDERS,
    (Lookup("customer", schemas.EXT_CUSTOMERS, ("customer_id",)),),
)
ORDER_SYSTEMS = (
    OrderSystem("s1", schemas.S1_WIDE),
    OrderSystem("s2", schemas.S2_ORDERS, (S2_LISTING,)),
    OrderSystem(
        "s3",
        schemas.S3_ORDERS,
        (
            Lookup("craftsman", schemas.S3_CRAFTSMEN, ("craftsman_id",)),
            Lookup("customer", schemas.S3_CUSTOMERS, ("customer_id",)),
        ),
    ),
    ACQUIRED_SITE,
)
SOURCE_TABLES = tuple(table for system in ORDER_SYSTEMS for table in system.tables)
_ACCOUNT_COLUMNS = (*schemas.CUSTOMER.key, *schemas.CUSTOMER.values)
_ACCOUNT_SCHEMAS = (
    schemas.CUSTOMER_COLUMNS,
    schemas.ids("customer")
    | dict.fromkeys(ColumnHasher.columns(_ACCOUNT_COLUMNS), "binary"),
)


@dataclass(frozen=True)
class Extract:
    """One extract of a source system's tables. `columns` lists the columns of its wide rows."""

    system: OrderSystem
    orders: DataFrame
    lookups: Mapping[Lookup, DataFrame]
    hot_ids: SaltedJoiner
    columns: tuple[str, ...] = tuple(WIDE_COLUMNS)

    def where(self, condition: Column) -> Extract:
        return replace(self, orders=self.orders.where(condition))

    def sample(self) -> Extract:
        return replace(self, orders=sample_rows(self.orders))

    def shortened(self, hasher: ColumnHasher) -> Extract:
        """Return a copy with text columns hashed at scan time and rows with incomplete natural keys dropped."""
        return replace(
            self,
            orders=hasher.shorten(self.orders),
            lookups={
                lookup: hasher.shorten(lookup_df)
                for lookup, lookup_df in self.lookups.items()
            },
            columns=tuple(hasher.columns(self.columns)),
        )

    def wide_rows(self, columns: Collection[str] | None = None) -> DataFrame:
        """Join each order to every distinct matching lookup row, dropping unmatched orders.

        Lookups are deduplicated first to avoid join fan-out on accounts with many orders.
        If `columns` is given, other columns are pruned and lookups are deduplicated on the remaining ones.
        """
        df, columns = self.orders, self.columns if columns is None else columns
        for lookup, lookup_df in self.lookups.items():
            required_columns = [
                name
                for name in lookup_df.columns
                if name in columns or name in lookup.key
            ]
            df = self.hot_ids.join(
                df, lookup_df.select(required_columns).distinct(), lookup.key
            )
        return df.select(*columns)


def read_extracts(
    tables: TableSource,
    systems: Sequence[OrderSystem] = ORDER_SYSTEMS,
    read_orders: Callable[[Table], DataFrame] | None = None,
) -> list[Extract]:
    """Read each system's extract. `read_orders` overrides the reader for order tables, e.g. to stream them."""
    extracts = []
    for system in systems:
        orders_df = (read_orders or tables.read)(system.orders)
        lookups = {lookup: tables.read(lookup.table) for lookup in system.lookups}
        joiner = SaltedJoiner(
            sample_rows(orders_df), [lookup.key for lookup in lookups], "order_id"
        )
        extracts.append(Extract(system, orders_df, lookups, joiner))
    return extracts


def wide_rows(
    extracts: Sequence[Extract], columns: Collection[str] | None = None
) -> DataFrame:
    """Union the wide rows of all extracts, keeping duplicates and adding the system name as `source`."""
    return union_all(
        extract.wide_rows(columns).select(
            F.lit(extract.system.name).alias("source"), "*"
        )
        for extract in extracts
    )


def consolidate_extracts(extracts: Sequence[Extract]) -> DataFrame:
    """Return the wide rows to stage for a load, deduplicated across all source systems.

    Duplicate rows share a customer ID. When the accounts are too large to broadcast, the shuffle for the account
    join therefore also co-locates duplicates, and deduplication needs no additional shuffle.
    """
    order_dfs, account_dfs = zip(
        *(
            _split_orders_and_accounts(extract, index)
            for index, extract in enumerate(extracts)
        ),
        strict=True,
    )
    account_dfs = [df for df in account_dfs if df is not None]
    if all(map(fits_broadcast, account_dfs)):
        return wide_rows(extracts).drop("source").distinct()

    join_key = ["customer_id"]
    sample_df = union_all(
        sample_rows(extract.orders).select(join_key) for extract in extracts
    )
    orders_df, accounts_df = SaltedJoiner(sample_df, [join_key], "order_id").salted(
        union_all(order_dfs), union_all(account_dfs), join_key
    )
    # Customer IDs are local to each source system. The coalesce keeps this predicate out of the shuffle keys.
    is_same_system = F.coalesce(F.col("_looks_in") == F.col("_system"), F.lit(False))
    joined_df = orders_df.join(
        accounts_df.withColumnsRenamed(
            {"customer_id": "_account_id", "_salt": "_account_salt"}
        ),
        (F.col("customer_id") == F.col("_account_id"))
        & (F.col("_salt") == F.col("_account_salt"))
        & is_same_system,
        "left",
    )
    columns = extracts[0].columns
    account_columns = [
        name for name in columns if f"_account_{name}" in accounts_df.columns
    ]
    return (
        joined_df.where(F.isnull("_looks_in") | F.isnotnull("_system"))
        .withColumns(
            {name: F.coalesce(name, f"_account_{name}") for name in account_columns}
        )
        .select(*columns, "_salt")
        .distinct()
        .drop("_salt")
    )


def _split_orders_and_accounts(
    extract: Extract, system_index: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split an extract into wide rows with null account columns and a deduplicated accounts table.

    If the system has no compatible accounts table, return the complete wide rows and None.
    """
    for lookup, lookup_df in extract.lookups.items():
        if (
            lookup.key == ("customer_id",)
            and dict(lookup_df.dtypes) in _ACCOUNT_SCHEMAS
        ):
            account_columns = [
                name for name in lookup_df.columns if name not in lookup.key
            ]
            other_lookups = {
                other: df for other, df in extract.lookups.items() if other != lookup
            }
            orders_df = extract.orders.withColumns(
                dict.fromkeys(account_columns, F.lit(None))
            )
            wide_df = replace(
                extract, orders=orders_df, lookups=other_lookups
            ).wide_rows()
            accounts_df = lookup_df.distinct().withColumnsRenamed(
                {name: f"_account_{name}" for name in account_columns}
            )
            return wide_df.withColumn(
                "_looks_in", F.lit(system_index)
            ), accounts_df.withColumn("_system", F.lit(system_index))
    return extract.wide_rows().withColumn("_looks_in", F.lit(None)), None
