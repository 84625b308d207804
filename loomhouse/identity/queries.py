"""Identity resolution queries over a folder of extracts.

Existing customers are read from `warehouse_dir`, which defaults to `data_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.identity.linkage import link_accounts
from loomhouse.identity.misspellings import suggest_matches
from loomhouse.identity.persons import cluster_accounts, aggregate_spend_per_person
from loomhouse.schemas import CUSTOMER, EXT_CUSTOMERS, S3_CUSTOMERS
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import TableFolder, open_tables


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster existing customers and the acquired site's accounts by person, following matches transitively."""
    dwh_customers = open_tables(spark, warehouse_dir or data_dir).read(CUSTOMER.table)
    return cluster_accounts(
        {"dwh": dwh_customers, "ext": TableFolder(spark, data_dir).read(EXT_CUSTOMERS)}
    )


def person_lifetime_spend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each person's lifetime spend across all their accounts, so loyalty credit is not split."""
    dwh_accounts = customer_identity_clusters(spark, data_dir, warehouse_dir).where(
        F.col("origin") == "dwh"
    )
    return aggregate_spend_per_person(
        StarSchema.open(spark, warehouse_dir or data_dir).purchases(), dwh_accounts
    )


def fuzzy_customer_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest an existing customer for each of the acquired site's accounts that would be loaded as new."""
    dwh_customers = open_tables(spark, warehouse_dir or data_dir).read(CUSTOMER.table)
    return suggest_matches(
        TableFolder(spark, data_dir).read(EXT_CUSTOMERS), dwh_customers
    )


def customer_linkage_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a record linkage model on name, email, address and birthday, and score cross-source account pairs."""
    dwh_customers = open_tables(spark, warehouse_dir or data_dir).read(CUSTOMER.table)
    folder = TableFolder(spark, data_dir)
    return link_accounts(
        {
            "dwh": dwh_customers,
            "ext": folder.read(EXT_CUSTOMERS),
            "s3": folder.read(S3_CUSTOMERS),
        }
    )
