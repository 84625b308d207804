"""Model training and scoring on a folder of star schema tables or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loomhouse.marketing.queries import AS_OF
from loomhouse.models.churn import predict_churn
from loomhouse.models.completion import predict_completion_days
from loomhouse.models.product_types import predict_types
from loomhouse.models.recommendations import recommend_craftsmen
from loomhouse.models.segments import segment_customers
from loomhouse.schemas import FACTS, PRODUCT
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import open_tables

CHURN_CUTOFF = date(2024, 6, 1)
TRAINING_CUTOFF = date(2024, 7, 1)
RECOMMENDATION_CUTOFF = date(2024, 9, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, count: int = 6
) -> DataFrame:
    """Cluster customers into marketing segments by recency, frequency and monetary value."""
    return segment_customers(StarSchema.open(spark, data_dir), as_of, count)


def customer_churn_scores(
    spark: SparkSession,
    data_dir: str,
    cut: date = CHURN_CUTOFF,
    horizon_days: int = 180,
) -> DataFrame:
    """Predict each customer's churn probability at the cutoff date and return it with the actual outcome."""
    return predict_churn(open_tables(spark, data_dir).read(FACTS), cut, horizon_days)


def craftsman_recommendations(
    spark: SparkSession,
    data_dir: str,
    cut: date = RECOMMENDATION_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend craftsmen to each customer based on purchase history before the cutoff date."""
    return recommend_craftsmen(open_tables(spark, data_dir).read(FACTS), cut, count)


def completion_days_forecast(
    spark: SparkSession, data_dir: str, cut: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict days to completion for each order placed on or after the cutoff date."""
    tables = open_tables(spark, data_dir)
    return predict_completion_days(tables.read(FACTS), tables.read(PRODUCT.table), cut)


def product_type_prediction(
    spark: SparkSession, data_dir: str, cut: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the category of new and uncategorised products, since the report rejects a null top category."""
    return predict_types(open_tables(spark, data_dir).read(PRODUCT.table), cut)
