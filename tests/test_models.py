"""Tests for model quality on held-out data after the cutoff date, and for leakage of that data into training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomhouse.models import queries
from loomhouse.models.churn import predict_churn
from loomhouse.models.completion import predict_completion_days
from loomhouse.models.product_types import predict_types
from loomhouse.models.recommendations import recommend_craftsmen
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, FACTS, PRODUCT
from loomhouse.sources.tables import TableFolder
from loomhouse.statements import statement
from tests.rows import craftsman, customer, make_fact, product
from tests.support import assert_matches_sql, to_multiset, run_sql, write_tables

# Maps each model to its predicted columns and the reference SQL statement for the remaining columns.
DETERMINISTIC_PARTS = {
    "customer_segments": (["segment"], "customers_to_segment"),
    "customer_churn_scores": (["churn_probability"], "churn_outcomes"),
    "craftsman_recommendations": (["craftsman_id", "score"], "recommendation_places"),
    "completion_days_forecast": (["predicted_days"], "orders_to_forecast"),
    "product_type_prediction": (["predicted_type"], "products_to_classify"),
}


@pytest.fixture(scope="module")
def single_order_dir(tmp_path_factory) -> str:
    rows = {
        FACTS: make_fact(1),
        CUSTOMER.table: customer(1),
        CRAFTSMAN.table: craftsman(1),
    }
    products = [
        product(1, product_name=None, product_description=None),
        product(2, product_type=None),
    ]
    tables = {table: [row] for table, row in rows.items()} | {PRODUCT.table: products}
    return write_tables(tmp_path_factory.mktemp("single"), tables)


@pytest.mark.parametrize("tables", ["awkward_dir", "single_order_dir", "empty_dir"])
@pytest.mark.parametrize("name", DETERMINISTIC_PARTS)
def test_every_row_gets_a_prediction_on_edge_case_inputs(spark, request, name, tables):
    folder, (predicted_columns, statement_name) = (
        request.getfixturevalue(tables),
        DETERMINISTIC_PARTS[name],
    )
    result_df = getattr(queries, name)(spark, folder)
    assert_matches_sql(
        result_df.drop(*predicted_columns), folder, statement(statement_name)
    )
    assert (
        result_df.select(predicted_columns).toArrow().to_pandas().notna().all(axis=None)
    )


def test_segments_are_compact_and_non_empty(spark, larger_dir):
    customers_pdf = queries.customer_segments(spark, larger_dir).toArrow().to_pandas()
    features = np.log1p(
        customers_pdf[["count_order", "customer_money", "recency_days"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert (
        squared_distances[np.arange(len(features)), customers_pdf.segment].sum()
        <= 0.35 * features.size
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95


def test_churn_scores_meet_auc_and_brier_score_thresholds(spark, larger_dir):
    scores_pdf = queries.customer_churn_scores(spark, larger_dir).toArrow().to_pandas()
    churned = scores_pdf.churned
    probability = scores_pdf.churn_probability
    roc_auc = (probability.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
        ~churned
    ).sum()
    assert roc_auc >= 0.85
    assert ((probability - churned) ** 2).mean() <= 0.75 * churned.var(ddof=0)


def test_recommendations_beat_popularity_baseline(spark, larger_dir):
    recommendations_pdf = (
        queries.craftsman_recommendations(spark, larger_dir)
        .toArrow()
        .to_pandas()
        .sort_values("place")
    )
    facts_pdf = run_sql(
        larger_dir, "FROM f_order WHERE order_created_date IS NOT NULL"
    ).to_pandas()
    is_holdout = facts_pdf.order_created_date >= queries.RECOMMENDATION_CUTOFF
    popular_ids = set(
        facts_pdf[~is_holdout]
        .groupby("craftsman_id")
        .customer_id.nunique()
        .nlargest(10)
        .index
    )
    recommended = recommendations_pdf.groupby("customer_id").craftsman_id.agg(set)
    holdout_pdf = facts_pdf[is_holdout & facts_pdf.customer_id.isin(recommended.index)]
    relevant = holdout_pdf.groupby("customer_id").craftsman_id.agg(set)

    recall = np.mean(
        [
            len(craftsman_ids & recommended[customer_id]) / len(craftsman_ids)
            for customer_id, craftsman_ids in relevant.items()
        ]
    )
    assert recall >= 1.3 * np.mean(
        [
            len(craftsman_ids & popular_ids) / len(craftsman_ids)
            for craftsman_ids in relevant
        ]
    )
    assert set(recommended.map(len)) == {10}
    assert recommendations_pdf.groupby(
        "customer_id"
    ).score.is_monotonic_decreasing.all()


def test_forecast_beats_median_baseline(spark, larger_dir):
    completed_pdf = (
        queries.completion_days_forecast(spark, larger_dir)
        .dropna()
        .toArrow()
        .to_pandas()
    )
    median_days = run_sql(
        larger_dir,
        """SELECT median(order_completion_date - order_created_date) FROM f_order
        WHERE order_status = 'done' AND order_completion_date BETWEEN order_created_date AND '2024-06-30'""",
    )[0][0].as_py()
    mae = (completed_pdf.predicted_days - completed_pdf.actual_days).abs().mean()
    assert mae <= 0.8 * (median_days - completed_pdf.actual_days).abs().mean()


def test_product_type_prediction_meets_holdout_accuracy_threshold(spark, larger_dir):
    labeled_rows = (
        queries.product_type_prediction(spark, larger_dir)
        .dropna(subset="known_type")
        .collect()
    )
    assert (
        np.mean([row.known_type == row.predicted_type for row in labeled_rows]) >= 0.7
    )


def test_churn_scores_and_recommendations_ignore_facts_after_cutoff(spark, sample_dir):
    facts_df = TableFolder(spark, sample_dir).read(FACTS)
    cutoff = queries.CHURN_CUTOFF
    train_df = facts_df.where(F.col("order_created_date") < cutoff).repartition(3)
    with_holdout, without_holdout = (
        to_multiset(predict_churn(df, cutoff, 180), ["churned"])
        for df in (facts_df, train_df)
    )
    assert with_holdout == without_holdout
    assert to_multiset(recommend_craftsmen(facts_df, cutoff, 10)) == to_multiset(
        recommend_craftsmen(train_df, cutoff, 10)
    )


def test_forecasts_and_type_predictions_ignore_holdout_labels(spark, sample_dir):
    tables = TableFolder(spark, sample_dir)
    cutoff = queries.TRAINING_CUTOFF
    facts_df = tables.read(FACTS)
    products_df = tables.read(PRODUCT.table)

    def mask_holdout_labels(df, label_column: str, date_column: str):
        return df.withColumn(
            label_column, F.when(F.col(date_column) < cutoff, F.col(label_column))
        )

    masked_facts_df = mask_holdout_labels(
        facts_df, "order_completion_date", date_column="order_created_date"
    )
    with_labels, without_labels = (
        to_multiset(predict_completion_days(df, products_df, cutoff), ["actual_days"])
        for df in (facts_df, masked_facts_df)
    )
    assert with_labels == without_labels
    masked_products_df = mask_holdout_labels(
        products_df, "product_type", date_column="load_dttm"
    )
    with_labels, without_labels = (
        to_multiset(predict_types(df, cutoff), ["known_type"])
        for df in (products_df, masked_products_df)
    )
    assert with_labels == without_labels
