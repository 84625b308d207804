"""Customer segmentation using k-means on recency, frequency and monetary (RFM) metrics."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.money import MONEY_TYPE
from loomhouse.marketing.loyalty import compute_rfm_metrics
from loomhouse.operators.frames import observe_metrics
from loomhouse.session import run_concurrently
from loomhouse.sources.star import StarSchema
from loomhouse.storage.scratch import materialize

FEATURES = ("count_order", "customer_money", "recency_days")
# Convergence tolerance in standard deviations: k-means stops once no centroid moves further than this.
_TOLERANCE = 0.005
_MAX_ITERATIONS = 100
_SEEDS = range(3)


def segment_customers(star: StarSchema, as_of: date, num_segments: int) -> DataFrame:
    """Return each buyer's RFM metrics and `segment`, numbered from 0 by ascending centroid spend.

    The metrics are long-tailed, so they are log-transformed and scaled to unit variance before clustering.
    """
    rfm_df = compute_rfm_metrics(star, as_of).select(
        "customer_id",
        F.col("frequency").alias("count_order"),
        F.greatest("monetary", F.lit(0)).cast(MONEY_TYPE).alias("customer_money"),
        "recency_days",
    )
    rfm_df, observation = observe_metrics(
        rfm_df, **{name: F.round(F.stddev_pop(F.log1p(name)), 12) for name in FEATURES}
    )
    rfm_df = materialize(rfm_df)
    stddevs = observation.get
    if not any(stddevs.values()):
        return rfm_df.withColumn("segment", F.lit(0))

    scaled_features = [F.log1p(name) / (stddevs[name] or 1) for name in FEATURES]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    model = _fit_best_kmeans(features_df, num_segments)
    centroid_spends = [
        centroid[FEATURES.index("customer_money")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features_df).select(
        *rfm_df.columns, segment.alias("segment")
    )


def _fit_best_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost model across several seeds, since a single run may waste clusters on outliers."""
    estimators = (
        KMeans(k=num_segments, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS)
        for seed in _SEEDS
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)
