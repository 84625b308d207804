"""Naive Bayes classifier that predicts a product's category from its name and description.

The model is a DataFrame with one row per word and scoring is a join, so it scales to any vocabulary size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions.dates import start_of_day
from loomhouse.functions.text import normalize_text
from loomhouse.operators.joins import splittable_join
from loomhouse.operators.winners import first_by
from loomhouse.storage.scratch import ScratchSpace, materialize

# Match letter-only tokens, which excludes sizes and article numbers.
_WORD_PATTERN = r"(?U)\b\p{L}+\b"


def predict_types(products: DataFrame, cutoff: date) -> DataFrame:
    """Return `predicted_type` for products with no type or loaded on or after `cutoff`, training on the rest."""
    products = products.withColumn("known_type", normalize_text("product_type"))
    is_training = F.isnotnull("known_type") & (
        F.col("load_dttm") < start_of_day(cutoff)
    )
    # A product has one row per price, so deduplicate to count its text only once in training.
    training_data = products.where(is_training).select(
        "known_type", "product_name", "product_description"
    )
    model = _fit_naive_bayes(training_data.distinct())
    scoring_data = products.where(~is_training)
    if model.isEmpty():
        return scoring_data.select(
            "product_id",
            "known_type",
            F.lit(None).cast("string").alias("predicted_type"),
        )

    key_columns = ["product_id", "known_type"]
    known_words = splittable_join(
        scoring_data.select(*key_columns, F.explode(_extract_features()).alias("word")),
        model,
        ["word"],
    )
    type_scores = (
        known_words.select(
            *key_columns, "word", F.posexplode("weights").alias("place", "weight")
        )
        .groupBy(*key_columns, F.col("weight.type"))
        .agg(
            F.sum("weight.gain").alias("gain"),
            F.sum("weight.cost").alias("cost"),
            F.count_if((F.col("place") == 0) & (F.col("word") != "")).alias("words"),
        )
    )
    neg_log_prob = F.sum("words").over(Window.partitionBy(*key_columns)) * F.col(
        "cost"
    ) - F.col("gain")
    predicted_type = first_by("type", "surprise").alias("predicted_type")
    return (
        type_scores.withColumn("surprise", neg_log_prob)
        .groupBy(*key_columns)
        .agg(predicted_type)
    )


def _fit_naive_bayes(training_data: DataFrame) -> DataFrame:
    """Return `weights` per `word`: its log count (`gain`) for each `type` it occurs in, with add-one smoothing.

    The empty-string token holds each type's unnormalised log prior as `gain`, and its log normaliser as
    `cost`, which is applied once per in-vocabulary word.
    """
    tokens = training_data.select(
        F.col("known_type").alias("type"), F.explode(_extract_features()).alias("word")
    )
    with ScratchSpace(training_data.sparkSession) as scratch:
        counts = scratch.table(tokens.groupBy("word", "type").count())
        is_word = F.col("word") != ""
        vocab_size = counts.where(is_word).select("word").distinct().count()
        priors = counts.groupBy("type").agg(
            F.lit("").alias("word"),
            _fixed_point_log(F.sum(F.when(~is_word, F.col("count")))).alias("gain"),
            _fixed_point_log(
                F.zeroifnull(F.sum(F.when(is_word, F.col("count"))))
                + max(vocab_size, 1)
            ).alias("cost"),
        )
        log_counts = counts.where(is_word).select(
            "type", "word", _fixed_point_log(F.col("count") + 1).alias("gain")
        )
        weights = F.collect_list(F.struct("type", "gain", "cost")).alias("weights")
        return materialize(
            priors.unionByName(log_counts, allowMissingColumns=True)
            .groupBy("word")
            .agg(weights)
        )


def _fixed_point_log(count: Column) -> Column:
    """Return the natural log as an integer scaled by 1e9.

    Integer sums are independent of row order, so identical texts get identical predictions.
    """
    return (F.ln(count) * 1e9).cast("bigint")


def _extract_features() -> Column:
    """Return a product's distinct tokens. Name tokens are more informative, so a prefix keeps them separate.

    Every product also gets an empty-string token, so it is scored for every type even with no known words.
    """
    name_tokens = F.transform(
        _tokenize("product_name"), lambda token: F.concat(F.lit("name:"), token)
    )
    return F.array_distinct(
        F.concat(F.lit([""]), name_tokens, _tokenize("product_description"))
    )


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(column, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
