from __future__ import annotations

import zlib
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomhouse.llm.quality.classifier import train_quality_model
from loomhouse.llm.quality.features import SparseFeatures
from loomhouse.llm.quality.machine import FactorisationMachine, fit
from loomhouse.llm.queries import is_held_out, quality_scores, read_table
from loomhouse.operators.frames import create_small_df
from tests.llm.support import create_documents_df, generate_text, table
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id bigint, label int"
RNG = np.random.default_rng(1)
FM_MODEL = FactorisationMachine(
    RNG.normal(size=1), RNG.normal(size=6), RNG.normal(size=(3, 6))
)
FEATURES = SparseFeatures(
    np.array([0, 2, 3, 5, 1, 4, 2]), RNG.normal(size=7), np.array([0, 4, 4, 5, 7])
)


def test_logits_match_explicit_pairwise_interactions():
    for row, logit in enumerate(FM_MODEL.logits(FEATURES)[0]):
        row_slice = slice(*FEATURES.bounds[row : row + 2])
        entries = list(
            zip(FEATURES.indices[row_slice], FEATURES.values[row_slice], strict=True)
        )
        dot_products = FM_MODEL.factors.T @ FM_MODEL.factors
        interactions = sum(
            x * y * dot_products[i, j] for (i, x), (j, y) in combinations(entries, 2)
        )
        assert logit == pytest.approx(
            FM_MODEL.bias[0]
            + sum(FM_MODEL.linear[i] * x for i, x in entries)
            + interactions
        )


@pytest.mark.parametrize("name", ["bias", "linear", "factors"])
def test_gradients_match_finite_differences(name):
    labels = np.array([1, 0, 0, 1])
    value = getattr(FM_MODEL, name)

    def loss(delta: np.ndarray) -> float:
        probs = replace(FM_MODEL, **{name: value + delta}).probabilities(FEATURES)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    delta = np.random.default_rng(2).normal(0, 1e-6, value.shape)
    expected = (loss(delta) - loss(-delta)) / 2
    assert (FM_MODEL.gradients(FEATURES, labels)[name] * delta).sum() == pytest.approx(
        expected, rel=1e-4
    )


def test_factorisation_machine_learns_xor():
    xor_features = SparseFeatures(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([0, 1, 1, 0])
    assert fit(xor_features, labels).probabilities(xor_features) == pytest.approx(
        labels, abs=0.1
    )


def test_classifier_has_high_recall_on_held_out_documents(spark, larger_dir):
    scored = (
        quality_scores(spark, larger_dir)
        .join(read_table(spark, larger_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.95
        )


def test_scores_ignore_held_out_labels_language_and_source(spark, sample_dir, tmp_path):
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    masked_df = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": F.lit("x"), "source": F.lit("y")}
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(
        quality_scores(spark, sample_dir)
    )


def test_model_uses_metadata_and_scores_edge_case_rows(spark):
    rows = [
        (doc_id, "the same words", "feed" if doc_id % 2 else None)
        for doc_id in range(40)
    ]
    edge_cases = [
        (50, None, "feed"),
        (51, "", "feed"),
        (None, " \n", None),
        (52, generate_text(Random(1), 400_000), "x"),
        rows[1],
    ]
    docs_df = table(
        spark, "doc_id bigint, text string, origin string", rows + edge_cases
    )
    edge_case_labels = [(None, 1), (3, None), (50, 0), (50, 1), (99, 0)]
    labels_df = create_small_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, doc_id % 2) for doc_id in range(30)] + edge_case_labels,
    )
    model = train_quality_model(
        docs_df, labels_df, metadata=["origin"], max_examples=25
    )
    scored = docs_df.select("doc_id", model.score(docs_df)).collect()
    scores = dict(scored)
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert scores[38] < 0.2 < 0.8 < scores[39]
    assert scores[50] == scores[51]


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [(1, "some words")])
    model = train_quality_model(empty_df, create_small_df(spark, LABELS_SCHEMA, []))
    assert empty_df.select(model.score(empty_df)).collect() == []
    assert docs_df.select(model.score(docs_df)).first()[0] == 0.5
