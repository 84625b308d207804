"""Train a quality classifier on labelled documents and score a corpus without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loomhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    iter_slices,
)
from loomhouse.llm.frames import long_id, map_slices, text_variant, sanitize_text
from loomhouse.llm.quality.features import SparseFeatures, featurise
from loomhouse.llm.quality.machine import FactorisationMachine, fit

_SLICE_BYTES = 2 << 20
_EXAMPLES_SCHEMA = "doc_id bigint, variant bigint, label double, indices array<int>, values array<float>"


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier that scores a document using only its full `text` and its `metadata` columns.

    Null text is treated as an empty string, and null metadata as a separate category. Rows are scored
    independently, so duplicate rows get the same score. Other columns are ignored, and an empty DataFrame
    produces an empty result.
    """

    machine: FactorisationMachine
    metadata: Sequence[str] = ()

    def score(self, docs: DataFrame) -> Column:
        """Return a column with the predicted probability of label 1 for each row of `docs`."""
        model = self.machine

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice in iter_slices(texts, _SLICE_BYTES):
                scores[row_slice] = model.probabilities(
                    featurise(texts[row_slice], metadata[row_slice])
                )
            return pa.array(scores)

        return predict_quality(sanitize_text(), _metadata_tokens(docs, self.metadata))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to at most `max_examples` of the documents in `labels` (`doc_id`, `label` of 0 or 1).

    Examples are sampled by a hash of the id and featurised on the executors, so raw text is never collected
    to the driver. Null ids and labels are dropped, conflicting labels are averaged, and an id with multiple
    texts is deduplicated to one example. If there are no training examples, every document scores 0.5.
    """
    labels = labels.select(long_id(), F.col("label").cast("double")).dropna()
    mean_labels = labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled_labels = (
        mean_labels.join(docs.select(long_id()).distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    prepared_docs = docs.select(
        long_id(),
        text_variant(),
        sanitize_text(),
        _metadata_tokens(docs, metadata).alias("metadata"),
    )
    featurised = map_slices(
        prepared_docs.join(F.broadcast(sampled_labels), "doc_id"),
        _featurise_batch,
        _EXAMPLES_SCHEMA,
        size=_SLICE_BYTES,
    )
    min_variant_example = F.min_by(
        F.struct("label", "indices", "values"), "variant"
    ).alias("one")
    examples = (
        featurised.groupBy("doc_id")
        .agg(min_variant_example)
        .select("doc_id", "one.*")
        .toArrow()
        .sort_by("doc_id")
    )

    (indices, lengths), (values, _) = flatten_lists(examples["indices"]), flatten_lists(
        examples["values"]
    )
    features = SparseFeatures(
        indices.to_numpy(), values.to_numpy(), lengths_to_offsets(lengths)
    )
    return QualityModel(
        fit(features, examples["label"].to_numpy(), seed=seed), tuple(metadata)
    )


def _metadata_tokens(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Build an array with one `name=value` token per column. Numeric values are bucketed by log2 magnitude."""

    def build_token(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        value = (
            F.round(F.log2(F.abs(F.col(name).cast("double")) + 1))
            if is_numeric
            else F.col(name)
        )
        return F.concat_ws("=", F.lit(name), value.cast("string"))

    return F.array([build_token(name) for name in columns]).cast("array<string>")


def _featurise_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
    indices, values, offsets = featurise(docs["text"], docs["metadata"])
    passthrough_columns = {name: docs[name] for name in ("doc_id", "variant", "label")}
    return pa.record_batch(
        {
            **passthrough_columns,
            "indices": to_list_array(indices, offsets),
            "values": to_list_array(values, offsets),
        }
    )
