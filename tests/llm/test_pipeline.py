"""End-to-end pipeline tests on the sample corpus with a few synthetic documents injected."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loomhouse.llm.pii.patterns import find_pattern_spans
from loomhouse.llm.queries import read_table, resolve_vocabulary_file
from loomhouse.operators.frames import create_small_df
from tests.llm.support import table

ORIGINAL, NEAR_COPY, JUNK, NO_TEXT = range(10_000, 10_004)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline and return the input rows keyed by stage name, plus the final output under `result`."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    high_quality_doc = (
        docs_df.join(labels_df, "doc_id")
        .where("quality = 1 AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
    )
    text = (
        "\n".join(
            " ".join(line.split()[::-1]) for line in high_quality_doc.text.splitlines()
        )
        + " jo@example.test"
    )
    texts = {
        ORIGINAL: text,
        NEAR_COPY: f"{text} and more",
        JUNK: "BUY!! NOW!! " * 90,
        NO_TEXT: None,
    }
    injected_rows = [
        (doc_id, doc_text, None, None, doc_text and len(doc_text))
        for doc_id, doc_text in texts.items()
    ]
    docs_df.union(
        create_small_df(spark, docs_df.schema.toDDL(), injected_rows * 2)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")

    rows_by_stage = {}

    def wrap_stage(name, stage):
        def capture_and_run(spark, docs_df, sf_dir):
            rows_by_stage[name] = docs_df.collect()
            return stage(spark, docs_df, sf_dir)

        return name, capture_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
        )
        rows_by_stage["result"] = corpus_pipeline.run(spark, str(corpus_dir)).collect()
    return rows_by_stage


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_all_stages_receive_same_columns(outputs):
    assert (
        len({tuple(outputs[name][0].asDict()) for name, _ in corpus_pipeline.STAGES})
        == 1
    )


def test_filters_low_quality_documents_then_deduplicates(outputs):
    filtered_ids = ids(outputs["near_dedup"])
    deduped_ids = ids(outputs["pii"])
    assert (filtered_ids[ORIGINAL], filtered_ids[NEAR_COPY], filtered_ids[JUNK]) == (
        2,
        2,
        0,
    )
    assert (deduped_ids[ORIGINAL], deduped_ids[NEAR_COPY]) == (1, 0)
    assert deduped_ids < filtered_ids and deduped_ids.total() > 0.7 * len(
        outputs["quality"]
    )


def test_masks_pii_and_leaves_other_documents_unchanged(outputs):
    original_texts = {row.doc_id: row.text for row in outputs["pii"]}
    assert ids(outputs["mixing"]) == ids(outputs["pii"])
    for row in (row for row in outputs["mixing"] if row.text):
        assert (row.text != original_texts[row.doc_id]) == bool(
            find_pattern_spans(original_texts[row.doc_id])
        )
        assert not find_pattern_spans(row.text) and row.n_chars == len(row.text)


def test_packed_sequences_decode_to_mixed_documents(outputs):
    mixed_rows = outputs["packing"]
    tokenizer = Tokenizer.from_file(resolve_vocabulary_file())
    assert (
        set(ids(mixed_rows)) < set(ids(outputs["mixing"]))
        and max(ids(mixed_rows).values()) > 1
    )
    assert ids(row for row in outputs["result"] if row.start == 0) == ids(mixed_rows)
    sequences = sorted(
        {(row.doc_id, row.start, bytes(row.ids)) for row in outputs["result"]}
    )
    for row in mixed_rows:
        *token_ids, eos_id = np.frombuffer(
            b"".join(chunk for doc_id, _, chunk in sequences if doc_id == row.doc_id),
            "<u4",
        ).tolist()
        assert (tokenizer.decode(token_ids), eos_id) == (row.text or "", 0)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input_with_conflicting_columns(
    spark, sample_dir, monkeypatch, name, stage
):
    monkeypatch.setattr(
        corpus_pipeline, "train_tagger", partial(corpus_pipeline.train_tagger, steps=2)
    )
    docs_df = table(
        spark, read_table(spark, sample_dir, "documents").schema.toDDL(), []
    )
    result_df = stage(spark, docs_df, sample_dir)
    assert result_df.collect() == []
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
