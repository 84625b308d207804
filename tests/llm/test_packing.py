from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from loomhouse.llm.queries import packed_sequences, read_table, resolve_vocabulary_file
from loomhouse.llm.training.packing import pack
from loomhouse.llm.training.tokens import Encoder
from tests.llm.support import create_documents_df, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0  　",
    *"a'1.éя語€🙂",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def load_plain_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_plain_tokenizer(resolve_vocabulary_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = Path(resolve_vocabulary_file()).with_name(name)
    encoder = Encoder(path.read_text("utf-8"))
    tokenizer = load_plain_tokenizer(str(path))
    edge_case_texts = strategies.lists(
        strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
    ).map("".join)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        strategies.lists(
            strategies.none() | edge_case_texts | strategies.text(), max_size=5
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_token_ids_match()


def test_trailing_whitespace_is_encoded_independently_of_next_text(ids_of):
    texts = ["\n\n", "0", "a\n\n", "", "b"]
    token_ids, offsets = Encoder(
        Path(resolve_vocabulary_file()).read_text("utf-8")
    ).encode(pa.array(texts))
    assert [[*token_ids[start:end], 0] for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


def test_splits_documents_into_power_of_two_sequences_and_batches_by_length(
    spark, ids_of
):
    rng = Random(1)
    rows = [
        *((i, generate_text(rng, i)) for i in range(120)),
        *[
            (200, None),
            (201, " a" * 63),
            (202, " a" * 64),
            (203, generate_text(rng, 30_000)),
            (None, "no id"),
        ],
        *[(204, "a repeated row")] * 2,
    ]
    sequences = pack(
        create_documents_df(spark, rows),
        resolve_vocabulary_file(),
        max_length=64,
        batch_tokens=256,
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        token_ids, start = ids_of(text), 0
        while start < len(token_ids):
            length = min(64, 1 << (len(token_ids) - start).bit_length() - 1)
            expected[
                doc_id,
                start,
                length,
                len(token_ids),
                tuple(token_ids[start : start + length]),
            ] += 1
            start += length
    assert (
        Counter(
            (*row[2:6], tuple(np.frombuffer(row.ids, "<u4").tolist()))
            for row in sequences
        )
        == expected
    )
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    batches = defaultdict(list)
    for row in sequences:
        batches[row.batch_id].append(row.length)
    assert sorted(batches) == list(range(len(batches)))
    assert all(
        len(set(lengths)) == 1 and sum(lengths) <= 256 for lengths in batches.values()
    )
    assert (
        max(
            Counter(
                lengths[0] for lengths in batches.values() if sum(lengths) < 256
            ).values()
        )
        == 1
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack(create_documents_df(spark, []), resolve_vocabulary_file()).count() == 0


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(create_documents_df(spark, []), resolve_vocabulary_file(), max_length=1000)


def test_packed_sequences_query_matches_tokenized_sample_corpus(
    spark, sample_dir, ids_of
):
    docs = read_table(spark, sample_dir, "documents").collect()
    token_ids = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in docs}
    sequences = packed_sequences(spark, sample_dir).collect()
    assert sum(row.length for row in sequences) == sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in sequences
    )
