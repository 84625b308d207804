from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from loomhouse.llm.dedup.substrings import remove_duplicate_substrings
from loomhouse.llm.words import hash_words, rabin_karp, split_words, sliding_windows
from tests.llm.support import create_documents_df, generate_text, words_of


def brute_force_substring_dedup(rows, width: int) -> Counter:
    words_by_doc = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = Counter()
    for (doc_id, _), words, ngrams in zip(
        rows, words_by_doc, ngrams_by_doc, strict=True
    ):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        spans = [
            list(group)
            for is_removed, group in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[
            doc_id,
            len(words),
            len(removed_indices),
            tuple((s[0], s[-1] + 1) for s in spans),
            kept_text,
        ] += 1
    return results


def removed(spark, rows, width: int) -> Counter:
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows), width
    ).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row.kept_text) for row in result
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.none() | strategies.text("ab \n\x0b\xa0", max_size=40), max_size=6
    )
)
def test_window_hashes_match_iff_words_match(texts):
    words, bounds = split_words(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in words_of(text)]
    assert words.to_pylist() == expected_words
    assert np.diff(bounds).tolist() == [len(words_of(text)) for text in texts]
    _, starts = sliding_windows(bounds, 3)
    hashes = rabin_karp(hash_words(words)[0], starts, starts + 3)
    ngrams = [tuple(expected_words[i : i + 3]) for i in starts]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_overlapping_duplicates_merge_into_maximal_intervals(spark):
    rng = Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    assert removed(spark, rows, 7) == brute_force_substring_dedup(rows, 7)


def test_handles_edge_case_rows(spark):
    rng = Random(2)
    passage = generate_text(rng, 12)
    duplicate_text = generate_text(rng, 9)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, "too short"), (5, "too short")],
        *[(6, duplicate_text), (6, duplicate_text), (6, generate_text(rng, 30))],
        *[
            (None, f"{generate_text(rng, 3)}\n{passage}"),
            (None, generate_text(rng, 20)),
            (0, generate_text(rng, 20)),
        ],
        *[
            (7, passage.upper()),
            (8, "echo " * 50),
            (9, f"{generate_text(rng, 60_000)}  {passage} end"),
        ],
    ]
    assert removed(spark, rows, 5) == brute_force_substring_dedup(rows, 5)


@pytest.mark.parametrize("fan_out", [1000, 23], ids=["one hop", "two hops"])
def test_removes_common_and_rare_duplicates_across_many_buckets(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr("loomhouse.llm.dedup.substrings.FAN_OUT", fan_out)
    monkeypatch.setattr("loomhouse.llm.dedup.substrings.BUCKET_TEXT_BYTES", 700)
    rng = Random(3)
    passage = generate_text(rng, 40)
    rows = [
        (doc_id, f"{generate_text(rng, 20)} {'' if doc_id % 3 else passage} {doc_id}")
        for doc_id in range(900)
    ]
    rows += [
        (1000 + 2 * pair + offset, text)
        for pair in range(40)
        for offset, text in enumerate([generate_text(rng, 35)] * 2)
    ]
    assert removed(spark, rows, 35) == brute_force_substring_dedup(rows, 35)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert removed(spark, rows, 5) == brute_force_substring_dedup(rows, 5)
