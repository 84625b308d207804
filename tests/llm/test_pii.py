"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from itertools import pairwise, product
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from loomhouse.llm.pii import crf, lstm
from loomhouse.llm.pii.detection import (
    detect_spans,
    find_personal_data,
    mask_personal_data,
)
from loomhouse.llm.pii.examples import generate_synthetic_value, build_weak_examples
from loomhouse.llm.pii.patterns import KINDS, Span, luhn_sum, find_pattern_spans
from loomhouse.llm.pii.tagger import Tagger, loss_and_gradients, train_tagger
from loomhouse.llm.queries import read_table
from tests.llm.support import create_documents_df, generate_text
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tagger(spark, sample_dir) -> Tagger:
    return train_tagger(build_weak_examples(read_table(spark, sample_dir, "documents")))


def detect_pii_with_spans(text: str, *tagger_spans: Span) -> list[tuple[str, str]]:
    """Return the (kind, value) pairs detected with a stub tagger that emits only `tagger_spans`."""
    ((_, spans),) = detect_spans(
        pa.array([text]), SimpleNamespace(spans=lambda texts: [list(tagger_spans)])
    )
    return [(span.kind, text[span.start : span.end]) for span in spans]


def path_score(
    scores: np.ndarray, transitions: np.ndarray, path: tuple[int, ...]
) -> float:
    return scores[path, range(len(path))].sum() + sum(
        transitions[step] for step in pairwise((0, *path, 0))
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "mail a.b+c@x-y.example.test. or a@host",
            [("email", "a.b+c@x-y.example.test")],
        ),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        (
            "1.2.3 10.0.0.255 1.2.3.256 0000001.2.3.4",
            [("ip", "10.0.0.255"), ("ip", "0000001.2.3.4")],
        ),
        ("999.1.2.3.4", []),
        ("4111-1111 1111 1111, 4111111111111112", [("card", "4111-1111 1111 1111")]),
        ("12345 4111111111111111", []),
        ("+1 (555) 010-0199. +12 345", [("phone", "+1 (555) 010-0199")]),
        (
            "+192.168.100.200",
            [("ip", "192.168.100.200"), ("phone", "+192.168.100.200")],
        ),
    ],
)
def test_patterns_use_leftmost_match_without_retrying(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_pattern_spans(text)
    ] == expected


def test_patterns_stay_fast_on_pathological_input():
    assert find_pattern_spans("9" * 300_000 + ".1.1.1 " + "a" * 300_000 + " @") == []


@pytest.mark.parametrize("lead", [0, 3, 8])
def test_viterbi_decode_finds_best_path_per_sequence(lead):
    rng = np.random.default_rng(lead)
    offsets = np.cumsum([0, 0, *rng.integers(7, size=40)])
    scores = rng.normal(0, 3, (3, offsets[-1]))
    transitions = rng.normal(size=(3, 3))
    scores[0] += lead
    tags = crf.viterbi_decode(scores, transitions, offsets)
    for start, end in pairwise(offsets):
        paths = product(range(3), repeat=end - start)
        best_path = max(
            paths, key=partial(path_score, scores[:, start:end], transitions)
        )
        assert tuple(tags[start:end]) == best_path


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float)
        for name, value in lstm.init_weights(3, 4, 2, rng).items()
    }
    weights["gates"] += rng.normal(0, 0.4, weights["gates"].shape)
    weights["transitions"] = rng.normal(size=(3, 3))
    symbols = rng.integers(6, size=(9, 5))
    tags = rng.integers(3, size=(9, 5))
    _, gradients = loss_and_gradients(weights, symbols, tags)
    for name, value in weights.items():
        eps = rng.normal(0, 1e-7, value.shape)
        loss_plus, loss_minus = (
            loss_and_gradients({**weights, name: value + delta}, symbols, tags)[0]
            for delta in (eps, -eps)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * eps).sum(), rel=1e-4
        )


def test_tagger_detects_unseen_values_missed_by_patterns(spark, tagger):
    rng, rows, expected_spans = Random(2), [], set()
    for doc_id, kind in enumerate([*KINDS, None, None] * 200):
        prefix = generate_text(rng, rng.randrange(150))
        value = generate_synthetic_value(kind, rng)
        rows.append((doc_id, f"{prefix} {value} {generate_text(rng, 10)}"))
        if kind and not find_pattern_spans(value):
            expected_spans.add(
                (doc_id, kind, len(prefix) + 1, len(prefix) + 1 + len(value))
            )
    results = find_personal_data(create_documents_df(spark, rows), tagger).collect()
    predicted_spans = {
        (row.doc_id, *span[:3]) for row in results for span in row.spans if span.learned
    }
    assert len(expected_spans) > 300
    assert len(predicted_spans & expected_spans) >= 0.85 * len(expected_spans)
    assert len(predicted_spans & expected_spans) >= 0.95 * len(predicted_spans)


def test_tagger_adds_only_adjacent_card_numbers_in_unseen_documents(
    spark, larger_dir, tagger
):
    docs_df = read_table(spark, larger_dir, "documents")
    results = find_personal_data(docs_df, tagger).join(docs_df, "doc_id").collect()
    assert {
        span.kind for row in results for span in row.spans if not span.learned
    } == set(KINDS)
    for row in results:
        matches = re.finditer("([0-9]{16}) ([0-9]{16})", row.text)
        expected = [
            ("card", *match.span(group)) for match in matches for group in (1, 2)
        ]
        assert [span[:3] for span in row.spans if span.learned] == expected


def test_detects_full_span_across_window_boundaries(tagger):
    filler = generate_text(Random(3), 120)
    phone = "555-010-0199"
    starts = range(425, 460)
    texts = pa.array([f"{filler[1 - start :]} {phone} {filler}" for start in starts])
    actual = [spans for _, spans in detect_spans(texts, tagger)]
    assert actual == [[("phone", start, start + len(phone), True)] for start in starts]


@pytest.mark.parametrize("count", [3, 30])
@pytest.mark.parametrize("gap", [" ", "\n", "\t", " \r\n", "\u00a0"])
@pytest.mark.parametrize("kind", ["card", "ip", "email"])
def test_splits_tagged_span_into_individual_values(kind, gap, count):
    # The values are synthetic.
    rng = Random(count)
    values = [generate_synthetic_value(kind, rng) for _ in range(count)]
    text = gap.join(values)
    # Each value is detected as it would be in isolation, where pattern spans take precedence over tagger spans.
    expected = [
        match
        for value in values
        for match in detect_pii_with_spans(value, Span(kind, 0, len(value), True))
    ]
    assert len(expected) == count
    assert detect_pii_with_spans(text, Span(kind, 0, len(text), True)) == expected


def test_invalid_checksum_or_tag_change_does_not_drop_adjacent_values():
    # The numbers are synthetic; the second fails the Luhn checksum.
    card = "4111 1111 1111 1111"
    text = f"{card} 4111 1111 1111 1112 {card} 555-010-0199 {card}"
    tagger_spans = Span("card", 0, len(text) - 7, True), Span(
        "phone", len(text) - 7, len(text), True
    )
    assert detect_pii_with_spans(text, *tagger_spans) == [
        *[("card", card)] * 3,
        ("phone", "555-010-0199"),
    ]


@pytest.mark.parametrize("count", [3, 30])
def test_masks_every_card_number_in_list(spark, tagger, count):
    # The card numbers are synthetic.
    prefixes = map(str, Random(count).sample(range(4 * 10**14, 5 * 10**14), count))
    cards = [prefix + str(-luhn_sum(prefix + "0") % 10) for prefix in prefixes]
    masked_df = mask_personal_data(
        create_documents_df(spark, [(1, f"paid with {' '.join(cards)} today")]), tagger
    )
    assert masked_df.first().text == f"paid with {'<CARD> ' * count}today"


def test_masking_preserves_rows_and_columns_and_handles_edge_cases(spark, tagger):
    long_text = generate_text(Random(4), 200_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "🙂é a@b.test or 555-010-0199 then", "🙂é <EMAIL> or <PHONE> then"),
        *[(3, "+192.168.100.200", "<PHONE>")] * 2,
        (5, "4111111111111111 10.20.30.40", "<CARD> <IP>"),
        (6, "call +1 (555) 010-0199 4111111111111111 now", "call <PHONE> <CARD> now"),
        (4, f"{long_text} 10.0.0.1", f"{long_text} <IP>"),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases])
    masked_df = mask_personal_data(docs_df, tagger)
    assert masked_df.columns == docs_df.columns
    assert to_multiset(masked_df.select("doc_id", "text")) == Counter(
        (doc_id, expected) for doc_id, _, expected in cases
    )


def test_training_and_detection_handle_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        find_personal_data(
            docs_df, train_tagger(build_weak_examples(docs_df), steps=2)
        ).collect()
        == []
    )
