"""A BiLSTM-CRF that tags each character as plain text or a PII kind (Lample et al., 2016)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loomhouse.llm.arrays import group_offsets, text_bytes
from loomhouse.llm.optimiser import Adam
from loomhouse.llm.pii import crf, lstm
from loomhouse.llm.pii.patterns import KINDS, Span

Example = tuple[str, Sequence[Span]]

# Each window emits scores only for its core. Its margins overlap the adjacent cores to provide context.
_CORE, _MARGIN = 448, 32
_WINDOW_BATCH_SIZE = 1024
_TRAINING_WIDTH, _TRAINING_WINDOWS = 72, 96


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM-CRF tagger. `weights` includes the CRF `transitions` matrix."""

    weights: lstm.Weights

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the PII spans of each text, independently of the rest of the batch.

        The LSTM runs on overlapping windows, and each character takes its emissions from the window with the
        most context around it. Viterbi decoding then runs over the full text, so spans may cross windows.
        """
        symbols, offsets = _encode_texts(texts)
        tags = crf.viterbi_decode(
            self._scores(symbols, offsets), self.weights["transitions"], offsets
        )
        positions = np.flatnonzero(tags)
        rows = np.searchsorted(offsets, positions, "right") - 1
        span_offsets = group_offsets(
            positions - np.arange(len(positions)), rows, tags[positions]
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for first, length in zip(
            span_offsets[:-1], np.diff(span_offsets).tolist(), strict=True
        ):
            start = int(positions[first] - offsets[rows[first]])
            spans[rows[first]].append(
                Span(
                    KINDS[tags[positions[first]] - 1],
                    start,
                    start + length,
                    learned=True,
                )
            )
        return spans

    def _scores(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Pad so that each text starts on a core boundary, at least one margin after the previous text.
        lengths = np.diff(offsets)
        pad_lengths = -(lengths + _MARGIN) % _CORE + _MARGIN
        is_text = np.repeat(
            np.tile([True, False], len(lengths)),
            np.column_stack([lengths, pad_lengths]).ravel(),
        )
        padded = np.full(len(is_text) + 2 * _MARGIN, lstm.PADDING, np.uint8)
        padded[_MARGIN:-_MARGIN][is_text] = symbols
        windows = sliding_window_view(padded, _CORE + 2 * _MARGIN)[::_CORE]

        batches = np.array_split(windows, -(-len(windows) // _WINDOW_BATCH_SIZE))
        cores = [
            lstm.compute_emissions(self.weights, batch.T.astype(np.intp, order="C"))[
                _MARGIN:-_MARGIN
            ]
            for batch in batches
        ]
        tag_scores = (
            np.concatenate([core[:, tag].T for core in cores], axis=None)
            for tag in range(len(KINDS) + 1)
        )
        return np.stack([scores[is_text] for scores in tag_scores])


def train_tagger(
    examples: Sequence[Example], hidden: int = 12, steps: int = 600, seed: int = 0
) -> Tagger:
    """Train a tagger on windows sampled at random from texts with labelled spans."""
    rng = np.random.default_rng(seed)
    symbols, tags = _build_training_stream(examples)
    weights = lstm.init_weights(len(KINDS) + 1, hidden, 8, rng)
    weights["transitions"] = np.eye(len(KINDS) + 1, dtype=np.float32)
    optimiser = Adam(weights, 0.02, steps)
    for _ in range(steps):
        starts = rng.integers(
            len(symbols) - _TRAINING_WIDTH + 1, size=_TRAINING_WINDOWS
        )
        window_indices = np.arange(_TRAINING_WIDTH)[:, None] + starts
        _, gradients = loss_and_gradients(
            weights, symbols[window_indices], tags[window_indices]
        )
        # Rescale by the global norm so that an occasional exploding gradient cannot destabilise training.
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
        optimiser.step(
            {name: gradient / (grad_norm + 1) for name, gradient in gradients.items()}
        )
    return Tagger(weights)


def loss_and_gradients(
    weights: lstm.Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, lstm.Weights]:
    """Return the CRF loss plus an auxiliary per-character loss, and the gradients. The auxiliary loss gives
    the plain-text tag a clear score margin, which speeds up `crf.viterbi_decode`.
    """
    tape: list = []
    scores = lstm.compute_emissions(weights, symbols, tape)
    crf_loss, d_scores, d_transitions = crf.loss_and_gradients(
        scores, weights["transitions"], tags
    )
    aux_loss, d_scores_aux, _ = crf.loss_and_gradients(
        scores, np.zeros_like(d_transitions), tags
    )
    gradients = lstm.gradients(weights, symbols, tape, d_scores + d_scores_aux)
    return crf_loss + aux_loss, {**gradients, "transitions": d_transitions}


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with one symbol per code point, and each text's offsets into it."""
    data, offsets = text_bytes(texts)
    is_continuation = (data & 0xC0) == 0x80
    return np.minimum(data[~is_continuation], lstm.OTHER), offsets - np.searchsorted(
        np.flatnonzero(is_continuation), offsets
    )


def _build_training_stream(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the examples into symbol and tag arrays, with padding between examples."""
    symbols, offsets = _encode_texts(
        pa.array([text for text, _ in examples], pa.string())
    )
    tags = np.zeros(len(symbols), np.int8)
    for offset, (_, spans) in zip(offsets[:-1], examples, strict=True):
        for span in spans:
            tags[offset + span.start : offset + span.end] = KINDS.index(span.kind) + 1
    pad_indices = np.repeat(
        offsets, np.append(_TRAINING_WIDTH, np.arange(len(examples)) % _MARGIN + 1)
    )
    return np.insert(symbols, pad_indices, lstm.PADDING).astype(np.intp), np.insert(
        tags, pad_indices, 0
    )
