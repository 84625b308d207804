"""Token ids for a batch of texts, from a vocabulary file of the `tokenizers` library."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loomhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    text_bytes,
)

_WORD_BATCH_SIZE = 256
_TEXT_BATCH_SIZE = 64
_MAX_CACHE_BYTES = 6 << 20
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# Bytes that surely begin something other than white space; the four left out begin Unicode's other spaces.
_IS_NON_SPACE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class Encoder:
    """Gives the ids that the tokenizer gives, without special tokens; their names are ordinary text.

    Byte-level BPE never merges across the space that leads a word. For such a vocabulary each distinct word
    is encoded once and, within a bounded memory, remembered. Any other encodes the texts as they are.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self._words_stand_alone = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not parts.get("normalizer")
            and not parts["model"].get("end_of_word_suffix")
            and not parts["model"].get("continuing_subword_prefix")
            and all(token["special"] for token in parts.get("added_tokens", []))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and each text's bounds among them."""
        data, text_bounds = text_bytes(texts)
        if not self._words_stand_alone or not len(data):
            return self._encode_whole(to_binary_array(data, text_bounds))
        is_cut = np.zeros(len(data) + 1, dtype=bool)
        is_cut[:-2] = _IS_SPACE[data[:-1]] & _IS_NON_SPACE[data[1:]]
        # A text's last byte leads no word, whatever the next text begins with.
        is_cut[text_bounds - 1] = False
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary_array(data, cuts).dictionary_encode()
        ids, lengths = flatten_lists(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.to_numpy(),
            lengths_to_offsets(lengths)[np.searchsorted(cuts, text_bounds)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        place = pc.index_in(words, self._known_words).fill_null(-1).to_numpy()
        is_new = place < 0
        new = words.filter(is_new)
        place = np.where(is_new, len(self._known_words) + np.cumsum(is_new) - 1, place)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new)])
        # Common words come early, so a full memory is kept rather than cleared.
        if self._known_words.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new]),
                ids,
            )
        return ids.take(place)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode the words in long runs, and tell their ids apart by the bytes that each id stands for."""
        data, bounds = text_bytes(words)
        starts = bounds[:-1]
        may_follow = (
            _IS_SPACE[data[starts]]
            & _IS_NON_SPACE[data[np.minimum(starts + 1, bounds[1:] - 1)]]
        )
        may_follow[::_WORD_BATCH_SIZE] = False
        ids, _ = self._encode_whole(
            to_binary_array(data, np.append(starts[~may_follow], len(data)))
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._byte_lengths[ids]), bounds)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for begin in range(0, len(texts), _TEXT_BATCH_SIZE):
            part = texts[begin : begin + _TEXT_BATCH_SIZE].cast(pa.string()).to_pylist()
            encoded = [
                each.ids
                for each in self._tokenizer.encode_batch_fast(
                    part, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(
            np.array(lengths, dtype=np.int64)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task owns one core, and each further thread would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_lengths(self) -> np.ndarray:
        """A byte-level vocabulary spells each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths
