"""Compact forms in which blocks and fingerprints cross a shuffle, whose own compression gains little on them."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor

from loomhouse.llm.web.blocks import Block


def pack_blocks(pages: Iterable[list[Block]]) -> pa.Array:
    """One value for the blocks of each page."""
    compress = ZstdCompressor().compress
    encode = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    return pa.array(
        [
            compress(encode(list(zip(*blocks, strict=True))).encode())
            for blocks in pages
        ],
        pa.binary(),
    )


def unpack_blocks(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[dict[str, list], np.ndarray]:
    """The blocks of all pages field by field, and how many each page has."""
    decompress = ZstdDecompressor().decompress
    pages = [
        json.loads(decompress(page)) or [[]] * len(Block._fields)
        for page in packed.to_pylist()
    ]
    fields = {
        name: list(chain.from_iterable(page[at] for page in pages))
        for at, name in enumerate(Block._fields)
    }
    return fields, np.array([len(page[0]) for page in pages], np.int64)


def pack_ascending(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One value for each row of ascending 32-bit numbers: their gaps, with bytes of equal weight side by side."""
    compress = ZstdCompressor(level=1).compress
    gaps = (
        np.diff(values[begin:end], prepend=0).astype("<u4")
        for begin, end in pairwise(bounds)
    )
    return pa.array(
        [compress(row.view(np.uint8).reshape(-1, 4).T.tobytes()) for row in gaps],
        pa.binary(),
    )


def unpack_ascending(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows and the length of each."""
    decompress = ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(row), np.uint8).reshape(4, -1)
        for row in packed.to_pylist()
    )
    rows = [
        np.cumsum(np.frombuffer(row.T.tobytes(), "<u4"), dtype=np.int64)
        for row in planes
    ]
    return np.concatenate([np.empty(0, np.int64), *rows]), np.array(
        list(map(len, rows)), np.int64
    )
