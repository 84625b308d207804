"""Main text extraction based on per-host boilerplate detection.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that occur on
several distinct pages. Blocks covered by these substrings are boilerplate; runs of blocks with unique text form
the article. Semantic markup is also used, because repetition cannot identify reader comments and gives no signal
on single-page hosts.

Large hosts are sharded without affecting the result. A repeated substring may occur on only one page per shard,
so each shard emits a short hash (a tag) for every substring. Tags are packed and shuffled to buckets, with as many
buckets as the host has shards. If no other shard has a tag, its substring is local to one shard and can be
counted there. For the remaining substrings, full fingerprints and page counts are shuffled and aggregated per
bucket. Each shard then receives only the repeated substrings it contains.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    interval_mask,
    group_offsets,
    group_start_mask,
    flatten_lists,
    row_sums,
)
from loomhouse.llm.frames import CompressedScratch, long_id, map_slices, sanitize_text
from loomhouse.llm.web.blocks import ARTICLE, FURNITURE, Block, read_blocks
from loomhouse.llm.web.parcels import (
    pack_ascending,
    pack_blocks,
    unpack_ascending,
    unpack_blocks,
)
from loomhouse.llm.web.suffixes import find_shared_substrings
from loomhouse.llm.web.urls import extract_host
from loomhouse.llm.words import hash_words, rabin_karp, split_words, sliding_windows
from loomhouse.operators.frames import replicate_rows, get_shuffle_partitions
from loomhouse.operators.joins import splittable_join

_SHARD_KEY = ["host", "shard"]
# A bucket receives about 500,000 tags, so a few percent collide. Collisions only cause extra counts to be shuffled.
_TAG_BITS = 24
_PAGES_SCHEMA = (
    "page_id bigint, url string, host string, draw bigint, copies bigint, blocks binary"
)
_TAGS_SCHEMA = "host string, shard bigint, bucket bigint, tags binary"
_COUNTS_SCHEMA = "host string, shard bigint, total bigint, bucket bigint, substrings array<bigint>, pages array<bigint>"
_REPEATS_SCHEMA = (
    "host string, shard bigint, substrings array<bigint>, is_template array<boolean>"
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for detecting repeated content within a host.

    A substring of `min_tokens` tokens is *shared* if it occurs on at least `shared_pages` pages, regardless of
    host size. It is *template* if it occurs on at least `template_pages` pages and `template_percent` percent of
    the host's pages. A block is shared or template if such substrings cover at least the `coverage` fraction of it.
    `shard_bytes` is the target HTML size per shard and only affects performance.
    """

    min_tokens: int = 5
    shared_pages: int = 2
    template_percent: int = 75
    template_pages: int = 5
    coverage: float = 0.8
    shard_bytes: int = 4 << 20


def extract_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the main text of each page (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` (one line per block), `n_chars`, `n_blocks` and `n_shared_blocks` (blocks
    repeated within the host). Template blocks are removed. Shared paragraphs inside an article, such as
    quotations, are kept, as are fully duplicated articles.

    Null or empty HTML yields empty text. Pages without a host are compared with each other. Every input row
    produces an output row, including duplicates and rows without an id. Extra columns are ignored, and empty
    input yields an empty result.
    """
    scratch = CompressedScratch(pages.sparkSession)
    pages = pages.select(
        long_id("page_id"),
        "url",
        extract_host("url").alias("host"),
        sanitize_text("html"),
    )
    num_shards = F.least(
        F.ceil(F.sum(F.octet_length("html")) / config.shard_bytes), F.count("*")
    )
    host_stats = pages.groupBy("host").agg(
        F.count("*").alias("total"), num_shards.alias("shards")
    )
    sharded = _shard_pages(
        pages, scratch.table(host_stats.where(F.col("shards") > 1))
    ).groupBy(*_SHARD_KEY)

    tags = sharded.applyInArrow(
        lambda shard: _emit_shard_tags(shard, config), _TAGS_SCHEMA
    )
    common_tags = tags.groupBy("host", "bucket").applyInArrow(
        lambda bucket: _find_common_tags(bucket), _TAGS_SCHEMA
    )
    counts = sharded.cogroup(common_tags.groupBy(*_SHARD_KEY)).applyInArrow(
        lambda shard, cross_shard_tags: _count_substrings(
            shard, cross_shard_tags, config
        ),
        _COUNTS_SCHEMA,
    )
    repeats = counts.groupBy("host", "bucket").applyInArrow(
        lambda bucket: _find_repeated_substrings(bucket, config), _REPEATS_SCHEMA
    )
    texts = sharded.cogroup(repeats.groupBy(*_SHARD_KEY)).applyInArrow(
        lambda shard, shard_repeats: _extract_shard_text(shard, shard_repeats, config),
        "page_id bigint, url string, copies bigint, text string, n_blocks bigint, n_shared_blocks bigint",
    )
    return replicate_rows(texts, "copy", F.col("copies")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_blocks",
        "n_shared_blocks",
    )


def _shard_pages(pages: DataFrame, sharded_hosts: DataFrame) -> DataFrame:
    """Parse pages into blocks and repartition by shard. All passes reuse this shuffle, which excludes the raw HTML."""
    parsed = map_slices(
        pages.withColumn("draw", F.xxhash64("page_id", "url", "html")),
        _parse_pages,
        _PAGES_SCHEMA,
        "html",
    )
    shard = F.pmod("draw", F.coalesce("shards", F.lit(1))).alias("shard")
    sharded = splittable_join(parsed, sharded_hosts, ["host"], "left").select(
        "host", shard, "shards", "total", "page_id", "url", "copies", "blocks"
    )
    return sharded.repartition(get_shuffle_partitions(pages), *_SHARD_KEY)


def _parse_pages(pages: pa.RecordBatch) -> pa.RecordBatch:
    """Parse HTML into packed blocks. Duplicate rows would skew one shard, so collapse them into a `copies` count."""
    distinct = (
        pa.table(pages)
        .group_by(pages.column_names, use_threads=False)
        .aggregate([([], "count_all")])
    )
    blocks = pack_blocks(map(read_blocks, distinct["html"].to_pylist()))
    columns = {
        name: distinct[name].combine_chunks()
        for name in ("page_id", "url", "host", "draw")
    }
    return pa.record_batch(
        {**columns, "copies": distinct["count_all"].combine_chunks(), "blocks": blocks}
    )


class _TokenStream:
    """The concatenated tokens of a shard's pages, with each block's words enclosed in markers for its kind.

    All numbers are normalised to the same token so that dates and counters do not prevent template detection.
    """

    def __init__(self, shard: pa.Table, width: int) -> None:
        self.blocks, blocks_per_page = unpack_blocks(shard["blocks"])
        self.page_blocks = lengths_to_offsets(blocks_per_page)
        kinds, texts = (
            pa.array(self.blocks[name], pa.string()) for name in ("kind", "text")
        )
        markers = pc.binary_join_element_wise(
            "<", pc.replace_substring(kinds, " ", ""), ""
        )
        delimited = pc.binary_join_element_wise(markers, texts, markers, " ")
        words, self._block_tokens = split_words(
            pc.replace_substring_regex(delimited, "[0-9]+", "0")
        )
        self.tokens, self.page_tokens = (
            hash_words(words)[0],
            self._block_tokens[self.page_blocks],
        )
        self._width = width

    def names(self, starts: np.ndarray) -> np.ndarray:
        """Return fingerprints that identify the substrings at `starts` across shards."""
        return rabin_karp(self.tokens, starts, starts + self._width).view(np.int64)

    def find(self, fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `fingerprints` and the start offset of each matching substring."""
        _, starts = sliding_windows(self.page_tokens, self._width)
        indices = (
            pc.index_in(self.names(starts), fingerprints)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return indices[indices >= 0], starts[indices >= 0]

    def coverage(self, starts: np.ndarray) -> np.ndarray:
        """Return the fraction of each block's tokens covered by the substrings at `starts`."""
        is_covered = interval_mask(starts, starts + self._width, len(self.tokens))
        return row_sums(is_covered, self._block_tokens) / np.diff(self._block_tokens)


def _compute_tags(fingerprints: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each fingerprint's bucket and leading bits into a single integer."""
    return (fingerprints % num_shards << _TAG_BITS) + (
        fingerprints >> 64 - _TAG_BITS
    ) % (1 << _TAG_BITS)


def _emit_shard_tags(shard: pa.Table, config: BoilerplateConfig) -> pa.Table:
    """Emit the shard's distinct substring tags, grouped by bucket. Unsharded hosts need no exchange and emit none."""
    tags = np.empty(0, np.int64)
    if num_shards := shard["shards"][0].as_py():
        stream = _TokenStream(shard, config.min_tokens)
        tags = np.sort(
            _compute_tags(
                stream.names(sliding_windows(stream.page_tokens, config.min_tokens)[1]),
                num_shards,
            )
        )
    buckets, tags = np.divmod(tags[group_start_mask(tags)], 1 << _TAG_BITS)
    return _build_tag_payloads(
        shard["host"][0], np.full(len(tags), shard["shard"][0].as_py()), buckets, tags
    )


def _find_common_tags(bucket: pa.Table) -> pa.Table:
    """Return the bucket's tags that occur in multiple shards, grouped by shard."""
    tags, lengths = unpack_ascending(bucket["tags"])
    _, inverse, shard_counts = np.unique(tags, return_inverse=True, return_counts=True)
    is_common = shard_counts[inverse] > 1
    shards, buckets = (
        np.repeat(bucket[name].to_numpy(), lengths)[is_common]
        for name in ("shard", "bucket")
    )
    return _build_tag_payloads(bucket["host"][0], shards, buckets, tags[is_common])


def _build_tag_payloads(
    host: pa.Scalar, shards: np.ndarray, buckets: np.ndarray, tags: np.ndarray
) -> pa.Table:
    """Pack each run of ascending tags with the same shard and bucket into one row."""
    offsets = group_offsets(shards, buckets)
    keys = {"shard": shards[offsets[:-1]], "bucket": buckets[offsets[:-1]]}
    return pa.table(
        {
            "host": pa.repeat(host, len(offsets) - 1),
            **keys,
            "tags": pack_ascending(tags, offsets),
        }
    )


def _count_substrings(
    shard: pa.Table, cross_shard_tags: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    """Count the shard's pages per substring, grouped by bucket. Skip rare substrings that no other shard contains."""
    stream = _TokenStream(shard, config.min_tokens)
    copies = shard["copies"].to_numpy()
    num_shards = shard["shards"][0].as_py() or 1
    total_pages, min_pages = (
        (shard["total"][0], 1)
        if num_shards > 1
        else (copies.sum(), config.shared_pages)
    )
    starts, page_counts = find_shared_substrings(
        stream.tokens, stream.page_tokens, copies, config.min_tokens, min_pages
    )
    fingerprints = stream.names(starts)
    tags, lengths = unpack_ascending(cross_shard_tags["tags"])
    common_tags = pa.array(
        (np.repeat(cross_shard_tags["bucket"].to_numpy(), lengths) << _TAG_BITS) + tags
    )
    may_repeat = (page_counts >= config.shared_pages) | pc.is_in(
        _compute_tags(fingerprints, num_shards), common_tags
    ).to_numpy(zero_copy_only=False)
    fingerprints = fingerprints[may_repeat]
    page_counts = page_counts[may_repeat]
    metadata = {
        "host": shard["host"][0],
        "shard": shard["shard"][0],
        "total": total_pages,
    }
    return _build_payloads(
        metadata,
        "bucket",
        fingerprints % num_shards,
        substrings=fingerprints,
        pages=page_counts,
    )


def _find_repeated_substrings(bucket: pa.Table, config: BoilerplateConfig) -> pa.Table:
    """Sum the bucket's page counts across shards and return each shard's shared substrings with a template flag."""
    fingerprints, lengths = flatten_lists(bucket["substrings"])
    fingerprints = fingerprints.to_numpy()
    shard_ids = np.repeat(bucket["shard"].to_numpy(), lengths)
    _, inverse = np.unique(fingerprints, return_inverse=True)
    page_counts = np.bincount(inverse, flatten_lists(bucket["pages"])[0].to_numpy())[
        inverse
    ]
    is_template = (page_counts >= config.template_pages) & (
        100 * page_counts >= config.template_percent * bucket["total"][0].as_py()
    )
    is_shared = page_counts >= config.shared_pages
    metadata = {"host": bucket["host"][0]}
    return _build_payloads(
        metadata,
        "shard",
        shard_ids[is_shared],
        substrings=fingerprints[is_shared],
        is_template=is_template[is_shared],
    )


def _build_payloads(
    metadata: dict[str, object],
    key_column: str,
    keys: np.ndarray,
    **list_columns: np.ndarray,
) -> pa.Table:
    """Build one row per distinct key, with the `metadata` values, the key in `key_column`, and its values as lists."""
    order = np.argsort(keys, kind="stable")
    offsets = group_offsets(keys[order])
    return pa.table(
        {
            **{
                name: pa.repeat(value, len(offsets) - 1)
                for name, value in metadata.items()
            },
            key_column: keys[order[offsets[:-1]]],
            **{
                name: to_list_array(values[order], offsets)
                for name, values in list_columns.items()
            },
        }
    )


def _extract_shard_text(
    shard: pa.Table, shard_repeats: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    stream = _TokenStream(shard, config.min_tokens)
    indices, starts = stream.find(flatten_lists(shard_repeats["substrings"])[0])
    in_template = flatten_lists(shard_repeats["is_template"])[0].to_numpy(
        zero_copy_only=False
    )[indices]
    is_shared = stream.coverage(starts) >= config.coverage
    is_template = stream.coverage(starts[in_template]) >= config.coverage
    blocks = list(map(Block, *stream.blocks.values()))
    texts = [
        "\n".join(
            select_main_text(
                blocks[start:end], is_shared[start:end], is_template[start:end]
            )
        )
        for start, end in pairwise(stream.page_blocks)
    ]
    return pa.table(
        {
            **{name: shard[name] for name in ("page_id", "url", "copies")},
            "text": pa.array(texts, pa.string()),
            "n_blocks": np.diff(stream.page_blocks),
            "n_shared_blocks": row_sums(is_shared, stream.page_blocks),
        }
    )


def select_main_text(
    blocks: list[Block], is_shared: np.ndarray, is_template: np.ndarray
) -> list[str]:
    """Return the block texts of a page's longest run and of any run with unique content or marked-up article prose."""
    eligible = [i for i, block in enumerate(blocks) if block.zone == ARTICLE]
    if eligible:
        eligible = [i for i in eligible if not is_template[i]] or eligible
    else:
        eligible = [
            i
            for i, block in enumerate(blocks)
            if block.zone != FURNITURE and not is_template[i]
        ]
    run_lengths, selected_runs = Counter(), set()
    for i in eligible:
        block = blocks[i]
        if not block.is_links:
            run_lengths[block.run] += len(block.text)
        if not (block.is_links or is_shared[i]) or (
            block.zone == ARTICLE and not block.kind
        ):
            selected_runs.add(block.run)
    selected_runs.update(run for run, _ in run_lengths.most_common(1))
    return [blocks[i].text for i in eligible if blocks[i].run in selected_runs]
