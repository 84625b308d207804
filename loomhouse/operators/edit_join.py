"""Exact similarity join that finds all string pairs within edit distance 2 without a full cross join.

Small blocks are compared pairwise, which is bounded and cheaper than indexing. In large blocks, each string is
split into segments. Two edits affect at most two segments, so the substrings before, between and after them also
appear in the other string at nearly the same offsets. Each string yields one signature per possible alignment,
a fixed number regardless of its length, and only strings that share a signature are compared.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.operators.frames import union_all
from loomhouse.operators.joins import splittable_join
from loomhouse.storage.scratch import materialize

MAX_EDITS = 2
LARGE_BLOCK_MIN_ROWS = 2000
# With five segments, a signature covers three fifths of the string and stays selective in very large blocks.
SEGMENTS = 5


class _Alignment(NamedTuple):
    """Indices of two edited segments, with the length change of the first (`shift`) and of the string (`growth`)."""

    first: int
    second: int
    shift: int = 0
    growth: int = 0


_ALIGNMENTS_TYPE = "array<struct<first:int,second:int,shift:int,growth:int>>"
_UNEDITED_ALIGNMENTS = [
    _Alignment(first, second) for first, second in combinations(range(SEGMENTS), 2)
]
# Two edits in one segment are covered by treating an adjacent segment as the second. There is no text
# between adjacent segments, so their shift does not matter.
_EDITED_ALIGNMENTS = sorted(
    {
        _Alignment(
            first, second, shift if second > first + 1 else 0, shift + second_shift
        )
        for first, second, _, _ in _UNEDITED_ALIGNMENTS
        for shift, second_shift in product((-1, 0, 1), repeat=2)
    }
)


def edit_distance_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    block: Sequence[str],
    crowded_from: int = LARGE_BLOCK_MIN_ROWS,
) -> DataFrame:
    """Return distinct row pairs with the same `block` key and strings within `MAX_EDITS`, with their `distance`.

    An edit inserts, deletes or replaces one code point. `left` yields more signatures, so pass the smaller
    side there. Apart from `block`, the two sides must not share column names. Both are read more than once.
    """
    block_sizes = union_all(side.groupBy(*block).count() for side in (left, right))
    large_blocks = materialize(
        block_sizes.where(F.col("count") >= crowded_from).select(*block).distinct()
    )
    distance = F.levenshtein(left_col, right_col, MAX_EDITS)

    # Hint sort-merge to prevent a broadcast: Spark's size estimates ignore that a row explodes into dozens of signatures.
    match_dfs = []
    if not large_blocks.isEmpty():
        left_candidates, right_candidates = (
            splittable_join(side, large_blocks, block, "left_semi")
            for side in (left, right)
        )
        left_candidates = _with_signatures(
            left_candidates, left_col, _EDITED_ALIGNMENTS
        )
        right_candidates = _with_signatures(
            right_candidates, right_col, _UNEDITED_ALIGNMENTS
        )
        match_dfs.append(
            left_candidates.join(right_candidates.hint("merge"), [*block, "_signature"])
            .drop("_signature")
            .where(distance >= 0)
        )
        left, right = (
            splittable_join(side, large_blocks, block, "left_anti")
            for side in (left, right)
        )

    # An edit flips at most two bits of the character bitmask, so this cheap prefilter rules out most pairs.
    is_candidate = (
        F.bit_count(F.col("_own").bitwiseXOR(F.col("_other"))) <= 2 * MAX_EDITS
    )
    left_candidates = left.withColumn("_own", _char_bitmask(left_col))
    right_candidates = right.withColumn("_other", _char_bitmask(right_col))
    match_dfs.append(
        left_candidates.join(right_candidates.hint("merge"), list(block))
        .where(is_candidate & (distance >= 0))
        .drop("_own", "_other")
    )
    return union_all(match_dfs).withColumn("distance", distance).distinct()


def _char_bitmask(text_col: str) -> Column:
    """Return a bitmask with one bit set for each code point in the string, modulo 64."""
    bits = F.transform(
        F.split(text_col, ""),
        lambda char: F.call_function("shiftleft", F.expr("1L"), F.ascii(char)),
    )
    return F.zeroifnull(
        F.aggregate(bits, F.expr("0L"), lambda acc, bit: acc.bitwiseOR(bit))
    )


def _with_signatures(
    df: DataFrame, text_col: str, alignments: Sequence[_Alignment]
) -> DataFrame:
    alignment_array = F.from_json(
        F.lit(json.dumps([alignment._asdict() for alignment in alignments])),
        _ALIGNMENTS_TYPE,
    )
    first, second, shift, growth = (
        F.col(f"_alignment.{name}") for name in _Alignment._fields
    )
    length = F.col("_unedited_length")

    def segment_start(segment: Column) -> Column:
        return (length * segment / SEGMENTS).cast("int")

    prefix = F.left(text_col, segment_start(first))
    middle = F.substring(
        text_col,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right(text_col, length - segment_start(second + 1))
    return (
        df.withColumn("_alignment", F.explode(alignment_array))
        .withColumn("_unedited_length", F.length(text_col) - growth)
        .where(length >= 0)
        .select(
            *df.columns,
            F.xxhash64(length, first, second, prefix, middle, suffix).alias(
                "_signature"
            ),
        )
    )
