"""Detect and mask PII (email addresses, IP addresses, card numbers and phone numbers) without a shuffle."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.llm.arrays import iter_slices
from loomhouse.llm.frames import sanitize_text
from loomhouse.llm.pii.patterns import KINDS, Span, is_plausible, find_pattern_spans
from loomhouse.llm.pii.tagger import Tagger

_SLICE_BYTES = 1 << 20
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)
_MIN_LEARNED_LENGTH = 6
_MAX_SNAP_DISTANCE = 320
_WORD = re.compile(r"[^\W_]*")
_TOKEN = re.compile(r"\S+")
# The longest number has 19 digits. In the worst case, every digit and every separator is its own token.
_MAX_DIGITS = 19
_MAX_TOKENS = 2 * _MAX_DIGITS - 1
# Common formats for values that contain whitespace, by PII kind.
_SPACED_FORMS = {
    "email": re.compile(
        r"\S+\s+(?:\W?at\W?|@)\s+\S+(?:\s+\W?dot\W?\s+\S+)*", re.IGNORECASE
    ),
    "ip": re.compile(r"\W*\d+(?:\s*\W?\.\W?\s*\d+){3}\W*"),
    "card": re.compile(
        r"\W*\d{4}(?:(?:\s+\d{4}){2}\s+(?:\d{1,4}|\d{4}\s+\d{1,3})|\s+\d{6}\s+\d{4,5})\W*"
    ),
    "phone": re.compile(r"\W?[+(0][^+]*"),
}
# Avoids false positives: a fragment of a mistyped card number can have as many digits as a phone number.
_CARD_GROUPS = re.compile(r"\W*\d{4,6}(?:\s+\d{4,6})+\W*")


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start`, `end`, `learned`), sorted by kind, then start.

    The regex patterns and the tagger both scan the full text. All regex spans are kept, even when different
    kinds overlap. Tagger spans are snapped to word boundaries and added if they are plausible and overlap no
    other span. A span covering any number of adjacent values is split on whitespace into one span per value.

    Null and empty texts have no spans. Rows are processed independently, so null or duplicate ids are safe.
    Other columns are ignored, and empty input returns an empty result.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,learned:boolean>>")
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in detect_spans(texts, tagger)], _SPANS_TYPE
        )

    return docs.select("doc_id", detect_spans_udf(sanitize_text()).alias("spans"))


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as `<EMAIL>`.

    Overlapping spans share one placeholder. Null texts stay null, and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def mask_text_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_mask_text(*result) for result in detect_spans(texts, tagger)),
            pa.string(),
            size=len(texts),
        )

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), mask_text_udf(sanitize_text()))
    )


def detect_spans(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its detected PII spans."""
    for batch in iter_slices(texts, _SLICE_BYTES):
        for text, tagger_spans in zip(
            texts[batch].to_pylist(), tagger.spans(texts[batch]), strict=True
        ):
            yield text, _reconcile_spans(text, find_pattern_spans(text), tagger_spans)


def _reconcile_spans(
    text: str, regex_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    regex_spans = sorted(regex_spans, key=lambda span: span.start)
    starts = [s.start for s in regex_spans]
    max_ends = list(accumulate((s.end for s in regex_spans), max, initial=0))
    accepted_spans, last_end = [], 0
    for span in (
        value
        for group in _group_adjacent_spans(tagger_spans)
        for value in _extract_value_spans(text, group)
    ):
        if max(last_end, max_ends[bisect_left(starts, span.end)]) <= span.start:
            accepted_spans.append(span)
            last_end = span.end
    return sorted(
        regex_spans + accepted_spans,
        key=lambda span: (KINDS.index(span.kind), span.start),
    )


def _group_adjacent_spans(spans: list[Span]) -> list[list[Span]]:
    """Group consecutive spans that have no gap between them."""
    groups: list[list[Span]] = []
    for span in spans:
        if not groups or groups[-1][-1].end < span.start:
            groups.append([])
        groups[-1].append(span)
    return groups


def _extract_value_spans(text: str, group: list[Span]) -> list[Span]:
    """Extract values from adjacent spans, merging them if that covers more text: predicted kinds can flip mid-value."""

    def extract(spans: list[Span]) -> list[Span]:
        snapped = (
            _snap_to_word_boundaries(text, span)
            for span in spans
            if span.end - span.start >= _MIN_LEARNED_LENGTH
        )
        return [
            part
            for candidate in snapped
            for part in _split_if_implausible(text, candidate)
        ]

    if len(group) == 1:
        return extract(group)
    merged = max(group, key=lambda span: span.end - span.start)._replace(
        start=group[0].start, end=group[-1].end
    )
    return max(
        extract(group),
        extract([merged]),
        key=lambda parts: sum(part.end - part.start for part in parts),
    )


def _snap_to_word_boundaries(text: str, span: Span) -> Span:
    """Align the span to word boundaries, since the tagger is least confident at its edges."""
    value = text[span.start : span.end]
    max_distance = _MAX_SNAP_DISTANCE
    start = span.end - len(value.lstrip())
    end = start + len(value.strip())
    before = text[max(start - max_distance, 0) : start + 1][::-1]
    after = text[end - 1 : end + max_distance]
    left, right = (
        max(_WORD.match(context).end() - 1, 0) for context in (before, after)
    )
    return span._replace(start=start - left, end=end + right)


def _split_if_implausible(text: str, span: Span) -> list[Span]:
    """Return the span if it is a single plausible value; otherwise split it into the values it contains."""
    is_valid = is_plausible(span.kind, text[span.start : span.end])
    # A list of email addresses passes the same check as a single address, so always try to split email spans.
    if is_valid and span.kind != "email":
        return [span]
    parts = _find_best_segmentation(text, span)
    if len(parts) > 1:
        return parts
    # Almost any long number passes the phone check, so accept a single phone match only if it was tagged as one.
    return (
        [span]
        if is_valid
        else [part for part in parts if part.kind != "phone" or span.kind == "phone"]
    )


def _find_best_segmentation(text: str, span: Span) -> list[Span]:
    """Split the span on whitespace into plausible values in linear time, skipping unmatched tokens.

    Digit groups are often ambiguous. Segmentations are ranked by the number of tokens in common formats,
    then tokens in any value, then tokens in values of the tagged kind, and finally by the number of values.
    """
    tokens = [match.span() for match in _TOKEN.finditer(text, span.start, span.end)]
    cum_digits = list(
        accumulate(
            (sum("0" <= c <= "9" for c in text[start:end]) for start, end in tokens),
            initial=0,
        )
    )
    kinds = [
        kind
        for kind in KINDS
        if kind != "email" or is_plausible(kind, text[span.start : span.end])
    ]
    # Dynamic programming table indexed by prefix length in tokens: (best score, backpointer, last span or None).
    best: list[tuple[tuple[int, ...], int, Span | None]] = [((0, 0, 0, 0), 0, None)]
    for stop, (_, end) in enumerate(tokens, 1):
        candidates = [(best[-1][0], stop - 1, None)]
        for first in reversed(range(max(stop - _MAX_TOKENS, 0), stop)):
            start, num_tokens = tokens[first][0], stop - first
            for kind in (kind for kind in kinds if is_plausible(kind, text[start:end])):
                is_common = num_tokens == 1 or bool(
                    _SPACED_FORMS[kind].fullmatch(text, start, end)
                )
                if (
                    (kind, span.kind) == ("phone", "card")
                    and not is_common
                    and _CARD_GROUPS.fullmatch(text, start, end)
                ):
                    continue
                gain = (
                    num_tokens * is_common,
                    num_tokens,
                    num_tokens * (kind == span.kind),
                    1,
                )
                score = tuple(map(sum, zip(best[first][0], gain, strict=True)))
                candidates.append((score, first, Span(kind, start, end, True)))
            if (
                "email" not in kinds
                and cum_digits[stop] - cum_digits[first] > _MAX_DIGITS
            ):
                break
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    parts, stop = [], len(tokens)
    while stop:
        _, stop, part = best[stop]
        parts.append(part)
    return [part for part in reversed(parts) if part]


def _mask_text(text: str, spans: list[Span]) -> str:
    """Mask the spans, then rerun the regexes: a placeholder can separate two numbers that first matched as one."""
    if not spans:
        return text
    masked = _replace_spans(text, spans)
    return _replace_spans(masked, find_pattern_spans(masked))


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
