"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import html
import re
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from loomhouse.llm.arrays import lengths_to_offsets
from loomhouse.llm.queries import main_texts, read_table
from loomhouse.llm.web.blocks import read_blocks
from loomhouse.llm.web.extraction import (
    BoilerplateConfig,
    extract_text,
    select_main_text,
)
from loomhouse.llm.web.parcels import pack_ascending, unpack_ascending
from loomhouse.llm.web.suffixes import find_shared_substrings, build_suffix_array
from loomhouse.storage.scratch import materialize
from tests.llm.support import generate_text, table
from tests.support import to_multiset

TOKEN_LIST_STRATEGY = strategies.lists(strategies.integers(0, 2), max_size=25)


def create_pages_df(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows)


def generate_non_semantic_site(
    rng: Random, host: str, num_pages: int
) -> dict[tuple, str]:
    """Generate pages without semantic markup, mapped to their article text. A third quote the same passage."""
    tagline, call_to_action, footer, quotation = (
        generate_text(rng, 9) for _ in range(4)
    )
    ads = [generate_text(rng, 7) for _ in range(max(num_pages // 40, 1))]
    site = {}
    for page_id in range(num_pages):
        article = [
            generate_text(rng, 5),
            generate_text(rng, 30),
            *[quotation] * (page_id % 3 == 0),
            generate_text(rng, 20),
        ]
        body = "".join(
            f"<p>{block}</p>"
            for block in [*article, f"{call_to_action} {page_id} times"]
        )
        page = f"<div class=a>{tagline}</div><div class=b>{ads[page_id % len(ads)]}</div><div>{body}</div>{footer}"
        site[page_id, f"https://{host}/{page_id}", page] = "\n".join(article)
    return site


@settings(deadline=None, database=None)
@given(TOKEN_LIST_STRATEGY)
def test_suffix_array_sorts_suffixes(tokens):
    suffix_array = build_suffix_array(np.array(tokens, np.uint64), len(tokens))
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(TOKEN_LIST_STRATEGY, min_size=1, max_size=5),
    strategies.integers(1, 6),
)
def test_finds_substrings_shared_by_multiple_pages(pages, length):
    ngram_sets = (
        {tuple(page[i : i + length]) for i in range(len(page) - length + 1)}
        for page in pages
    )
    page_counts = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    tokens = np.array([token for page in pages for token in page], np.uint64)
    offsets = lengths_to_offsets(np.array(list(map(len, pages))))
    starts, counts = find_shared_substrings(
        tokens, offsets, np.ones(len(pages)), length, 2
    )
    actual = zip(
        (tuple(tokens[start : start + length].tolist()) for start in starts),
        counts,
        strict=True,
    )
    assert sorted(actual) == sorted(
        (ngram, count) for ngram, count in page_counts.items() if count >= 2
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a <b>bo</b>ld\n &amp;&#x20;&lt;p&gt;<br>move<P>next",
            ["a bold & <p> move", "next"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a > b">text<span class=share>Share</span><button>Go</button></i></div>',
            ["text"],
        ),
        (
            "<header>Site</header><article><header><h1>Head</h1></header><p>body</article><p>else",
            ["Head", "body"],
        ),
        (
            "<main><p>body<ul><li>one<li>two</ul><div id=comments><article>rant</article></div>",
            ["body", "one", "two"],
        ),
        (
            "<body class=sidebar><nav>menu</nav><p>body<aside>more</aside><form>join</form><footer>c",
            ["body"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/x>About</a></div><p hidden>no<p>body<div class='cookie-bar'>ok",
            ["body"],
        ),
        ("<p>cut off<script>never closed", ["cut off"]),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"], id="endless references"
        ),
    ],
)
def test_extracts_single_page_using_markup_only(page, expected):
    blocks = read_blocks(page)
    empty_mask = np.zeros(len(blocks), bool)
    assert select_main_text(blocks, empty_mask, empty_mask) == expected


@pytest.mark.parametrize("shard_bytes", [1 << 30, 1], ids=["whole hosts", "split host"])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    rng = Random(1)
    site = generate_non_semantic_site(
        rng, "large.test", 1000
    ) | generate_non_semantic_site(rng, "small.test", 6)
    result_df = extract_text(
        create_pages_df(spark, site), BoilerplateConfig(shard_bytes=shard_bytes)
    )
    expected = Counter(
        (url, text, len(text), 4 + (page_id % 3 == 0))
        for (page_id, url, _), text in site.items()
    )
    assert (
        to_multiset(result_df.select("url", "text", "n_chars", "n_shared_blocks"))
        == expected
    )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 30, 1 << 15], ids=["whole host", "split host"]
)
def test_removes_low_frequency_ads_from_large_host(spark, shard_bytes):
    site = generate_non_semantic_site(Random(4), "large.test", 5000)
    result_df = extract_text(
        create_pages_df(spark, site), BoilerplateConfig(shard_bytes=shard_bytes)
    )
    assert to_multiset(result_df.select("url", "text")) == Counter(
        (url, text) for (_, url, _), text in site.items()
    )


def test_sharded_host_page_counts_are_exact_at_threshold(spark):
    rng = Random(2)
    notices = [generate_text(rng, 8) for _ in range(4)]
    footers = (
        [notices[0]] * 10
        + [notices[1]] * 9
        + [notices[2]] * 2
        + [notices[3]]
        + [""] * 978
    )
    rows = [
        (page_id, "http://a.test/", f"<p>{generate_text(rng, 9)}<p>{footer}")
        for page_id, footer in enumerate(footers)
    ]
    result_df = extract_text(
        create_pages_df(spark, rows), BoilerplateConfig(shard_bytes=1)
    ).where("n_shared_blocks > 0")
    assert sorted(row.page_id for row in result_df.collect()) == list(range(21))


def test_sharded_host_shuffles_fewer_bytes_than_input_size(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    rng = Random(5)
    rows = [
        (page_id, "http://a.test/", generate_text(rng, 500)) for page_id in range(400)
    ]
    pages_df = materialize(create_pages_df(spark, rows))
    files_before = list_shuffle_files()
    result_df = extract_text(pages_df, BoilerplateConfig(shard_bytes=1 << 18)).select(
        "page_id", "url", "text"
    )
    assert sorted(result_df.collect()) == rows
    assert (
        0
        < sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < sum(len(row[2]) for row in rows)
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.lists(strategies.integers(0, 2**32 - 1)).map(sorted))
)
def test_pack_ascending_round_trips(rows):
    values = [value for row in rows for value in row]
    lengths = list(map(len, rows))
    packed = pack_ascending(
        np.array(values, np.int64), lengths_to_offsets(np.array(lengths, np.int64))
    )
    assert [part.tolist() for part in unpack_ascending(packed)] == [values, lengths]


def test_extraction_handles_edge_case_rows(spark):
    long_text = generate_text(Random(3), 100_000)
    duplicate_text = "an article that is copied whole 🙂"
    cases = [
        ((1, None, None), ""),
        ((2, "http://empty.test/", ""), ""),
        ((None, "no host", "plain text"), "plain text"),
        (
            (3, "http://long.test/", "<div>" * 20_000 + long_text + "<a " * 20_000),
            long_text,
        ),
        *[
            (
                (
                    4,
                    "http://copies.test/",
                    f"<nav>menu</nav><article>{duplicate_text}</article>",
                ),
                duplicate_text,
            )
        ]
        * 30,
    ]
    result_df = extract_text(create_pages_df(spark, [row for row, _ in cases])).select(
        "page_id", "url", "text", "n_chars"
    )
    assert to_multiset(result_df) == Counter(
        (*row[:2], text, len(text)) for row, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_text(create_pages_df(spark, [])).count() == 0


def test_main_texts_query_extracts_sample_articles(spark, larger_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub("<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row.page_id: extract_article(row.html)
        for row in read_table(spark, larger_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in main_texts(spark, larger_dir).collect()
    } == expected
