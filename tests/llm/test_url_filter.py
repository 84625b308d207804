"""Test URL filtering and host reputation. All hosts and pages are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from loomhouse.llm.queries import URL_RULES
from loomhouse.llm.web.reputation import build_host_edges, propagate_reputation
from loomhouse.llm.web.url_filter import RULES_SCHEMA, ReputationPolicy, classify_urls
from loomhouse.operators.frames import create_small_df
from tests.llm.support import table
from tests.support import to_multiset

FEW_STEPS_POLICY = ReputationPolicy(steps=3)


def create_pages_df(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows)


def make_links_html(*hosts: str) -> str:
    return "".join(f'<a class="x" href="https://{host}/page">see</a>' for host in hosts)


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?q=/en/#x": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://bare.org?x=/es/": ("bare.org", "", None, "allow"),
        "ftp://com/de/x": ("com", "/de/x", "com/de/", "block"),
        "http://É.test/a\nb/http://b.com/de/": (
            "É.test",
            "/a\nb/http://b.com/de/",
            None,
            "allow",
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://"
        + "a." * 50_000
        + "com/fr/": ("a." * 50_000 + "com", "/fr/", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_pages_df(
        spark, [(None, url, html) for url in cases for html in (None, "<a " * 50_000)]
    )
    verdicts_df = classify_urls(
        pages_df,
        create_small_df(spark, RULES_SCHEMA, [*URL_RULES, (None, "/", "block")]),
        FEW_STEPS_POLICY,
    )
    assert to_multiset(
        verdicts_df.select("host", "path", "rule", "verdict")
    ) == Counter(2 * list(cases.values()))


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_host(spark):
    html_by_host = {
        "good.test": make_links_html("news.test"),
        "news.test": make_links_html("spam.test"),
        "farm.test": make_links_html("spam.test", "good.test"),
        "feeder.test": make_links_html("farm.test"),
        "spam.test": make_links_html("victim.test"),
        "victim.test": "",
        "island.test": "",
    }
    pages_df = create_pages_df(
        spark, [(1, f"https://{host}/", html) for host, html in html_by_host.items()]
    )
    rules_df = create_small_df(
        spark, RULES_SCHEMA, [("good.test", "/", "allow"), ("spam.test", "/", "block")]
    )
    blocked = {
        row.host
        for row in classify_urls(pages_df, rules_df, FEW_STEPS_POLICY)
        .where("verdict = 'block'")
        .collect()
    }
    assert blocked == {"spam.test", "farm.test", "feeder.test"}


@pytest.mark.parametrize("size", [5, 500])
def test_blocks_link_farm_regardless_of_size(spark, size):
    farm_pages = {f"farm{i}.test": make_links_html("spam.test") for i in range(size)}
    other_pages = {
        "good.test": make_links_html("news.test"),
        "news.test": make_links_html("spam.test"),
        "spam.test": make_links_html("victim.test"),
        "victim.test": "",
    }
    pages_df = create_pages_df(
        spark,
        [
            (1, f"https://{host}/", html)
            for host, html in (farm_pages | other_pages).items()
        ],
    )
    rules_df = create_small_df(
        spark, RULES_SCHEMA, [("good.test", "/", "allow"), ("spam.test", "/", "block")]
    )
    blocked = {
        row.host
        for row in classify_urls(pages_df, rules_df, FEW_STEPS_POLICY)
        .where("verdict = 'block'")
        .collect()
    }
    assert blocked == {"spam.test", *farm_pages}


def test_blocked_path_does_not_block_subdomains(spark):
    urls = [
        "https://blogs.test/spam/",
        *(f"https://user{i}.blogs.test/" for i in range(50)),
    ]
    rules_df = create_small_df(spark, RULES_SCHEMA, [("blogs.test", "/spam/", "block")])
    verdicts_df = classify_urls(
        create_pages_df(spark, [(1, url, "") for url in urls]),
        rules_df,
        FEW_STEPS_POLICY,
    )
    assert [row.host for row in verdicts_df.where("verdict = 'block'").collect()] == [
        "blogs.test"
    ]


def test_host_edges_are_deduplicated_and_link_subdomains_to_parent_domain(spark):
    html = (
        make_links_html("b.test", "B.test", "www.shop.co.uk")
        + "<A HREF=//c.test><a href='/d.test'><a data-href=//e.test>"
    )
    pages_df = create_pages_df(
        spark, [*[(1, "http://www.shop.co.uk/", html)] * 2, (2, "http://10.0.0.1/", "")]
    )
    assert set(to_multiset(build_host_edges(pages_df))) == {
        ("www.shop.co.uk", "b.test", 1.0),
        ("www.shop.co.uk", "c.test", 1.0),
        ("www.shop.co.uk", "shop.co.uk", 0.25),
        ("shop.co.uk", "www.shop.co.uk", 0.25),
    }


def test_reputation_matches_power_iteration_on_graph_with_hub(spark):
    rng, num_hosts = Random(1), 60
    weights = np.zeros((num_hosts, num_hosts))
    for _ in range(200):
        weights[
            rng.randrange(1, num_hosts), rng.choice([0, rng.randrange(num_hosts)])
        ] = rng.choice([0.25, 1.0])
    seeds = np.array(
        [[float(host % 7 == 1), float(host % 11 == 0)] for host in range(num_hosts)]
    )
    edges = [
        (str(src), str(dst), weights[src, dst]) for src, dst in np.argwhere(weights)
    ]
    scores_df = propagate_reputation(
        create_small_df(spark, "source string, target string, weight double", edges),
        create_small_df(
            spark,
            "host string, trust double, distrust double",
            [(str(i), *s) for i, s in enumerate(seeds)],
        ),
        steps=6,
    )
    actual = np.array(
        [row[1:] for row in sorted(scores_df.collect(), key=lambda row: int(row.host))]
    )

    for score_idx, matrix in enumerate([weights, weights.T]):
        expected = teleport = 0.15 * seeds[:, score_idx]
        for _ in range(6):
            expected = teleport + 0.85 * expected @ (
                matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1e-9)
            )
        assert actual[:, score_idx] == pytest.approx(expected)


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []),
            create_small_df(spark, RULES_SCHEMA, []),
            FEW_STEPS_POLICY,
        ).count()
        == 0
    )
