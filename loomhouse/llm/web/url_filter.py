"""URL-based page filtering, using only DataFrame functions.

Rules allow or block the pages they match. They also seed the host reputation scores used to classify all other pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.llm.frames import CompressedScratch
from loomhouse.llm.web.reputation import build_host_edges, propagate_reputation
from loomhouse.llm.web.urls import extract_host, extract_path
from loomhouse.operators.joins import splittable_join

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"


@dataclass(frozen=True)
class ReputationPolicy:
    """Settings for blocking hosts by reputation.

    A host is blocked if its distrust or exposure is at least `min_distrust` and its distrust exceeds
    `distrust_ratio` times its trust. Distrust detects small groups of hosts that link to a blocked host,
    regardless of their other links; exposure detects link farms of any size.

    For reference, a fully blocked host starts with both distrust and exposure at 1 - `damping`.
    """

    min_distrust: float = 0.02
    distrust_ratio: float = 2.0
    damping: float = 0.85
    steps: int = 20
    site_weight: float = 0.25


def classify_urls(
    pages: DataFrame, rules: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Classify each page (`page_id`, `url`, `html`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    `rules` follows `RULES_SCHEMA` and may be of any size. A rule matches pages on its host and all subdomains by
    path prefix. The longest rule wins; ties go to a block rule, then to the more specific host. Rules with a null
    field or an unknown verdict are ignored. A host's seed scores are the fractions of its pages that rules allow
    and block.

    A URL that is null or lacks `://` has an empty host and path and is allowed, as is any page with no matching
    rule or reputation. Null HTML has no links. Duplicate rows are preserved. Extra columns are ignored, and
    empty input yields an empty result.
    """
    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    with_rules = CompressedScratch(pages.sparkSession).table(
        _with_matching_rule(parsed_urls, rules)
    )
    seeds = with_rules.groupBy("host").agg(
        (F.count_if(F.col("verdict") == ALLOW) / F.count("*")).alias("trust"),
        (F.count_if(F.col("verdict") == BLOCK) / F.count("*")).alias("distrust"),
    )
    scores = propagate_reputation(
        build_host_edges(pages, policy.site_weight), seeds, policy.damping, policy.steps
    )

    distrust = F.col("distrust")
    meets_threshold = F.greatest(distrust, "exposure") >= policy.min_distrust
    is_distrusted = meets_threshold & (
        distrust > policy.distrust_ratio * F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    with_scores = splittable_join(with_rules, scores, ["host"], "left")
    return with_scores.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def _with_matching_rule(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict`. Rules are looked up once per host, by its parent domains."""
    rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .where(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    max_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            [
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            ]
        )
    )
    rule_name = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule_name),
        "verdict",
        F.length("host"),
        rule_name.alias("rule"),
        "path",
    )
    rules_by_host = (
        parsed_urls.select("host")
        .distinct()
        .withColumn("domain", F.explode(domains))
        .transform(
            splittable_join,
            rules.select(F.col("host").alias("domain"), ranked_rule.alias("rule")),
            ["domain"],
        )
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("rule"), asc=False).alias("rules"))
    )
    best_match = F.get(
        F.filter("rules", lambda rule: F.startswith("path", rule["path"])), 0
    ).alias("winner")
    joined = splittable_join(parsed_urls, rules_by_host, ["host"], "left").select(
        *parsed_urls.columns, best_match
    )
    return joined.select(*parsed_urls.columns, "winner.rule", "winner.verdict")
