"""Unsupervised estimation of record linkage match weights (Fellegi and Sunter, 1969).

The u probabilities (comparison level frequencies among non-matches) are estimated from random pairs, and the
m probabilities (among matches) by expectation-maximization. Fitting uses only the pair count per comparison
pattern, and there are only a few hundred patterns regardless of the number of accounts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ITERATIONS = 50
# Additive smoothing applied to every count, so unseen comparison levels have a nonzero probability.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class MatchWeights:
    """Prior log odds that two random accounts match, and the additive weight per field and comparison level."""

    prior: float
    of_outcome: Mapping[str, Mapping[str, float]]

    def probability(self) -> Column:
        """Return the match probability of a compared pair. Missing values contribute zero weight."""
        field_weights = (
            F.coalesce(
                *(
                    F.when(F.col(field) == level, weight)
                    for level, weight in weights.items()
                ),
                F.lit(0),
            )
            for field, weights in self.of_outcome.items()
        )
        return 1 / (1 + F.exp(-sum(field_weights, self.prior)))


def fit_weights(
    patterns: pd.DataFrame, levels: Mapping[str, Sequence[str]], possible_pairs: int
) -> MatchWeights:
    """Fit match weights from the `pairs` count per comparison pattern and blocking field (`paired_on`).

    Random pairs have no blocking field. Other pairs agree on their blocking field by construction, so that
    field is uninformative and is masked during fitting.
    """

    def estimate_level_probs(
        observed_levels: pd.Series, pair_counts: pd.Series
    ) -> pd.Series:
        counts = (
            pair_counts.groupby(observed_levels)
            .sum()
            .reindex(levels[observed_levels.name], fill_value=0)
            + _SMOOTHING
        )
        return counts / counts.sum()

    patterns = patterns.astype({"pairs": float})
    random_patterns = patterns[patterns.paired_on.isna()]
    blocked = patterns[patterns.paired_on.notna()]
    u_probs = {
        field: estimate_level_probs(random_patterns[field], random_patterns.pairs)
        for field in levels
    }
    masked = pd.DataFrame(
        {field: blocked[field].mask(blocked.paired_on == field) for field in levels}
    )

    match_prob = 0.1 + 0.8 * (masked == "same").any(axis=1)
    for _ in range(_ITERATIONS):
        expected_matches = blocked.pairs * match_prob
        weights = {
            field: np.log(
                estimate_level_probs(masked[field], expected_matches) / u_probs[field]
            )
            for field in levels
        }
        log_likelihood_ratio = sum(
            masked[field].map(weights[field]).astype(float).fillna(0)
            for field in levels
        )
        block_matches = (
            expected_matches.groupby(blocked.paired_on).transform("sum") + _SMOOTHING
        )
        block_non_matches = (blocked.pairs - expected_matches).groupby(
            blocked.paired_on
        ).transform("sum") + _SMOOTHING
        match_prob = 1 / (
            1 + np.exp(-log_likelihood_ratio) * block_non_matches / block_matches
        )

    # Correct for double counting: a pair is counted once for each blocking field it agrees on.
    total_matches = (
        expected_matches
        / (blocked[blocked.paired_on.unique()] == "same").sum(axis=1).clip(lower=1)
    ).sum()
    prior = np.log(
        (total_matches + _SMOOTHING) / (possible_pairs - total_matches + _SMOOTHING)
    )
    return MatchWeights(
        float(prior), {field: weight.to_dict() for field, weight in weights.items()}
    )
