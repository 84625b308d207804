"""Probabilistic record linkage for customer accounts: blocking, field comparison and pair scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null
from loomhouse.identity.accounts import ACCOUNT_KEY, MATCH_FIELDS, union_accounts
from loomhouse.identity.weights import MatchWeights, fit_weights
from loomhouse.operators.edit_join import edit_distance_join
from loomhouse.operators.joins import null_safe_join, splittable_join, tiled_join
from loomhouse.operators.numbering import with_new_ids
from loomhouse.operators.winners import max_row_per_key
from loomhouse.storage.scratch import ScratchSpace, materialize


def _first_name(name: Column | str) -> Column:
    return F.substring_index(name, " ", 1)


def _surname(name: Column | str) -> Column:
    return F.substring_index(name, " ", -1)


def _email_local_part(email: Column | str) -> Column:
    return F.substring_index(email, "@", 1)


# Comparison levels between 'same' and 'different', strongest first, each with a predicate on the two values.
_PARTIAL_AGREEMENT = {
    "name": {
        "misspelt": lambda a, b: F.levenshtein(a, b, 2) >= 0,
        "one_part": lambda a, b: (_first_name(a) == _first_name(b))
        | (_surname(a) == _surname(b)),
    },
    "email": {
        "other_provider": lambda a, b: _email_local_part(a) == _email_local_part(b)
    },
}
COMPARISON_LEVELS = {
    f"{field}_match": ("same", *_PARTIAL_AGREEMENT.get(field, {}), "different")
    for field in MATCH_FIELDS
}

_TRAINING_FIELDS = ("name", "email", "address")
_RANDOM_BLOCK_SIZE = 16
_TILE_ROWS = 200


def link_accounts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return cross-source account pairs with their comparison levels and `match_probability`.

    A pair is scored if it matches on at least two fields, or has the same birthday and names within edit
    distance 2. A single shared value, such as an office address, is not enough. Accounts from the same source
    that match on all fields are deduplicated into one *record*, which is paired and scored only once.
    """
    accounts = union_accounts(sources).distinct()
    with ScratchSpace(accounts.sparkSession) as scratch:
        records = build_distinct_records(accounts, scratch)
        comparisons = _compare_pairs(
            _generate_candidate_pairs(records, sorted(sources)), records
        ).where(_meets_blocking_rule())
        pairs = scratch.table(
            comparisons.withColumn(
                "match_probability", train_match_weights(records).probability()
            )
        )

        account_to_record = scratch.table(
            null_safe_join(accounts, records, ["origin", *MATCH_FIELDS], "inner").drop(
                *MATCH_FIELDS
            )
        )
        for side in "ab":
            side_accounts = account_to_record.select("record_id", *ACCOUNT_KEY).toDF(
                f"{side}_id", *(f"{c}_{side}" for c in ACCOUNT_KEY)
            )
            pairs = tiled_join(
                side_accounts, pairs, f"{side}_id", f"customer_id_{side}", _TILE_ROWS
            )
        pair_key = [f"{column}_{side}" for side in "ab" for column in ACCOUNT_KEY]
        return materialize(
            max_row_per_key(pairs, pair_key, ["match_probability", *COMPARISON_LEVELS])
        )


def build_distinct_records(accounts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    return with_new_ids(
        accounts.select("origin", *MATCH_FIELDS).distinct(), "record_id", 0, scratch
    )[0]


def train_match_weights(records: DataFrame) -> MatchWeights:
    source_counts = dict(records.groupBy("origin").count().collect())
    possible_pairs = sum(a * b for a, b in combinations(source_counts.values(), 2))
    pairs = _sample_training_pairs(
        records, random_blocks=sum(source_counts.values()) // _RANDOM_BLOCK_SIZE + 1
    )
    return fit_weights(
        _count_comparison_patterns(_compare_pairs(pairs, records)),
        COMPARISON_LEVELS,
        possible_pairs,
    )


def _meets_blocking_rule() -> Column:
    exact_match_count = sum(
        (F.col(column) == "same").cast("int") for column in COMPARISON_LEVELS
    )
    return (exact_match_count >= 2) | (
        (F.col("birthday_match") == "same") & (F.col("name_match") == "misspelt")
    )


def _generate_candidate_pairs(
    records: DataFrame, source_names: Sequence[str]
) -> DataFrame:
    """Generate all record pairs (`a_id`, `b_id`) that meet the blocking rule. The source of `a_id` sorts first."""
    later_sources = F.filter(
        F.lit(list(source_names)), lambda source: source > F.col("origin")
    )
    left = records.select(
        F.col("record_id").alias("a_id"),
        *MATCH_FIELDS,
        F.explode(later_sources).alias("origin"),
    )
    right = records.withColumnRenamed("record_id", "b_id")

    # The key holds a hash of the two values in its high bits and the source index in its low bits.
    # A hash collision only adds a pair that fails the blocking rule.
    def build_blocking_key(fields: Sequence[str]) -> Column:
        shifted_hash = F.shiftleft(
            F.xxhash64(F.lit(" ".join(fields)), *fields), len(source_names).bit_length()
        )
        return F.when(
            all_not_null(fields),
            shifted_hash + F.array_position(F.lit(list(source_names)), F.col("origin")),
        )

    keys = F.explode(
        F.array_compact(
            F.array(
                [
                    build_blocking_key(field_pair)
                    for field_pair in combinations(MATCH_FIELDS, 2)
                ]
            )
        )
    ).alias("key")
    exact_pairs = tiled_join(
        left.select("a_id", keys), right.select("b_id", keys), "key", "a_id", _TILE_ROWS
    )

    blocking_columns = ["origin", "birthday"]
    has_name_and_birthday = all_not_null(["name", "birthday"])
    left_names = left.where(has_name_and_birthday).select(
        "a_id", *blocking_columns, F.col("name").alias("own_name")
    )
    right_names = right.where(has_name_and_birthday).select(
        "b_id", *blocking_columns, "name"
    )
    fuzzy_pairs = edit_distance_join(
        left_names, "own_name", right_names, "name", blocking_columns
    )
    return (
        exact_pairs.select("a_id", "b_id")
        .union(fuzzy_pairs.select("a_id", "b_id"))
        .distinct()
    )


def _sample_training_pairs(records: DataFrame, random_blocks: int) -> DataFrame:
    """Sample record pairs for training. The sample does not affect which pairs are scored.

    Each record is paired with one sampled record from every other source for each `block` type: same name,
    same email, same address, and finally a random block of presumed non-matches.
    """
    keys = [F.when(F.isnotnull(field), F.xxhash64(field)) for field in _TRAINING_FIELDS]
    exploded_keys = F.posexplode(F.array(*keys, F.pmod("draw", random_blocks))).alias(
        "block", "key"
    )
    records = records.withColumn("draw", F.xxhash64("origin", *MATCH_FIELDS))
    block_members = records.select("record_id", "origin", "draw", exploded_keys).where(
        F.isnotnull("key")
    )
    sampled_records = block_members.groupBy(
        "block", "key", F.col("origin").alias("drawn_origin")
    ).agg(F.min_by("record_id", "draw").alias("drawn_id"))
    id_columns = ("record_id", "drawn_id")
    return (
        splittable_join(block_members, sampled_records, ["block", "key"])
        .where(F.col("origin") != F.col("drawn_origin"))
        .select(
            "block",
            F.least(*id_columns).alias("a_id"),
            F.greatest(*id_columns).alias("b_id"),
        )
        .distinct()
    )


def _compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add a comparison level column to the pairs for each match field."""
    record_fields = records.select("record_id", F.struct(*MATCH_FIELDS))
    joined = pairs
    for side in "ab":
        joined = splittable_join(
            joined, record_fields.toDF(f"{side}_id", side), [f"{side}_id"]
        )
    return joined.select(
        *pairs.columns,
        *(_comparison_level(field).alias(f"{field}_match") for field in MATCH_FIELDS),
    )


def _comparison_level(field: str) -> Column:
    a, b = F.col("a")[field], F.col("b")[field]
    level = F.when(F.isnull(a) | F.isnull(b), "missing").when(a == b, "same")
    for name, predicate in _PARTIAL_AGREEMENT.get(field, {}).items():
        level = level.when(predicate(a, b), name)
    return level.otherwise("different")


def _count_comparison_patterns(pairs: DataFrame) -> pd.DataFrame:
    """Count pairs by blocking field (or random block) and comparison pattern. Collects fewer than 1,000 rows."""
    field_by_block = {
        block: f"{field}_match" for block, field in enumerate(_TRAINING_FIELDS)
    }
    counts = pairs.groupBy("block", *COMPARISON_LEVELS).count()
    rows = [
        (field_by_block.get(block), *rest) for block, *rest in sorted(counts.collect())
    ]
    return pd.DataFrame(rows, columns=["paired_on", *COMPARISON_LEVELS, "pairs"])
