"""Generate weakly supervised training data for the PII tagger.

Corpus passages are labelled with the regex patterns, then augmented with synthetic values inserted between
words: PII in formats that the patterns miss, and hard negatives that only resemble PII.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.llm.frames import sanitize_text
from loomhouse.llm.pii.patterns import Span, luhn_sum, find_pattern_spans
from loomhouse.llm.pii.tagger import Example

_PASSAGE_CHARACTERS = 240
_NUM_EXAMPLES = 8000
_SAMPLING_RANGE = 1 << 60

# Templates by PII kind, with hard negatives under None. `#` is a digit, `%` a number up to 255, `~` a
# word, `^` a top-level domain and `*` a hexadecimal string.
_VALUE_TEMPLATES = {
    "email": (
        *(
            "~@~.^",
            "~.~@~.^",
            "~.##@~#.~.^",
            "~_~#@~-~.^",
            "~é~@~.^",
            "~ @ ~.^",
            "~[at]~.^",
            "~(at)~.^",
        ),
        *(
            "~ [at] ~ [dot] ^",
            "~.~ (at) ~ (dot) ^",
            "~[at]~[dot]^",
            "~.## [at] ~.^",
            "~ AT ~ DOT ^",
        ),
    ),
    "ip": ("%.%.%.%", "%.%.%.%", "%[.]%[.]%[.]%", "%.%.%[.]%"),
    "card": (
        *("4###############", "5### #### #### ####", "4###-####-####-####"),
        *("4###.####.####.####", "37## ###### #####"),
    ),
    "phone": (
        *(
            "+# (###) ###-####",
            "+## ## #### ####",
            "+###########",
            "+## ### #######",
            "(###) ###-####",
        ),
        *(
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
            "0## #### ####",
            "0# ## ## ## ##",
            "0###/#######",
        ),
    ),
    None: (
        *(
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "20##-1#-2# 1#:3#:0#",
            "1#:4#",
            "19##",
            "19##-20##",
            "(20##)",
        ),
        *(
            "#",
            "%",
            "#.#.",
            "#.##",
            "v#.#.%",
            "#.##.#",
            "$#,###.##",
            "#,###,###,###",
            "+%",
            "% % %",
            "#.#########",
        ),
        *(
            "##########",
            "ISBN 978-#-###-#####-#",
            "*",
            '~ = "**"',
            "~=*",
            "@~",
            "~.^",
            "www.~.^/~",
            "at ~.^",
            "[#]",
        ),
    ),
}


def build_weak_examples(
    docs: DataFrame, max_passages: int = 4000, seed: int = 0
) -> list[Example]:
    """Build training examples from up to `max_passages` documents, sampling one short passage from each.

    Documents containing a digit or `@` are oversampled, and their passage is centred on the first occurrence.
    """
    text = F.col("text")
    has_anchor = F.col("sign") > 0
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), text), F.lit(_SAMPLING_RANGE)).alias(
        "draw"
    )
    anchor_position = F.regexp_instr(text, F.lit("[0-9@]")).alias("sign")
    hashed_df = (
        docs.select(sanitize_text())
        .where(text != "")
        .select(text, sample_hash, anchor_position)
    )
    midpoint = F.when(has_anchor, F.col("sign")).otherwise(
        F.col("draw") % F.length(text)
    )
    passage = F.substring(
        text,
        F.greatest(midpoint - _PASSAGE_CHARACTERS // 2, F.lit(1)),
        _PASSAGE_CHARACTERS,
    )
    rank = F.col("draw") / _SAMPLING_RANGE / F.when(has_anchor, 4).otherwise(1)
    ranked_df = hashed_df.select(rank.alias("rank"), passage.alias("passage"))
    # Prefilter by rank; otherwise every task would return its own `max_passages` rows.
    candidates_df = ranked_df.where(
        F.col("rank") < 2 * max_passages / max(docs.count(), 1)
    ).distinct()
    passages = [
        row.passage
        for row in candidates_df.orderBy("rank", "passage").take(max_passages)
    ]

    # Drop the first and last words: they may be truncated, which could leave PII unlabelled.
    passages = [
        passage.partition(" ")[2].rpartition(" ")[0] for passage in passages
    ] or [""]
    rng = Random(seed)
    return [_build_example(rng.choice(passages), rng) for _ in range(_NUM_EXAMPLES)]


def _build_example(passage: str, rng: Random) -> Example:
    """Label the passage with its regex matches, or insert three synthetic values if it has none."""
    if spans := find_pattern_spans(passage):
        return passage, spans
    words: list[tuple[str | None, str]] = [(None, word) for word in passage.split(" ")]
    insert_index = rng.randint(0, len(words))
    for kind in rng.choices(list(_VALUE_TEMPLATES), weights=(2, 1, 1, 2, 4), k=3):
        words.insert(insert_index, (kind, generate_synthetic_value(kind, rng)))
        # Occasionally insert adjacent values, to cover cases where the regexes match two numbers as one.
        insert_index = (
            insert_index if rng.random() < 0.15 else rng.randint(0, len(words))
        )
    text = ""
    for kind, word in words:
        if kind:
            prefix, suffix = rng.choice(
                [("", "")] * 6
                + [("", "."), ("", ","), ("(", ")"), ("<", ">"), ("", "\n")]
            )
            spans.append(Span(kind, len(text + prefix), len(text + prefix + word)))
            word = prefix + word + suffix
        text += word + " "
    return text[:-1], spans


def generate_synthetic_value(kind: str | None, rng: Random) -> str:
    """Generate a synthetic value of the given kind from a random template."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(256)),
        "~": lambda: "".join(
            rng.choices(string.ascii_lowercase + "aeio", k=rng.randint(3, 8))
        ),
        "^": lambda: rng.choice(["com", "org", "net", "de", "fr", "io", "edu"]),
        "*": lambda: rng.randbytes(rng.randint(4, 10)).hex(),
    }
    value = re.sub(
        r"[#%~^*]",
        lambda match: generators[match[0]](),
        rng.choice(_VALUE_TEMPLATES[kind]),
    )
    if kind == "card":
        return value[:-1] + str(-luhn_sum(re.sub(r"\D", "", value[:-1]) + "0") % 10)
    return value[0].upper() + value[1:] if rng.random() < 0.1 else value
