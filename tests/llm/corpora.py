"""Small corpora and brute-force answers. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Mapping
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetide.operators.joins import BROADCAST_ROWS_SETTING
from tests.support import make_df

# Disable broadcast joins to simulate a corpus that is too large to broadcast.
NO_BROADCASTS = {BROADCAST_ROWS_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "doc",
    "key",
    "row",
    "rank",
    "group",
    "bucket",
    "tokens",
    "number",
    "range",
    "first",
    "a.b`c",
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate text made of mostly unique random words and about 30% English stop words."""
    rng = Random(str(seed))
    return " ".join(
        (
            rng.choice(["the", "of", "and", "is"])
            if rng.random() < 0.3
            else f"w{rng.randrange(10**6)}"
        )
        for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 200_000)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text) rows, plus conflicting columns set to their own names."""
    docs = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def preserves_other_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_reaches(first: set, second: set, percent: int = 80) -> bool:
    if not first or 100 * min(len(first), len(second)) < percent * max(
        len(first), len(second)
    ):
        return False
    return (100 + percent) * len(first & second) >= percent * (len(first) + len(second))


def brute_force_components(
    items: Mapping[Hashable, object], has_edge: Callable
) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs of items."""
    components = {key: {key} for key in items}
    for left, right in combinations(items, 2):
        if components[left] is not components[right] and has_edge(
            items[left], items[right]
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {key: min(component) for key, component in components.items()}
