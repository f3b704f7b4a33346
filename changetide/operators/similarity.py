"""Jaccard similarity join using MinHash LSH banding, with exact metrics for every returned pair.

Each set gets the same number of signatures regardless of its size. Sets that share a signature become
candidate pairs, and their intersection is then counted exactly. Large buckets are never skipped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.operators.joins import skew_join
from changetide.workspace import materialize

_BAND_ROWS = 3


def similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Find pairs of sets with at least `min_size` items each and a Jaccard index of at least `threshold`.

    `members` must have distinct, non-null rows of `owner` and a string `item`. The result has `owner_a`,
    `owner_b`, `shared` and `jaccard`, with `owner_a < owner_b`. A pair exactly at the threshold is missed
    with probability `false_negative_rate`; more similar pairs are missed far less often.
    """
    members = materialize(members)
    signatures = materialize(
        band_signatures(members, threshold, min_size, false_negative_rate)
    )
    other_signatures = signatures.withColumnsRenamed(
        {"owner": "other", "size": "other_size"}
    )
    candidates = (
        skew_join(signatures, other_signatures, ["signature"])
        .filter("size < other_size OR (size = other_size AND owner < other)")
        .filter(F.col("size") / F.col("other_size") >= threshold)
        .select("owner", "size", "other", "other_size")
        .distinct()
    )
    candidate_items = skew_join(candidates, members, ["owner"])
    return (
        skew_join(
            candidate_items,
            members.selectExpr("owner AS other", "item"),
            ["other", "item"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.expr("count(*) AS shared"))
        .selectExpr(
            "least(owner, other) AS owner_a",
            "greatest(owner, other) AS owner_b",
            "shared",
            "shared / (size + other_size - shared) AS jaccard",
        )
        .filter(F.col("jaccard") >= threshold)
    )


def band_signatures(
    members: DataFrame,
    threshold: float,
    min_size: int,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Return each `owner` with its set `size` and at most one `signature` per band, built from three MinHashes.

    Bands where all three hashes select the same item are dropped, since the owners of one very popular
    item would all land in the same bucket. Similar sets share several items, and the number of bands
    compensates for the dropped ones.
    """
    if threshold * min_size <= 1:
        raise ValueError(
            "threshold and min_size must make similar sets share at least two items"
        )
    collision_prob = threshold**_BAND_ROWS * (
        1 - max(threshold * min_size, 2) ** (1 - _BAND_ROWS)
    )
    num_bands = math.ceil(math.log(false_negative_rate) / math.log(1 - collision_prob))
    minhashes = F.array(
        *[
            F.min_by("item", F.xxhash64("item", "band", F.lit(seed)))
            for seed in range(_BAND_ROWS)
        ]
    )
    return (
        members.selectExpr("owner", "xxhash64(item) AS item")
        # Co-locate each owner's items so partial aggregation emits one row per owner and band in each task.
        .hint("rebalance", "owner")
        .withColumn("band", F.expr(f"explode(sequence(1, {num_bands}))"))
        .groupBy("owner", "band")
        .agg(F.expr("count(*) AS size"), minhashes.alias("firsts"))
        .filter(f"size >= {min_size} AND size(array_distinct(firsts)) > 1")
        .selectExpr("owner", "size", "xxhash64(band, firsts) AS signature")
    )
