"""Group similar items into connected components, starting from candidate buckets.

The result matches an all-pairs comparison within each bucket, but items already in the same group
are never compared. There are three passes, each limited to the buckets that still contain
multiple groups.

1. Compare each item with one leader, the highest-weight item across all its buckets. This resolves
   most groups of duplicates, since a copy is usually closest to the original.
2. Compare each item with the leaders of its other buckets.
3. Compare the remaining items across groups. Large buckets are first split by an exact prefix filter,
   which avoids pairing the many items that only share a passage. Items that consist mostly of that
   passage are merged through their nearest neighbours by size, before any pairs are enumerated or counted.
   If many pairs remain, items are compared with resampled leaders of similar size for as long as each
   round halves the excess.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetide.llm.components import merge_connected_groups
from changetide.llm.likeness import SimilarityMeasure
from changetide.operators.joins import lookup_join, skew_join
from changetide.workspace import ScratchSpace

# Buckets with more members go through the prefix filter. The threshold does not affect recall.
LARGE_BUCKET_THRESHOLD = 16

PairFilter = Callable[[Column, Column], Column]


def similar_groups(
    members: DataFrame,
    load_items: Callable[[DataFrame], DataFrame],
    similarity: SimilarityMeasure,
    scratch: ScratchSpace,
    screen: PairFilter | None = None,
) -> DataFrame:
    """Return a materialized mapping from `id` to `group`, a representative id. Omitted items are singletons.

    `members` has one row per `id` and `bucket`, both 64-bit hashes. `load_items` is called once with the
    ids that share a bucket, and returns their `id` and `tokens`. If it also returns a `sketch`, then
    `screen` can reject a pair by its two sketches before any tokens are shuffled.
    """
    shared_buckets = scratch.store(
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    members = scratch.store(lookup_join(members, shared_buckets, ["bucket"]))
    # Weight each item by the total size of its buckets. The fraction breaks ties in favour of the lowest id.
    weights = scratch.store(
        members.groupBy("id").agg(
            (F.sum("members") - F.col("id") / 2.0**64).alias("weight")
        )
    )
    groups = weights.selectExpr("id", "id AS group")
    if weights.isEmpty():
        return groups
    items = scratch.store(
        load_items(weights.select("id")).withColumn("size", F.size("tokens"))
    )
    members = scratch.store(_with_leaders(members, weights))

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        pairs = scratch.store(
            _prefilter_pairs(
                pairs, items.drop("tokens").join(groups, "id"), similarity, screen
            )
        )
        return merge_connected_groups(
            groups, _verify_pairs(pairs, items, similarity), scratch
        )

    for generate_pairs in (_top_leader_pairs, _all_leader_pairs):
        groups = verify_and_merge(generate_pairs(members))
        members = scratch.store(_filter_multi_group_buckets(members, groups))
        if members.isEmpty():
            return groups
    small_buckets = members.filter(
        f"members <= {LARGE_BUCKET_THRESHOLD} AND id <> leader"
    ).select("bucket", "id", "group")
    pairs = (
        skew_join(small_buckets, _alias_as_other(small_buckets), ["bucket"])
        .filter("group < other_group")
        .select("id", "other_id")
    )
    large_buckets = members.filter(f"members > {LARGE_BUCKET_THRESHOLD}")
    if not large_buckets.isEmpty():
        large_bucket_items = items.join(
            large_buckets.select("id", "group").distinct(), "id"
        )
        prefixes = scratch.store(
            build_prefix_index(
                large_bucket_items,
                similarity,
                scratch if similarity.small_vocabulary else None,
            )
        )
        groups = verify_and_merge(_size_neighbour_pairs(prefixes, similarity))
        prefixes = scratch.store(_filter_multi_group_buckets(prefixes, groups))
        previous_excess = math.inf
        while (
            0
            < (excess := _count_excess_pairs(prefixes, similarity))
            <= previous_excess / 2
        ):
            groups, previous_excess = (
                verify_and_merge(_random_leader_pairs(prefixes, seed=excess)),
                excess,
            )
            prefixes = scratch.store(_filter_multi_group_buckets(prefixes, groups))
        pairs = pairs.union(_prefix_pairs(prefixes, similarity))
    return verify_and_merge(pairs.distinct())


def _with_leaders(members: DataFrame, weights: DataFrame) -> DataFrame:
    leader_aggs = F.max_by("id", "weight").alias("leader"), F.max("weight").alias(
        "weight"
    )
    return skew_join(
        members,
        skew_join(members, weights, ["id"]).groupBy("bucket").agg(*leader_aggs),
        ["bucket"],
    )


def _top_leader_pairs(members: DataFrame) -> DataFrame:
    return (
        members.filter("id <> leader")
        .groupBy("id")
        .agg(F.max_by("leader", "weight").alias("other_id"))
    )


def _all_leader_pairs(members: DataFrame) -> DataFrame:
    return (
        members.filter("id <> leader").selectExpr("id", "leader AS other_id").distinct()
    )


def _size_neighbour_pairs(
    prefixes: DataFrame, similarity: SimilarityMeasure
) -> DataFrame:
    """Pair each item with its buckets' leaders of the same and next smaller size, subject to the overlap bound."""
    leader = F.expr(
        "min(struct(id AS other_id, size AS other_size, reach AS other_reach)) AS leader"
    )
    smaller_leader = F.lag("leader").over(Window.partitionBy("bucket").orderBy("size"))
    leaders = (
        prefixes.groupBy("bucket", "size")
        .agg(leader)
        .withColumn("smaller", smaller_leader)
    )
    neighbours = leaders.selectExpr("bucket", "size", "inline(array(leader, smaller))")
    pairs = skew_join(prefixes, neighbours, ["bucket", "size"]).filter("id <> other_id")
    return (
        pairs.filter(_passes_overlap_bound(similarity))
        .select("id", "other_id")
        .distinct()
    )


def _random_leader_pairs(members: DataFrame, seed: float) -> DataFrame:
    """Pair each item with a random leader in each of two overlapping size bands, so chains of growing items merge."""
    band_expr = "floor(log(1.1, size))"
    banded = members.selectExpr(
        "id", "bucket", f"explode(array({band_expr}, {band_expr} + 1)) AS band"
    )
    leaders = banded.groupBy("bucket", "band").agg(
        F.min_by("id", F.xxhash64("id", F.lit(seed))).alias("leader")
    )
    return _all_leader_pairs(skew_join(banded, leaders, ["bucket", "band"]))


def _filter_multi_group_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one group."""
    members = skew_join(members.drop("group"), groups, ["id"])
    multi_group_buckets = (
        members.groupBy("bucket")
        .agg(F.expr("min(group) <> max(group) AS mixed"))
        .filter("mixed")
    )
    return skew_join(
        members, multi_group_buckets.select("bucket"), ["bucket"], "left_semi"
    )


def build_prefix_index(
    items: DataFrame, similarity: SimilarityMeasure, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Bucket items by their rarest tokens, so that any two similar items from different groups share a bucket.

    Tokens unique to one group sort first, then the rest by ascending frequency. If a token is the first
    that two items share, their overlap is at most its `reach`: the item's token count from there on.
    An item appears once per bucket, even if the token repeats, and `previous` holds its next rarer bucket.
    With `scratch`, token counts are materialized and, if small enough, broadcast to avoid shuffling the tokens.
    """
    tokens = items.selectExpr("id", "group", "size", "explode(tokens) AS bucket")
    token_counts = tokens.groupBy("bucket").agg(
        F.expr("count(*) AS uses"), F.expr("min(group) <> max(group) AS shared")
    )
    overlap_bound = (
        F.count("*")
        .over(Window.partitionBy("id").orderBy(F.desc("uses"), "bucket"))
        .alias("reach")
    )
    join_fn, shared_tokens = (
        (lookup_join, scratch.store(token_counts.filter("shared")))
        if scratch
        else (skew_join, token_counts.filter("shared"))
    )
    ranked = join_fn(tokens, shared_tokens, ["bucket"]).select(
        "bucket", "id", "group", "size", overlap_bound
    )
    prefix_tokens = ranked.filter(similarity.reaches(F.col("reach"), F.col("size")))
    prefixes = prefix_tokens.groupBy("bucket", "id", "group", "size").agg(
        F.max("reach").alias("reach")
    )
    return prefixes.withColumn(
        "previous", F.lead("bucket").over(Window.partitionBy("id").orderBy("reach"))
    )


def _candidate_blocks(prefixes: DataFrame, similarity: SimilarityMeasure) -> DataFrame:
    """Find the pairs of (group, size) blocks in each bucket that could contain similar items.

    A large group has few distinct sizes, and a group is joined only to sizes that occur in a later group
    and pass the overlap bound on both sides. This avoids pairwise comparison of large numbers of
    duplicates or of items just below the threshold.
    """
    blocks = prefixes.groupBy("bucket", "group", "size").agg(
        F.expr("max(reach) reach"), F.expr("count(*) items")
    )
    max_aggs = F.max("reach").alias("other_reach"), F.max("group").alias("other_group")
    bounds_by_size = prefixes.groupBy("bucket", F.col("size").alias("other_size")).agg(
        *max_aggs
    )
    candidates = (
        skew_join(blocks, bounds_by_size, ["bucket"])
        .filter("group < other_group")
        .filter(_passes_overlap_bound(similarity))
    )
    block_pairs = skew_join(
        candidates.drop("other_reach", "other_group"),
        _alias_as_other(blocks),
        ["bucket", "other_size"],
    )
    return (
        block_pairs.filter("group < other_group")
        .filter(_passes_overlap_bound(similarity))
        .drop("reach", "other_reach")
    )


def _count_excess_pairs(prefixes: DataFrame, similarity: SimilarityMeasure) -> float:
    """Count the candidate pairs in excess of what buckets within `LARGE_BUCKET_THRESHOLD` could produce."""
    (pair_count,) = (
        _candidate_blocks(prefixes, similarity)
        .selectExpr("zeroifnull(sum(double(items) * other_items))")
        .first()
    )
    return pair_count - LARGE_BUCKET_THRESHOLD * prefixes.count()


def _prefix_pairs(prefixes: DataFrame, similarity: SimilarityMeasure) -> DataFrame:
    """Generate candidate pairs from the prefix index, skipping those already paired in a shared `previous` bucket."""
    left = skew_join(
        prefixes, _candidate_blocks(prefixes, similarity), ["bucket", "group", "size"]
    )
    left = left.filter(
        similarity.allows(F.col("reach"), F.col("size"), F.col("other_size"))
    )
    pairs = skew_join(
        left, _alias_as_other(prefixes), ["bucket", "other_group", "other_size"]
    )
    pairs = pairs.filter("(previous = other_previous) IS NOT TRUE")
    return pairs.filter(_passes_overlap_bound(similarity)).select("id", "other_id")


def _passes_overlap_bound(similarity: SimilarityMeasure) -> Column:
    return similarity.allows(
        F.least("reach", "other_reach"), F.col("size"), F.col("other_size")
    )


def _prefilter_pairs(
    pairs: DataFrame,
    item_metadata: DataFrame,
    similarity: SimilarityMeasure,
    screen: PairFilter | None,
) -> DataFrame:
    """Return the cross-group pairs that pass the size and sketch filters, with their group ids."""
    pairs = skew_join(
        skew_join(pairs, _alias_as_other(item_metadata), ["other_id"]),
        item_metadata,
        ["id"],
    ).filter("group <> other_group")
    pairs = pairs.filter(
        similarity.allows(
            F.least("size", "other_size"), F.col("size"), F.col("other_size")
        )
    )
    if screen:
        pairs = pairs.filter(screen(F.col("sketch"), F.col("other_sketch")))
    return pairs.select("id", "other_id", "group", "other_group")


def _verify_pairs(
    pairs: DataFrame, items: DataFrame, similarity: SimilarityMeasure
) -> DataFrame:
    """Return the group ids of pairs verified on their full tokens. Items are shuffled to leaders, not the reverse."""
    tokens = items.select("id", "tokens")
    other_tokens = lookup_join(
        _alias_as_other(tokens), pairs.select("other_id"), ["other_id"], "left_semi"
    )
    pairs = skew_join(lookup_join(tokens, pairs, ["id"]), other_tokens, ["other_id"])
    return pairs.filter(
        similarity.confirms(F.col("tokens"), F.col("other_tokens"))
    ).select("group", "other_group")


def _alias_as_other(df: DataFrame) -> DataFrame:
    """Prefix every column except `bucket` with `other_`, for the right side of a pair join."""
    return df.toDF(
        *[name if name == "bucket" else f"other_{name}" for name in df.columns]
    )
