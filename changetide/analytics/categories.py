"""Category membership and hierarchy, derived from category addition and removal events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.functions.evaluation import once
from changetide.functions.summaries import category_member, is_category_removal
from changetide.functions.times import utc_date
from changetide.operators.changes import content_changes
from changetide.operators.graphs import shortest_paths
from changetide.operators.joins import range_join
from changetide.operators.ordered import id_block, with_neighbours
from changetide.schemas import PAGE_KEYS
from changetide.workspace import materialize


def _membership_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.filter("type = 'categorize'")
        .select(
            "wiki",
            F.col("title").alias("category"),
            once(category_member("comment")).alias("member"),
            "id",
            is_category_removal("comment").alias("leaves"),
        )
        .dropna(subset=["wiki", "category", "id"])
        .filter("member <> ''")
    )


def current_members(changes: DataFrame) -> DataFrame:
    """Return each category's current members and the id of the change that added them.

    The latest change determines membership. Removals take precedence on ties.
    """
    return (
        _membership_changes(changes)
        .groupBy("wiki", "category", "member")
        .agg(
            F.expr("max(id) AS change_id"),
            F.expr("max(if(leaves, id, NULL)) AS left_with"),
        )
        .filter("left_with IS DISTINCT FROM change_id")
        .drop("left_with")
    )


def category_ancestors(changes: DataFrame) -> DataFrame:
    """Return each category's ancestors with their shortest-path distances. Cycles are allowed."""
    subcategories = current_members(
        changes.filter("startswith(comment, '[[:Category:')")
    )
    paths = shortest_paths(
        subcategories.selectExpr("wiki", "member AS source", "category AS target"),
        ["wiki"],
    )
    return paths.selectExpr(
        "wiki", "source AS category", "target AS ancestor", "distance"
    )


def daily_category_edits(changes: DataFrame) -> DataFrame:
    """Count edits, distinct pages and distinct users per category and day, using point-in-time membership.

    Events are ordered by change id. Redelivered edits are deduplicated and dated by their earliest arrival.
    """
    membership_keys = ["wiki", "category", "member"]
    membership_events = (
        _membership_changes(changes)
        .groupBy(*membership_keys, "id")
        .agg(F.expr("bool_or(leaves) AS leaves"))
    )
    intervals = with_neighbours(
        membership_events, membership_keys, ["id"], id_block("id")
    ).filter("NOT leaves")
    intervals = materialize(
        intervals.selectExpr(
            "wiki", "member AS title", "category", "id AS after", "next.id AS through"
        )
    )
    edits = (
        content_changes(changes)
        .dropna(subset=[*PAGE_KEYS, "id"])
        .groupBy(*PAGE_KEYS, "id")
        .agg(
            F.expr("min(arrival_ts) AS arrival_ts"),
            F.expr("collect_set(user) AS users"),
        )
    )
    return (
        range_join(edits, intervals, PAGE_KEYS, "id")
        .select(
            *PAGE_KEYS,
            "category",
            utc_date("arrival_ts").alias("day"),
            F.posexplode_outer("users").alias("n", "user"),
        )
        .groupBy("wiki", "category", "day")
        .agg(
            F.expr("count_if(zeroifnull(n) = 0) AS edits"),
            F.expr("count(DISTINCT title) AS pages"),
            F.expr("count(DISTINCT user) AS users"),
        )
    )
