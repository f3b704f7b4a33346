"""Follow-up edits by other users within an hour of page creation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.functions.times import HOUR, MICROS_PER_SECOND, MINUTE
from changetide.operators.joins import skew_join
from changetide.operators.ordered import with_neighbours, with_running_aggregates
from changetide.schemas import PAGE_KEYS
from changetide.workspace import materialize, materialize_measuring

FOLLOWUP_SECONDS = HOUR

_FOLLOWUP_MICROS = FOLLOWUP_SECONDS * MICROS_PER_SECOND
_MINUTE_BUCKET_SQL = f"at div {MINUTE * MICROS_PER_SECOND}"
_CREATION_KEYS = [*PAGE_KEYS, "creator", "start"]


def page_followups(
    creations: DataFrame, edits: DataFrame, skew_threshold: int = 8
) -> DataFrame:
    """Add `followups` (count of distinct revisions by other users) and `first_followup_at` to each creation.

    Both inputs require wiki, title, user and arrival_ts; `edits` also requires `revision`. The creation's
    user and arrival_ts are renamed to `creator` and `created_at`.

    Most pages are created once and are joined directly to their edits. Pages with more than
    `skew_threshold` creations would make that join quadratic, so they use an equivalent sweep-line
    algorithm instead.
    """
    creations = creations.withColumnsRenamed(
        {"user": "creator", "arrival_ts": "created_at"}
    )
    creations = creations.withColumn("start", F.unix_micros("created_at"))
    distinct_creations = creations.select(*_CREATION_KEYS).distinct()
    edits = edits.selectExpr(
        *PAGE_KEYS, "user", "revision", "unix_micros(arrival_ts) AS at"
    )

    skewed_pages = (
        distinct_creations.groupBy(*PAGE_KEYS)
        .count()
        .filter(F.col("count") > skew_threshold)
        .select(*PAGE_KEYS)
    )
    skewed_pages, metrics = materialize_measuring(skewed_pages, pages="count(*)")
    if metrics["pages"]:
        skewed_followups = _followups_by_sweep(
            *(
                skew_join(df, skewed_pages, PAGE_KEYS, "left_semi")
                for df in (distinct_creations, edits)
            )
        )
        followups = _followups_by_join(
            skew_join(distinct_creations, skewed_pages, PAGE_KEYS, "left_anti"), edits
        ).unionByName(skewed_followups)
    else:
        followups = _followups_by_join(distinct_creations, edits)
    return (
        skew_join(creations, followups, _CREATION_KEYS, "left")
        .withColumns(
            {
                "followups": F.expr("coalesce(followups, 0)"),
                "first_followup_at": F.timestamp_micros("first"),
            }
        )
        .drop("start", "first")
    )


def _followups_by_join(creations: DataFrame, edits: DataFrame) -> DataFrame:
    return (
        skew_join(edits, creations, PAGE_KEYS)
        .filter(f"user <> creator AND at BETWEEN start AND start + {_FOLLOWUP_MICROS}")
        .groupBy(*_CREATION_KEYS)
        .agg(
            F.expr("count(DISTINCT revision) AS followups"), F.expr("min(at) AS first")
        )
    )


def _followups_by_sweep(creations: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute follow-ups per creation with a sweep line over first-follow-up intervals.

    Each revision's first follow-up record adds 1 to a running count, and the page's first follow-up adds
    its timestamp to a running sum. Each creation combines the all-user sums with its creator's adjustments.
    """
    edits = materialize(edits.distinct())
    count_intervals = _first_followup_intervals(
        edits, [*PAGE_KEYS, "revision"]
    ).selectExpr("*", "sign AS revisions", "0BD AS times")
    timestamp_intervals = _first_followup_intervals(
        edits.drop("revision").distinct(), PAGE_KEYS
    ).selectExpr("*", "0 AS revisions", "sign * CAST(at AS decimal(20)) AS times")
    deltas = (
        count_intervals.union(timestamp_intervals)
        .selectExpr(
            *PAGE_KEYS,
            "audience",
            "stack(2, after + 1, revisions, times, through + 1, -revisions, -times) AS (at, revisions, times)",
        )
        .groupBy(*PAGE_KEYS, "audience", "at")
        .agg(F.expr("sum(revisions) AS revisions"), F.expr("sum(times) AS times"))
    )
    query_points = creations.selectExpr(
        *PAGE_KEYS,
        "explode(array(NULL, creator)) AS audience",
        "start AS at",
        "creator",
    )
    timeline = materialize(deltas.unionByName(query_points, allowMissingColumns=True))
    aggregates = {"followups": (F.sum, "revisions"), "first": (F.sum, "times")}
    return (
        with_running_aggregates(
            timeline,
            [*PAGE_KEYS, "audience"],
            ["at", "creator"],
            F.expr(_MINUTE_BUCKET_SQL),
            **aggregates,
        )
        .filter("creator IS NOT NULL")
        .groupBy(*PAGE_KEYS, "creator", F.col("at").alias("start"))
        .agg(
            F.expr("sum(followups) AS followups"), F.expr("bigint(sum(first)) AS first")
        )
        .filter("followups > 0")
    )


def _first_followup_intervals(edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the creation-time intervals (`after`, `through`] where each edit is the first follow-up per key.

    The interval since the previous edit applies to all creators (null `audience`, `sign` 1) and is
    cancelled for the edit's own user (`sign` -1). An edit that ends another user's run of consecutive
    edits also covers that run, for that user only. Intervals are clipped to the follow-up window.
    """
    order_cols = ["at", "user"]
    bucket = F.expr(_MINUTE_BUCKET_SQL)
    edits = materialize(
        with_neighbours(edits, keys, order_cols, bucket).selectExpr(
            *keys, *order_cols, "previous.at AS since", "previous.user AS interrupted"
        )
    )
    base_intervals = edits.selectExpr(
        *PAGE_KEYS,
        "at",
        "since AS after",
        "at AS through",
        "stack(2, NULL, 1, user, -1) AS (audience, sign)",
    )
    user_transitions = with_neighbours(
        edits.filter("interrupted <> user"), keys, order_cols, bucket, carry=["since"]
    )
    return (
        base_intervals.union(
            user_transitions.selectExpr(
                *PAGE_KEYS, "at", "previous.since", "since", "interrupted", "1"
            )
        )
        .withColumn("after", F.expr(f"greatest(after, at - {_FOLLOWUP_MICROS} - 1)"))
        .filter("after < through")
    )
