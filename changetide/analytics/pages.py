"""Page analytics: version history, patrol status, popularity, lineage and renames."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetide.functions.summaries import link_targets, renamed_from, renamed_to
from changetide.operators.chains import resolve_chain_ends
from changetide.operators.changes import content_changes
from changetide.operators.joins import skew_join
from changetide.operators.ordered import id_block, with_running_aggregates
from changetide.schemas import PAGE_KEYS
from changetide.workspace import materialize

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_SKETCH_GROUPS = 256


def _page_revisions(changes: DataFrame, *columns: str) -> DataFrame:
    return changes.selectExpr(*PAGE_KEYS, "revision.new AS revision", *columns).dropna(
        subset=[*PAGE_KEYS, "revision"]
    )


def version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each page's versions, flagging gaps in the revision chain.

    Row numbers, lag and lead are computed within blocks of revisions. The page-level window processes only
    one summary row per block, which provides each block's row offset and boundary values.
    """
    block_keys = [*PAGE_KEYS, "block"]
    versions = (
        _page_revisions(changes, "revision.old AS parent", "timestamp")
        .groupBy(*PAGE_KEYS, "revision")
        .agg(
            F.expr("min(timestamp) AS valid_from"),
            F.expr("collect_set(parent) AS parents"),
        )
        .withColumn("block", id_block("revision"))
    )
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("block")
    block_window = Window.partitionBy(*block_keys).orderBy("revision")
    block_aggregates = [
        "count(*) AS versions",
        "max(revision) AS last",
        "min_by(valid_from, revision) AS opened",
    ]
    block_boundaries = (
        versions.groupBy(*block_keys)
        .agg(*map(F.expr, block_aggregates))
        .select(
            *block_keys,
            (F.sum("versions").over(page_window) - F.col("versions")).alias("earlier"),
            F.lag("last").over(page_window).alias("before_block"),
            F.lead(F.struct(F.col("opened").alias("valid_from")))
            .over(page_window)
            .alias("after_block"),
        )
    )
    window_cols = {
        "version_no": F.col("earlier") + F.row_number().over(block_window),
        "previous": F.coalesce(F.lag("revision").over(block_window), "before_block"),
        "next": F.coalesce(
            F.lead(F.struct("valid_from")).over(block_window), "after_block"
        ),
    }
    return (
        versions.join(block_boundaries, block_keys)
        .withColumns(window_cols)
        .selectExpr(
            *PAGE_KEYS,
            "revision",
            "version_no",
            "valid_from",
            "next.valid_from AS valid_to",
            "next IS NULL AS is_current",
            "previous IS NOT NULL AND NOT array_contains(parents, previous) AS missed_before",
        )
    )


def unpatrolled_pages(changes: DataFrame) -> DataFrame:
    """Count pages per wiki by their latest revision's patrol status, with the oldest pending arrival time."""
    return (
        _page_revisions(changes, "patrolled", "arrival_ts")
        .groupBy(*PAGE_KEYS, "revision")
        .agg(
            F.expr("bool_or(patrolled) AS patrolled"),
            F.expr("min(arrival_ts) AS since"),
        )
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("max_by(patrolled, revision) AS patrolled"),
            F.expr("max_by(since, revision) AS since"),
        )
        .groupBy("wiki")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("count_if(patrolled) AS reviewed"),
            F.expr("count_if(NOT patrolled) AS waiting"),
            F.expr("min(if(NOT patrolled, since, NULL)) AS waiting_since"),
        )
    )


def link_mentions(changes: DataFrame) -> DataFrame:
    """Count mentions and distinct users for each page linked from edit and page creation summaries."""
    return (
        content_changes(changes)
        .filter("wiki IS NOT NULL AND contains(comment, '[[')")
        .select("wiki", "user", F.explode(link_targets("comment")).alias("target"))
        .groupBy("wiki", "target")
        .agg(F.expr("count(*) AS mentions"), F.expr("count(DISTINCT user) AS users"))
    )


def heavy_hitters(changes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every page with at least `min_share` of all changes, and none below half that, in a single pass.

    Each task builds a fixed-size frequent-items sketch to avoid shuffling page rows. The error for a sketch
    of k items is less than 3.5 / k of the total, which here is under a quarter of `min_share`.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        changes.dropna(subset=PAGE_KEYS)
        .selectExpr(
            "to_json(array(wiki, title)) AS page",
            f"spark_partition_id() % {_SKETCH_GROUPS} AS part",
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(page, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS total"),
        )
        # Group by a constant key, since a global aggregate would try to combine sketches even on empty input.
        .groupBy(F.expr(f"part div {_SKETCH_GROUPS}"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(total) AS total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .filter(f"count >= {0.75 * min_share} * total")
        .withColumn("page", F.from_json("item", "array<string>"))
        .selectExpr("page[0] AS wiki", "page[1] AS title", "count AS changes", "total")
    )


def revision_roots(changes: DataFrame) -> DataFrame:
    """Return each revision's root (its oldest ancestor in an unbroken parent chain) and its depth."""
    revisions = changes.selectExpr(
        "wiki",
        "revision.new AS node",
        "revision.old AS link",
        "xxhash64(title) AS page",
    )
    revisions = revisions.dropna(subset=["wiki", "node"])
    known_revisions = revisions.selectExpr("wiki", "node AS link").distinct()
    parents = skew_join(
        revisions.filter("link < node").drop("page").distinct(),
        known_revisions,
        ["wiki", "link"],
    )
    links = (
        parents.unionByName(revisions.drop("link"), allowMissingColumns=True)
        .groupBy("wiki", "node")
        .agg(F.expr("max(link) AS link"), F.expr("min(page) AS page"))
    )
    roots = resolve_chain_ends(links, ["wiki"], near=["page"])
    return roots.selectExpr(
        "wiki", "node AS revision", "last AS root_revision", "steps AS depth"
    )


def resolve_final_titles(changes: DataFrame) -> DataFrame:
    """Resolve each rename to the page's final title and the number of hops needed to reach it."""
    title_pair = F.struct(
        renamed_from("comment").alias("old"), renamed_to("comment").alias("new")
    )
    renames = materialize(
        changes.filter(
            "type = 'log' AND wiki IS NOT NULL AND id IS NOT NULL AND startswith(comment, 'renamed [[')"
        )
        .select("wiki", F.col("id").alias("node"), title_pair.alias("names"))
        .filter("names.old <> ''")
        .groupBy("wiki", "node")
        .agg(F.min("names").alias("names"))
        .select("wiki", "node", "names.*")
    )
    # Scan in descending id order to link each rename to the next rename away from its new title.
    title_events = renames.selectExpr(
        "wiki",
        "node",
        "~node AS age",
        "stack(2, new, false, NULL, old, true, node) AS (title, departs, departure)",
    )
    links = with_running_aggregates(
        title_events,
        PAGE_KEYS,
        ["age", "departs"],
        id_block("age"),
        link=(F.min, "departure"),
    )
    chain_ends = resolve_chain_ends(links.filter("NOT departs"), ["wiki"]).join(
        renames, ["wiki", "node"]
    )
    final_titles = renames.selectExpr("wiki", "node AS last", "new AS final_title")
    return skew_join(chain_ends, final_titles, ["wiki", "last"]).selectExpr(
        "wiki",
        "node AS change_id",
        "old AS old_title",
        "final_title",
        "int(steps + 1) AS hops",
    )
