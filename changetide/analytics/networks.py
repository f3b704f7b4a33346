"""Editor network analysis based on shared pages and revision lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.operators.changes import content_changes, human_changes
from changetide.operators.graphs import connected_components
from changetide.operators.joins import skew_join
from changetide.operators.pagerank import page_rank
from changetide.operators.similarity import similar_sets
from changetide.schemas import PAGE_KEYS
from changetide.workspace import materialize

ARTICLE_NAMESPACE = 0


def page_edits(changes: DataFrame) -> DataFrame:
    """Return human edits and page creations with non-null user and page keys."""
    return content_changes(human_changes(changes)).dropna(subset=["user", *PAGE_KEYS])


def article_edits(changes: DataFrame) -> DataFrame:
    """Return `page_edits` filtered to the article namespace."""
    return page_edits(changes).filter(F.col("namespace") == ARTICLE_NAMESPACE)


def find_similar_accounts(
    changes: DataFrame, threshold: float = 0.5, min_pages: int = 5
) -> DataFrame:
    """Find account pairs whose sets of edited pages have a Jaccard index of at least `threshold`."""
    user_pages = (
        page_edits(changes)
        .selectExpr("user AS owner", "to_json(array(wiki, title)) AS item")
        .distinct()
    )
    return similar_sets(user_pages, threshold, min_pages).toDF(
        "user_a", "user_b", "shared", "jaccard"
    )


def coediting_groups(changes: DataFrame) -> DataFrame:
    """Assign each editor to a connected component of the co-editing graph, labelled by its minimum username.

    Each article's editors are linked to one hub editor, which gives the same components as linking all pairs.
    """
    editors = article_edits(changes).select("user", *PAGE_KEYS).distinct()
    hubs = editors.groupBy(*PAGE_KEYS).agg(F.expr("min(user) AS target"))
    roots = connected_components(
        skew_join(editors, hubs, PAGE_KEYS)
        .selectExpr("user AS source", "target")
        .distinct()
    )
    components = roots.groupBy("root").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS members")
    )
    return skew_join(roots, components, ["root"]).selectExpr(
        "node AS user", "component", "members"
    )


def editor_pagerank(changes: DataFrame) -> DataFrame:
    """Compute each human editor's PageRank and in-degree (`followers`).

    Edges run from the author of a revision to the author of its parent revision.
    """
    revisions = human_changes(changes).selectExpr(
        "wiki", "user", "revision.new AS revision", "revision.old AS parent"
    )
    revisions = revisions.dropna(subset=["wiki", "user", "revision"])
    authors = revisions.selectExpr(
        "wiki", "revision AS parent", "user AS target"
    ).distinct()
    revisers = revisions.selectExpr("wiki", "parent", "user AS source").distinct()
    editor_pairs = skew_join(revisers, authors, ["wiki", "parent"]).filter(
        "source <> target"
    )
    edges = materialize(editor_pairs.select("source", "target").distinct())
    editors = (
        revisions.selectExpr("user AS node", "0 AS followers")
        .union(edges.selectExpr("target", "1"))
        .groupBy("node")
        .agg(F.expr("sum(followers) AS followers"))
    )
    return page_rank(editors, edges).selectExpr("node AS user", "score", "followers")
