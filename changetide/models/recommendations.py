"""Recommend articles to editors using a mixture model of editor-page interactions.

The probability that an editor edits a page is the share of their interactions in its wiki, smoothed
toward the global share, times the page's share of that wiki's interactions. Pages within a wiki rank
the same for every editor, so an editor's exact top N is contained in the top pages of each of their
wikis plus the top pages overall. This avoids scoring every editor against the full catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.analytics.networks import article_edits
from changetide.models.holdout import EvaluationResult, in_last_week
from changetide.operators.joins import skew_join
from changetide.operators.ordered import top_n_per_key, with_row_number
from changetide.schemas import PAGE_KEYS
from changetide.workspace import materialize, materialize_measuring

# Each page is ranked in two scopes (the `shelf` column): within its wiki and globally.
_ALL_PAGES = "all"
_SCOPES_SQL = f"explode(array('{_ALL_PAGES}', concat('wiki ', wiki))) AS shelf"


def recommend_pages(changes: DataFrame, top_n: int = 10) -> EvaluationResult:
    """Recommend `top_n` articles that each editor has not yet edited, training on data before the last week.

    The metrics count the editors who edited a recommended article in the holdout week, for both the
    model and a popularity baseline.
    """
    is_holdout = in_last_week(changes)
    edits = article_edits(changes)
    candidates = materialize(_candidates(edits.filter(~is_holdout), top_n))
    popularity_order = [F.desc("editors"), *PAGE_KEYS]
    recommendations = top_n_per_key(
        candidates, ["user"], [F.desc("chance"), *popularity_order], top_n
    )
    baseline = top_n_per_key(candidates, ["user"], popularity_order, top_n)
    hits = (
        recommendations.withColumn("learned", F.lit(True))
        .union(baseline.withColumn("learned", F.lit(False)))
        .join(
            edits.filter(is_holdout).select("user", *PAGE_KEYS).distinct(),
            ["user", *PAGE_KEYS],
            "left_semi",
        )
        .selectExpr(
            "count(DISTINCT if(learned, user, NULL)) AS hits",
            "count(DISTINCT if(learned, NULL, user)) AS hits_of_popularity",
        )
    )
    return EvaluationResult(
        "page recommendations",
        recommendations.select("user", "rank", *PAGE_KEYS),
        hits.first().asDict(),
    )


def _candidates(edits: DataFrame, top_n: int) -> DataFrame:
    """Generate candidate pages for each editor's `top_n`, excluding pages they have already edited.

    Each candidate has a distinct editor count, `editors`, and an unnormalized probability, `chance`.
    """
    interactions, stats = materialize_measuring(
        edits.select("user", *PAGE_KEYS).distinct(), work="count(*)"
    )
    pages = (
        interactions.groupBy(*PAGE_KEYS)
        .agg(F.expr("count(*) AS editors"))
        .selectExpr("*", "-editors AS rarity", _SCOPES_SQL)
    )
    ranked_pages = with_row_number(pages, ["shelf"], ["rarity", *PAGE_KEYS], "place")
    scope_totals = pages.groupBy("shelf").agg(F.expr("sum(editors) AS work"))
    # Taking the first `own + top_n` ranks leaves enough candidates after already edited pages are excluded.
    candidate_ranks = (
        interactions.selectExpr("user", _SCOPES_SQL)
        .groupBy("user", "shelf")
        .agg(F.expr("count(*) AS own"))
        .withColumn(
            "thousand", F.expr(f"explode(sequence(0L, own + {top_n} - 1, 1000))")
        )
        .withColumn(
            "place",
            F.expr(
                f"explode(sequence(thousand + 1, least(thousand + 1000, own + {top_n})))"
            ),
        )
    )
    return (
        skew_join(
            candidate_ranks,
            skew_join(ranked_pages, scope_totals, ["shelf"]),
            ["shelf", "place"],
        )
        .groupBy("user", *PAGE_KEYS)
        .agg(
            F.expr(
                f"max(if(shelf = '{_ALL_PAGES}', 0, editors / work * own)) AS from_own_wikis"
            ),
            F.expr("max(editors) AS editors"),
        )
        .select(
            "user",
            *PAGE_KEYS,
            "editors",
            F.expr(f"from_own_wikis + editors / {stats['work']} AS chance"),
        )
        .join(interactions, ["user", *PAGE_KEYS], "left_anti")
    )
