"""Editor analytics: rankings, inter-arrival times, cohort retention and cross-wiki overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetide.functions.times import HOUR, MICROS_PER_SECOND, bucket_number, utc_date
from changetide.operators.changes import content_changes, human_changes
from changetide.operators.joins import skew_join
from changetide.operators.ordered import (
    top_n_per_key,
    with_neighbours,
    with_running_aggregates,
)
from changetide.workspace import materialize


def most_active(changes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each wiki's `top_n` human editors by distinct revisions, with their share of its human edits."""
    edits = content_changes(human_changes(changes)).selectExpr(
        "wiki", "user", "title", "revision.new AS revision"
    )
    distinct_values = (
        edits.dropna()
        .selectExpr(
            "wiki", "user", "stack(2, revision, NULL, NULL, title) AS (revision, title)"
        )
        .distinct()
    )
    user_counts = distinct_values.groupBy("wiki", "user").agg(
        F.expr("count(revision) AS edits"), F.expr("count(title) AS pages")
    )
    wiki_totals = distinct_values.groupBy("wiki").agg(
        F.expr("count(revision) AS all_edits")
    )
    return (
        top_n_per_key(user_counts, ["wiki"], [F.desc("edits"), "user"], top_n)
        .join(wiki_totals, "wiki")
        .selectExpr(
            "wiki", "rank", "user", "edits", "pages", "edits / all_edits AS share"
        )
    )


def change_interval_stats(changes: DataFrame) -> DataFrame:
    """Return the count, exact median and maximum of the gaps, in seconds, between each account's changes.

    The median comes from a cumulative histogram of gap lengths. The running sum uses logarithmic buckets
    to distribute high-volume accounts across tasks.
    """
    arrivals = (
        changes.filter("user IS NOT NULL").select("user", "arrival_ts").distinct()
    )
    histogram = materialize(
        with_neighbours(
            arrivals, ["user"], ["arrival_ts"], bucket_number("arrival_ts", HOUR)
        )
        .filter("previous IS NOT NULL")
        .groupBy(
            "user",
            F.expr("unix_micros(arrival_ts) - unix_micros(previous.arrival_ts) AS gap"),
        )
        .count()
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        ["user"],
        ["gap"],
        F.expr("floor(16 * log2(gap))"),
        so_far=(F.sum, "count"),
    )
    lower_median_sql, upper_median_sql = (
        f"min(if(2 * so_far {op} gaps, gap, NULL))" for op in (">=", ">")
    )
    return (
        skew_join(
            cumulative_counts,
            histogram.groupBy("user").agg(F.expr("sum(count) AS gaps")),
            ["user"],
        )
        .groupBy("user", "gaps")
        .agg(
            F.expr(
                f"({lower_median_sql} + {upper_median_sql}) / {2 * MICROS_PER_SECOND} AS median_gap"
            ),
            F.expr(f"max(gap) / {MICROS_PER_SECOND} AS longest_gap"),
        )
    )


def cohort_retention(changes: DataFrame) -> DataFrame:
    """Compute daily retention of human editors, grouped into cohorts by first active day.

    Both windows hold at most one row per day in each partition, regardless of change volume.
    """
    editors = human_changes(changes).filter("user IS NOT NULL")
    return (
        editors.select("user", utc_date("arrival_ts").alias("day"))
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user")))
        .groupBy("cohort_day", F.expr("datediff(day, cohort_day) AS days_since"))
        .agg(F.expr("count(*) AS active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.expr("active / cohort_size"))
    )


def editor_overlap(changes: DataFrame) -> DataFrame:
    """Return the number of shared human editors and the Jaccard index for each overlapping pair of wikis.

    To avoid a self-join on users, editors are counted per distinct set of wikis. Set size is bounded
    by the number of wikis, and each set contributes its count to every wiki pair it contains.
    """
    wiki_sets = (
        human_changes(changes)
        .dropna(subset=["wiki", "user"])
        .groupBy("user")
        .agg(F.expr("sort_array(collect_set(wiki)) AS wikis"))
        .groupBy("wikis")
        .count()
        .selectExpr("*", "posexplode_outer(wikis) AS (at, wiki_a)")
    )
    editor_counts = wiki_sets.groupBy("wiki_a").agg(F.sum("count"))
    return (
        wiki_sets.selectExpr(
            "wiki_a", "explode(slice(wikis, at + 2, size(wikis))) AS wiki_b", "count"
        )
        .groupBy("wiki_a", "wiki_b")
        .agg(F.expr("sum(count) AS shared"))
        .join(editor_counts.toDF("wiki_a", "size_a"), "wiki_a")
        .join(editor_counts.toDF("wiki_b", "size_b"), "wiki_b")
        .selectExpr(
            "wiki_a",
            "wiki_b",
            "shared",
            "shared / (size_a + size_b - shared) AS jaccard",
        )
    )
