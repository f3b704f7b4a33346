"""Activity reports on wikis and their editors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics import activity, editors, networks
from changetide.plans.shared_sql import parsed_log_ctes
from changetide.sinks.tables import replace_partitions, write_table
from changetide.sources.tables import read_table
from changetide.workspace import new_folder_path


def daily_wiki_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changes, editors, bot activity and bytes per wiki and day, and write them partitioned by day."""
    daily_df = activity.daily_activity(read_table(spark, data_dir, "change_history"))
    return replace_partitions(
        daily_df, new_folder_path(spark, "daily_wiki_activity"), ["day"]
    )


DAILY_WIKI_ACTIVITY_SQL = """
SELECT (arrival_ts AT TIME ZONE 'UTC')::DATE AS day, wiki, count(*) AS changes,
       count(*) FILTER (type = 'edit') AS edits, count(*) FILTER (type = 'new') AS new_pages,
       count(*) FILTER (bot) AS bot_changes, count(*) FILTER (minor) AS minor_changes,
       count(DISTINCT "user") FILTER (NOT bot) AS editors,
       coalesce(sum(growth) FILTER (growth > 0), 0)::BIGINT AS bytes_added,
       coalesce(sum(-growth) FILTER (growth < 0), 0)::BIGINT AS bytes_removed
FROM (SELECT *, length.new - coalesce(length.old, 0) AS growth FROM change_history)
WHERE wiki IS NOT NULL GROUP BY ALL"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and distinct users by site family, language and wiki, with subtotals."""
    history = read_table(spark, data_dir, "change_history")
    sites = read_table(spark, data_dir, "wiki_sites")
    return activity.site_rollup(history, sites)


ACTIVITY_ROLLUP_SQL = """
SELECT CASE grouping(family, lang, wiki) WHEN 0 THEN 'wiki' WHEN 1 THEN 'lang' WHEN 3 THEN 'family'
            ELSE 'all' END AS level,
       family, lang, wiki, count(*) AS changes, count(*) FILTER (bot) AS bot_changes, count(DISTINCT "user") AS users
FROM (SELECT coalesce(family, 'unknown') AS family, coalesce(lang, 'unknown') AS lang, wiki, bot, "user"
      FROM change_history LEFT JOIN wiki_sites USING (wiki) WHERE wiki IS NOT NULL)
GROUP BY ROLLUP (family, lang, wiki) HAVING count(*) > 0"""


def weekly_active_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active editors per wiki from stored daily sketches."""
    sketches = activity.daily_editor_sketches(
        read_table(spark, data_dir, "change_history")
    )
    return activity.active_editors(
        write_table(sketches, new_folder_path(spark, "editor_sketches"))
    )


def log_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count administrative actions by type, using raw archive fields that are not in the schema."""
    return activity.count_log_actions(read_table(spark, data_dir, "log_archive"))


LOG_ACTION_COUNTS_SQL = f"""
WITH {parsed_log_ctes("(SELECT DISTINCT * FROM log_archive)")}
SELECT doc ->> 'log_type' AS log_type, doc ->> 'log_action' AS log_action, count(*) AS actions,
       count(DISTINCT "user") AS users, count(*) FILTER (len(json_keys(doc, 'log_params')) > 0) AS with_params
FROM changes WHERE type = 'log' AND log_type IS NOT NULL AND log_action IS NOT NULL GROUP BY ALL"""


def top_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active human editors of each wiki."""
    return editors.most_active(read_table(spark, data_dir, "change_history"))


_PAGE_EDITS = """page_edits AS (
    SELECT * FROM change_history
    WHERE NOT bot AND type IN ('edit', 'new') AND "user" IS NOT NULL AND wiki IS NOT NULL AND title IS NOT NULL)"""

TOP_EDITORS_SQL = f"""
WITH {_PAGE_EDITS}
SELECT wiki, (row_number() OVER (PARTITION BY wiki ORDER BY edits DESC, "user"))::INTEGER AS rank, "user", edits,
       pages, edits / sum(edits) OVER (PARTITION BY wiki) AS share
FROM (SELECT wiki, "user", count(DISTINCT revision.new) AS edits, count(DISTINCT title) AS pages
      FROM page_edits WHERE revision.new IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10"""


def user_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and maximum interval between each account's changes."""
    return editors.change_interval_stats(read_table(spark, data_dir, "change_history"))


USER_CADENCE_SQL = """
SELECT "user", count(*) AS gaps, median(gap) AS median_gap, max(gap) AS longest_gap
FROM (SELECT "user", (moment - lag(moment) OVER (PARTITION BY "user" ORDER BY moment)) / 1e6 AS gap
      FROM (SELECT DISTINCT "user", epoch_us(arrival_ts) AS moment FROM change_history WHERE "user" IS NOT NULL))
WHERE gap IS NOT NULL GROUP BY ALL"""


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for daily cohorts of newly seen editors."""
    return editors.cohort_retention(read_table(spark, data_dir, "change_history"))


EDITOR_RETENTION_SQL = """
WITH days AS (
        SELECT DISTINCT "user", (arrival_ts AT TIME ZONE 'UTC')::DATE AS day
        FROM change_history WHERE NOT bot AND "user" IS NOT NULL),
    cohorts AS (
        SELECT "user", min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
        FROM days GROUP BY "user")
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_since, count(*) AS active, cohort_size,
       count(*) / cohort_size AS retention
FROM days JOIN cohorts USING ("user") GROUP BY cohort_day, days_since, cohort_size"""


def wiki_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the editors shared by each pair of wikis."""
    return editors.editor_overlap(read_table(spark, data_dir, "change_history"))


WIKI_EDITOR_OVERLAP_SQL = """
WITH editors AS (
    SELECT wiki, "user", count(*) OVER (PARTITION BY wiki) AS size
    FROM change_history WHERE NOT bot AND "user" IS NOT NULL AND wiki IS NOT NULL GROUP BY wiki, "user")
SELECT a.wiki AS wiki_a, b.wiki AS wiki_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM editors AS a JOIN editors AS b ON a.user = b.user AND a.wiki < b.wiki GROUP BY a.wiki, b.wiki, a.size, b.size"""


def similar_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that edit nearly the same pages and may belong to the same person."""
    return networks.find_similar_accounts(read_table(spark, data_dir, "change_history"))


SIMILAR_EDITORS_SQL = f"""
WITH {_PAGE_EDITS},
    edited AS (
        SELECT "user", wiki, title, count(*) OVER (PARTITION BY "user") AS size
        FROM page_edits GROUP BY "user", wiki, title QUALIFY size >= 5)
SELECT a.user AS user_a, b.user AS user_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM edited AS a JOIN edited AS b USING (wiki, title) WHERE a.user < b.user
GROUP BY a.user, b.user, a.size, b.size HAVING jaccard >= 0.5"""


def coediting_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of editors linked by the articles they edited."""
    return networks.coediting_groups(read_table(spark, data_dir, "change_history"))


def editor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score editors with PageRank, based on how much others build on their revisions."""
    return networks.editor_pagerank(read_table(spark, data_dir, "change_history"))
