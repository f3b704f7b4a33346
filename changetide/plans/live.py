"""Live views of wiki activity. Each plan processes a full table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.plans.shared_sql import (
    floor_timestamp,
    parsed_log_ctes,
    explode_windows,
)
from changetide.sources.tables import read_table, stream_table
from changetide.streaming.entities import NewPageFollowups, PageState
from changetide.streaming.spikes import RateSpikes
from changetide.streaming.users import EditBurstAlerts, EditorSessions, UserPeakRates
from changetide.streaming.windows import DistinctEditors, SiteBotShare, TrendingPages
from changetide.workspace import new_folder_path


def page_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each page's latest revision from the history, then upsert changes from the log."""
    view = PageState(
        spark,
        new_folder_path(spark, "page_state"),
        read_table(spark, data_dir, "change_history"),
    )
    return view.catch_up(stream_table(spark, data_dir, "change_log"))


PAGE_STATE_UPSERT_SQL = f"""
WITH {parsed_log_ctes()}
SELECT * FROM (SELECT wiki, title, h.revision.new AS revision, h.length.new AS length, "user" FROM change_history AS h
               UNION ALL
               SELECT wiki, title, revision_new, length_new, "user" FROM changes)
WHERE wiki IS NOT NULL AND title IS NOT NULL AND revision IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY wiki, title
                           ORDER BY revision DESC, length DESC NULLS LAST, "user" DESC NULLS LAST) = 1"""


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages with the most human edits in each sliding window."""
    view = TrendingPages(spark, new_folder_path(spark, "trending_pages"))
    return view.catch_up(stream_table(spark, data_dir, "change_log"))


TRENDING_PAGES_SQL = f"""
WITH {parsed_log_ctes()}
SELECT window_start, window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, wiki, title))::INTEGER AS rank,
       wiki, title, count(*) AS edits
FROM {explode_windows("changes", "arrival_ts")}
WHERE NOT bot AND type IN ('edit', 'new') AND wiki IS NOT NULL AND title IS NOT NULL
GROUP BY window_start, window_end, wiki, title QUALIFY rank <= 10"""


def new_page_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count other users' edits in the hour after each page creation, to find unreviewed pages."""
    view = NewPageFollowups(spark, new_folder_path(spark, "new_page_followups"))
    return view.catch_up(stream_table(spark, data_dir, "change_log"))


NEW_PAGE_FOLLOWUPS_SQL = f"""
WITH {parsed_log_ctes()},
    complete AS (
        SELECT * FROM changes
        WHERE wiki IS NOT NULL AND title IS NOT NULL AND "user" IS NOT NULL AND revision_new IS NOT NULL)
SELECT c.topic, c.partition, c.offset, c.wiki, c.title, c.user AS creator, c.arrival_ts AS created_at,
       count(DISTINCT e.revision_new) AS followups, min(e.arrival_ts) AS first_followup_at
FROM complete AS c LEFT JOIN complete AS e
  ON e.type = 'edit' AND e.wiki = c.wiki AND e.title = c.title AND e.user <> c.user
 AND e.arrival_ts BETWEEN c.arrival_ts AND c.arrival_ts + INTERVAL 3600 SECONDS
WHERE c.type = 'new' GROUP BY ALL"""


def site_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of bot changes per site family in each sliding window."""
    view = SiteBotShare(
        spark,
        new_folder_path(spark, "site_bot_share"),
        read_table(spark, data_dir, "wiki_sites"),
    )
    return view.catch_up(stream_table(spark, data_dir, "change_log"))


SITE_BOT_SHARE_SQL = f"""
WITH {parsed_log_ctes()}
SELECT window_start, window_end, coalesce(family, 'unknown') AS family, count(*) AS changes,
       count(*) FILTER (bot) AS bot_changes, count(*) FILTER (bot) / count(*) AS bot_share
FROM {explode_windows("changes", "arrival_ts")} LEFT JOIN wiki_sites USING (wiki) WHERE bot IS NOT NULL GROUP BY 1, 2, 3"""


def rolling_distinct_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct human editors in each sliding window."""
    view = DistinctEditors(spark, new_folder_path(spark, "rolling_distinct_editors"))
    return view.catch_up(stream_table(spark, data_dir, "change_log"))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a wiki's change rate spikes relative to the preceding 30 minutes."""
    view = RateSpikes(spark, new_folder_path(spark, "rate_spikes"))
    return view.catch_up(stream_table(spark, data_dir, "change_log"))


RATE_SPIKES_SQL = f"""
WITH {parsed_log_ctes()},
    minutes AS (
        SELECT wiki, {floor_timestamp("arrival_ts", 60)} AS minute_start, count(*) AS changes
        FROM changes WHERE wiki IS NOT NULL GROUP BY ALL)
SELECT *, coalesce(sum(changes) OVER (PARTITION BY wiki ORDER BY epoch(minute_start)
                                      RANGE BETWEEN 1800 PRECEDING AND 60 PRECEDING), 0)::BIGINT AS previous
FROM minutes
QUALIFY changes >= 5 AND changes * 30 > previous * 4
    AND minute_start >= (SELECT min(arrival_ts) FROM texts) + INTERVAL 30 MINUTES"""


def edit_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on non-bot accounts that reach ten edits in a minute, with a five-minute cooldown per account."""
    view = EditBurstAlerts(spark, new_folder_path(spark, "edit_burst_alerts"))
    return view.catch_up(stream_table(spark, data_dir, "change_log"))


EDIT_BURST_ALERTS_SQL = f"""
WITH RECURSIVE {parsed_log_ctes()},
    bursts AS (
        SELECT DISTINCT "user", arrival_ts AS alert_at,
               count(*) OVER (PARTITION BY "user" ORDER BY epoch_us(arrival_ts) RANGE 59999999 PRECEDING) AS edits
        FROM changes WHERE NOT bot AND type = 'edit' AND "user" IS NOT NULL QUALIFY edits >= 10),
    alerts AS (
        SELECT "user", min(alert_at) AS alert_at FROM bursts GROUP BY "user"
        UNION ALL
        SELECT b.user, min(b.alert_at) FROM alerts AS a JOIN bursts AS b
          ON a.user = b.user AND b.alert_at >= a.alert_at + INTERVAL 300 SECONDS
        GROUP BY b.user)
SELECT * FROM alerts JOIN bursts USING ("user", alert_at)"""


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's changes, splitting on inactivity gaps longer than 30 minutes."""
    view = EditorSessions(spark, new_folder_path(spark, "editor_sessions"))
    return view.catch_up(stream_table(spark, data_dir, "change_history"))


EDITOR_SESSIONS_SQL = """
WITH pauses AS (
        SELECT "user", arrival_ts, type,
               epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (PARTITION BY "user" ORDER BY arrival_ts) AS pause
        FROM change_history WHERE "user" IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY "user" ORDER BY arrival_ts) AS session
        FROM pauses)
SELECT "user", min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts, count(*) AS changes,
       count(*) FILTER (type = 'edit') AS edits
FROM numbered GROUP BY "user", session"""


def user_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's busiest five-minute window, for checking against rate limits."""
    view = UserPeakRates(spark, new_folder_path(spark, "user_peak_rates"))
    return view.catch_up(stream_table(spark, data_dir, "change_history"))


USER_PEAK_RATES_SQL = f"""
SELECT "user", window_start, window_end, count(*) AS peak,
       (sum(count(*)) OVER (PARTITION BY "user") // 30)::BIGINT AS changes
FROM {explode_windows("change_history", "arrival_ts")} WHERE "user" IS NOT NULL
GROUP BY "user", window_start, window_end
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY count(*) DESC, window_start) = 1"""
