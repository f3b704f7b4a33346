"""Plans for archiving the log and maintaining the archive and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.functions.times import timestamp_literal
from changetide.maintenance.archive import backfill, compact, replay
from changetide.maintenance.history import merge_history
from changetide.maintenance.warehouse import Warehouse
from changetide.models.holdout import last_day_start
from changetide.monitoring.log import offset_ranges_by_status
from changetide.plans.shared_sql import parsed_log_ctes
from changetide.schemas import CHANGE_EVENT, leaf_types
from changetide.sinks.streams import AVAILABLE_NOW, await_queries
from changetide.sinks.tables import read_back
from changetide.sources.tables import read_table, stream_table
from changetide.streaming.consumers import archive, archive_curated, curated_changes
from changetide.workspace import new_folder_path


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every raw log record to a new archive exactly once, and read the archive back."""
    output_dir = new_folder_path(spark, "raw_archive")
    log_stream = stream_table(spark, data_dir, "change_log")
    await_queries(
        archive(
            log_stream,
            f"{output_dir}/archive",
            f"{output_dir}/checkpoint",
            trigger=AVAILABLE_NOW,
        )
    )
    return read_back(log_stream, f"{output_dir}/archive")


RAW_ARCHIVE_SQL = "SELECT * FROM change_log"


def curated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back flattened, typed changes by date, keeping the valid fields of invalid payloads."""
    output_dir = new_folder_path(spark, "curated_archive")
    log_stream = stream_table(spark, data_dir, "change_log")
    await_queries(
        archive_curated(
            log_stream,
            f"{output_dir}/changes",
            f"{output_dir}/checkpoint",
            AVAILABLE_NOW,
        )
    )
    return curated_changes(spark, f"{output_dir}/changes")


CURATED_ARCHIVE_SQL = f"""
WITH {parsed_log_ctes()}
SELECT topic, "partition", "offset", arrival_ts, (arrival_ts AT TIME ZONE 'UTC')::DATE AS arrival_date,
       {", ".join("changes." + path.replace(".", "_") for path in leaf_types(CHANGE_EVENT))}
FROM changes WHERE value IS NOT NULL"""


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive from the retained log, keeping one record per topic, partition and offset."""
    archive_df = read_table(spark, data_dir, "log_archive")
    log_df = read_table(spark, data_dir, "change_log")
    return backfill(archive_df, log_df, new_folder_path(spark, "archive_backfill"))


ARCHIVE_BACKFILL_SQL = """
SELECT DISTINCT *, 'archive' AS source FROM log_archive
UNION ALL
SELECT *, 'log' FROM change_log ANTI JOIN log_archive USING (topic, "partition", "offset")"""


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges that are archived, duplicated, still recoverable or lost."""
    return offset_ranges_by_status(
        read_table(spark, data_dir, "log_archive"),
        read_table(spark, data_dir, "change_log"),
    )


ARCHIVE_RECONCILIATION_SQL = """
WITH known AS (
        SELECT topic, "partition", "offset", sum(copies) AS copies
        FROM (SELECT *, 1 AS copies FROM log_archive UNION ALL SELECT *, 0 FROM change_log) GROUP BY ALL),
    spans AS (
        SELECT topic, "partition", unnest(generate_series(min("offset"), max("offset"))) AS "offset"
        FROM known GROUP BY topic, "partition"),
    statuses AS (
        SELECT *, CASE WHEN copies = 0 THEN 'pending' WHEN copies = 1 THEN 'archived'
                       WHEN copies > 1 THEN 'repeated' ELSE 'lost' END AS status
        FROM spans LEFT JOIN known USING (topic, "partition", "offset"))
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, status, count(*) AS offsets
FROM (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition", status ORDER BY "offset") AS run
      FROM statuses)
GROUP BY topic, "partition", status, run"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the archive by date and hour, and return hourly statistics."""
    return compact(
        read_table(spark, data_dir, "log_archive"),
        new_folder_path(spark, "archive_compaction"),
    )


# Omits `files`, which depends on the cluster size.
ARCHIVE_COMPACTION_SQL = """
SELECT utc::DATE AS arrival_date, hour(utc)::INTEGER AS arrival_hour, count(*) AS records,
       sum(copies - 1)::BIGINT AS copies_removed, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, "timestamp" AT TIME ZONE 'UTC' AS utc, count(*) AS copies FROM log_archive GROUP BY ALL)
GROUP BY ALL"""


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes from the log into the history, deduplicating by event ID."""
    output_dir = new_folder_path(spark, "history_merge")
    history = read_table(spark, data_dir, "change_history")
    log_df = read_table(spark, data_dir, "change_log")
    merged_df = merge_history(
        history, log_df, f"{output_dir}/history", f"{output_dir}/without_event_id"
    )
    return merged_df.select("event_id", "source", "arrival_ts", "wiki", "title", "type")


HISTORY_MERGE_SQL = f"""
WITH {parsed_log_ctes()}
SELECT * FROM (SELECT meta.id AS event_id, 'history' AS source, arrival_ts, wiki, title, type FROM change_history
               UNION ALL
               SELECT meta_id, 'log', arrival_ts, wiki, title, type FROM changes)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY source, arrival_ts, wiki NULLS LAST, title NULLS LAST, type NULLS LAST) = 1"""


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a new log in its original order, and read that log back."""
    log_df = replay(
        read_table(spark, data_dir, "log_archive"),
        new_folder_path(spark, "archive_replay"),
    )
    return log_df.select(
        "topic", "partition", "offset", "source_offset", "timestamp", "key", "value"
    )


ARCHIVE_REPLAY_SQL = """
SELECT topic, "partition", row_number() OVER (PARTITION BY topic, "partition" ORDER BY source_offset) - 1 AS "offset",
       source_offset, "timestamp", key, value
FROM (SELECT DISTINCT * EXCLUDE ("offset"), "offset" AS source_offset FROM log_archive)"""


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a warehouse, adding the last day incrementally, and join facts to dimensions."""
    history = read_table(spark, data_dir, "change_history")
    sites = read_table(spark, data_dir, "wiki_sites")
    warehouse = Warehouse(spark, new_folder_path(spark, "warehouse"))
    is_before_last_day = history.arrival_ts < timestamp_literal(last_day_start(history))
    warehouse.load(history.filter(is_before_last_day), sites, run=1)
    warehouse.load(history.filter(~is_before_last_day), sites, run=2)
    return warehouse.read()
