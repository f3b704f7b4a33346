"""Plans for consuming, republishing and monitoring the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.monitoring.log import (
    lag_by_consumer,
    count_late_records,
    throughput_by_minute,
)
from changetide.operators.messages import decode
from changetide.operators.positions import positions_of
from changetide.plans.shared_sql import (
    decode_utf8,
    floor_timestamp,
    parsed_log_ctes,
    committed_offsets,
)
from changetide.schemas import POSITION_KEYS
from changetide.sinks.streams import AVAILABLE_NOW, await_queries, write_archive
from changetide.sinks.tables import read_back
from changetide.sources.log import start_at
from changetide.sources.tables import read_table, stream_table
from changetide.streaming.consumers import republish_human_changes
from changetide.streaming.entities import DeduplicatedFeed
from changetide.workspace import new_folder_path


def log_tail_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log from the 'counts' consumer's committed offsets, decoding keys and values as strings."""
    output_dir = new_folder_path(spark, "log_tail_scan")
    start_offsets = positions_of(read_table(spark, data_dir, "log_positions"), "counts")
    decoded_df = decode(
        start_at(
            stream_table(spark, data_dir, "change_log"), start_offsets, output_dir
        ),
        keep=POSITION_KEYS,
    )
    await_queries(
        write_archive(
            decoded_df,
            f"{output_dir}/records",
            f"{output_dir}/checkpoint",
            trigger=AVAILABLE_NOW,
        )
    )
    return read_back(decoded_df, f"{output_dir}/records")


LOG_TAIL_SCAN_SQL = f"""
SELECT topic, "partition", "offset", {decode_utf8("log.key")} AS key, {decode_utf8("log.value")} AS value
FROM change_log AS log LEFT JOIN {committed_offsets("counts")} USING (topic, "partition")
WHERE coalesce("offset" >= next_offset, true)"""


def human_changes_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the non-bot changes to a second log, and read that log back."""
    output_dir = new_folder_path(spark, "human_changes_topic")
    log_stream = stream_table(spark, data_dir, "change_log")
    await_queries(
        republish_human_changes(
            log_stream, f"{output_dir}/log", f"{output_dir}/checkpoint", AVAILABLE_NOW
        )
    )
    return read_back(log_stream, f"{output_dir}/log").select("key", "value", "topic")


HUMAN_CHANGES_TOPIC_SQL = f"""
WITH {parsed_log_ctes()}
SELECT NULL::BLOB AS key, value, 'human_changes' AS topic FROM counted"""


def deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log by event ID, keeping the first delivery of each event."""
    feed = DeduplicatedFeed(spark, new_folder_path(spark, "deduplicated_feed"))
    return feed.catch_up(stream_table(spark, data_dir, "change_log"))


DEDUPLICATED_FEED_SQL = f"""
WITH {parsed_log_ctes()}
SELECT meta_id AS event_id, topic, "partition", "offset", arrival_ts, wiki, type FROM changes
WHERE meta_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meta_id ORDER BY arrival_ts, topic, "partition", "offset") = 1"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag per partition and the number of records that expired unread."""
    return lag_by_consumer(
        read_table(spark, data_dir, "log_positions"),
        read_table(spark, data_dir, "change_log"),
    )


CONSUMER_LAG_SQL = """
WITH positions AS (
    SELECT * FROM log_positions
    QUALIFY row_number() OVER (PARTITION BY consumer, topic, "partition" ORDER BY saved_at DESC, next_offset DESC) = 1)
SELECT consumer, topic, "partition", next_offset,
       count(*) FILTER (coalesce("offset" >= next_offset, true)) AS unread,
       min("timestamp") FILTER (coalesce("offset" >= next_offset, true)) AS oldest_unread,
       greatest(min("offset") - next_offset, 0) AS expired
FROM (SELECT DISTINCT consumer FROM log_positions) CROSS JOIN change_log
LEFT JOIN positions USING (consumer, topic, "partition")
GROUP BY consumer, topic, "partition", next_offset"""


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, bytes, skew and out-of-order arrivals per partition and minute."""
    return throughput_by_minute(read_table(spark, data_dir, "change_log"))


PARTITION_THROUGHPUT_SQL = f"""
SELECT topic, "partition", minute_start, count(*) AS records, sum(bytes)::BIGINT AS value_bytes,
       max(bytes) AS largest_bytes, count(*) / sum(count(*)) OVER (PARTITION BY topic, minute_start) AS share,
       count(*) FILTER ("timestamp" < latest) AS out_of_order
FROM (SELECT *, {floor_timestamp('"timestamp"', 60)} AS minute_start, coalesce(octet_length(value), 0) AS bytes,
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS latest
      FROM change_log)
GROUP BY topic, "partition", minute_start"""


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late records at several delay thresholds, to help choose a watermark."""
    return count_late_records(read_table(spark, data_dir, "change_log"))


ARRIVAL_DISORDER_SQL = """
SELECT topic, delay_seconds, count(*) FILTER ("timestamp" < latest - to_seconds(delay_seconds)) AS behind,
       behind / count(*) AS share
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS latest FROM change_log),
     unnest([0, 10, 60, 300, 900, 1800, 3600]) AS delays(delay_seconds)
GROUP BY topic, delay_seconds"""
