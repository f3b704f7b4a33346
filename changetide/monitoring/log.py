"""Metrics for log partitions, consumer lag and archive coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetide.functions.times import MICROS_PER_SECOND, MINUTE, floor_time
from changetide.operators.ordered import (
    offset_block,
    with_neighbours,
    with_running_aggregates,
)
from changetide.operators.positions import latest_positions
from changetide.schemas import POSITION_KEYS

_PARTITION_KEYS = ["topic", "partition"]


def lag_by_consumer(saved_positions: DataFrame, log: DataFrame) -> DataFrame:
    """Report the unread count, oldest unread timestamp and offsets that expired unread per consumer and partition.

    The log is pre-aggregated into offset blocks, and individual records are joined only for the block that
    contains a consumer's position. This avoids processing the whole log once per consumer.
    """
    records = log.select(
        *POSITION_KEYS, "timestamp", offset_block("offset").alias("block")
    )
    block_stats = records.groupBy(*_PARTITION_KEYS, "block").agg(
        F.expr("count(*) AS records"),
        F.expr("min(timestamp) AS oldest"),
        F.expr("min(offset) AS lowest"),
    )
    positions = latest_positions(saved_positions).withColumn(
        "block", offset_block("next_offset")
    )
    consumer_keys = ["consumer", *_PARTITION_KEYS]
    current_block_lag = (
        records.join(positions, [*_PARTITION_KEYS, "block"])
        .filter("offset >= next_offset")
        .groupBy(*consumer_keys)
        .agg(
            F.expr("count(*) AS records_left"), F.expr("min(timestamp) AS oldest_left")
        )
    )
    # In descending block order, a position sorts just before its own block, so its frame covers only later blocks.
    later_blocks_window = Window.partitionBy(*_PARTITION_KEYS).orderBy(
        F.desc("block"), F.col("consumer").isNull()
    )
    later_blocks_lag = (
        block_stats.unionByName(positions, allowMissingColumns=True)
        .withColumns(
            {
                "records_later": F.sum("records").over(later_blocks_window),
                "oldest_later": F.min("oldest").over(later_blocks_window),
            }
        )
        .filter("consumer IS NOT NULL")
        .select(*consumer_keys, "next_offset", "records_later", "oldest_later")
    )
    return (
        block_stats.groupBy(*_PARTITION_KEYS)
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("min(oldest) AS oldest"),
            F.expr("min(lowest) AS lowest"),
        )
        .withColumn(
            "consumers", saved_positions.agg(F.collect_set("consumer")).scalar()
        )
        .withColumn("consumer", F.explode("consumers"))
        .join(later_blocks_lag, consumer_keys, "left")
        .join(current_block_lag, consumer_keys, "left")
        .selectExpr(
            *consumer_keys,
            "next_offset",
            "nvl2(next_offset, zeroifnull(records_left) + zeroifnull(records_later), records) AS unread",
            "nvl2(next_offset, least(oldest_left, oldest_later), oldest) AS oldest_unread",
            "greatest(lowest - next_offset, 0) AS expired",
        )
    )


def _with_latest_arrival(log: DataFrame) -> DataFrame:
    """Return each record's position and timestamp, plus `latest`, its partition's running max timestamp by offset."""
    arrivals = log.select(*POSITION_KEYS, "timestamp")
    return with_running_aggregates(
        arrivals,
        _PARTITION_KEYS,
        ["offset"],
        offset_block("offset"),
        latest=(F.max, "timestamp"),
    )


def throughput_by_minute(log: DataFrame) -> DataFrame:
    """Report record count, bytes, share of the topic and out-of-order records per partition and minute."""
    out_of_order = _with_latest_arrival(log).filter("timestamp < latest")
    metrics = log.selectExpr(
        *_PARTITION_KEYS,
        "timestamp",
        "1 AS records",
        "bigint(coalesce(octet_length(value), 0)) AS bytes",
        "0 AS late",
    ).union(out_of_order.selectExpr(*_PARTITION_KEYS, "timestamp", "0", "0L", "1"))
    topic_minute_window = Window.partitionBy("topic", "minute_start")
    return (
        metrics.groupBy(
            *_PARTITION_KEYS, floor_time("timestamp", MINUTE).alias("minute_start")
        )
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(bytes) AS value_bytes"),
            F.expr("max(bytes) AS largest_bytes"),
            F.expr("sum(late) AS out_of_order"),
        )
        .withColumn(
            "share", F.col("records") / F.sum("records").over(topic_minute_window)
        )
        .select(
            *_PARTITION_KEYS,
            "minute_start",
            "records",
            "value_bytes",
            "largest_bytes",
            "share",
            "out_of_order",
        )
    )


def count_late_records(
    log: DataFrame, delays: Sequence[int] = (0, 10, 60, 300, 900, 1800, 3600)
) -> DataFrame:
    """Per topic and delay in seconds, count records that lag a lower offset in their partition by more than the delay.

    A watermark with that delay could drop these records as late, so this helps to choose a watermark delay.
    """
    late_counts_sql = ", ".join(
        f"struct({delay} AS delay, count_if(lag > {delay * MICROS_PER_SECOND}) AS behind)"
        for delay in delays
    )
    return (
        _with_latest_arrival(log)
        .withColumn("lag", F.expr("unix_micros(latest) - unix_micros(timestamp)"))
        .groupBy("topic")
        .agg(
            F.expr("count(*) AS records"), F.expr(f"array({late_counts_sql}) AS delays")
        )
        .selectExpr("topic", "records", "inline(delays)")
        .selectExpr(
            "topic", "delay AS delay_seconds", "behind", "behind / records AS share"
        )
    )


def offset_ranges_by_status(archive: DataFrame, log: DataFrame) -> DataFrame:
    """Group each partition's offsets into maximal contiguous ranges: 'archived', 'repeated', 'pending' or 'lost'.

    Lost ranges are derived from the gaps between known ranges, without enumerating their offsets.
    """
    known_offsets = (
        archive.selectExpr(*POSITION_KEYS, "1 AS copies")
        .union(log.selectExpr(*POSITION_KEYS, "0"))
        .groupBy(*POSITION_KEYS)
        .agg(
            F.expr(
                "CASE sum(copies) WHEN 0 THEN 'pending' WHEN 1 THEN 'archived' ELSE 'repeated' END AS status"
            )
        )
    )
    block = offset_block("offset")
    boundaries = (
        with_neighbours(
            known_offsets, _PARTITION_KEYS, ["offset"], block, carry=["status"]
        )
        .selectExpr(
            *POSITION_KEYS,
            "status",
            "(previous.offset + 1 = offset AND previous.status = status) IS NOT TRUE AS opens",
            "(next.offset - 1 = offset AND next.status = status) IS NOT TRUE AS closes",
        )
        .filter("opens OR closes")
    )
    ranges_sql = """stack(2, opens, offset, if(closes, offset, next.offset), status,
                       closes AND next.offset - 1 > offset, try_add(offset, 1), next.offset - 1, 'lost')
              AS (occurs, first_offset, last_offset, status)"""
    return (
        with_neighbours(boundaries, _PARTITION_KEYS, ["offset"], block)
        .selectExpr(*_PARTITION_KEYS, ranges_sql)
        .filter("occurs")
        .selectExpr(
            *_PARTITION_KEYS,
            "first_offset",
            "last_offset",
            "status",
            "last_offset - first_offset + 1 AS offsets",
        )
    )
