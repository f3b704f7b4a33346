"""Ingestion metrics from the upstream feed to the log: connections, outages and data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.functions import sse
from changetide.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    bucket_number,
    floor_time,
)
from changetide.operators.changes import parse_payload_fields
from changetide.operators.messages import capture_payloads, to_records
from changetide.operators.ordered import offset_block, with_neighbours

# Maximum time the feed client waits before reconnecting.
RECONNECT_SECONDS = 10

_MAX_EPOCH_SECONDS = 9_999_999_999
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def connection_report(captures: DataFrame) -> DataFrame:
    """Count captures, payloads, payload bytes and captures ending in a truncated frame per connection."""
    payload_sizes = F.transform(
        sse.closed_frames("pieces"), lambda frame: F.octet_length(sse.frame_data(frame))
    )
    return (
        captures.withColumn("pieces", sse.split_frames(F.coalesce("body", F.lit(""))))
        .withColumns(
            {
                "sizes": F.array_remove(payload_sizes, 0),
                "cut": sse.ends_unclosed("pieces"),
            }
        )
        .groupBy("connection_id")
        .agg(
            F.expr("count(*) AS captures"),
            F.expr("sum(size(sizes)) AS payloads"),
            F.expr(
                "sum(aggregate(sizes, 0L, (total, bytes) -> total + bytes)) AS payload_bytes"
            ),
            F.expr("count_if(cut) AS cut_captures"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
    )


def find_outages(
    log: DataFrame, threshold_seconds: int = RECONNECT_SECONDS
) -> DataFrame:
    """Find gaps between consecutive arrivals in each topic that exceed `threshold_seconds`.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last arrival are sorted.
    """
    buckets = log.groupBy("topic", bucket_number("timestamp", threshold_seconds)).agg(
        F.expr("min(timestamp) AS opened"), F.expr("max(timestamp) AS closed")
    )
    return (
        with_neighbours(buckets, ["topic"], ["opened"], bucket_number("opened", DAY))
        .selectExpr(
            "topic",
            "closed AS silent_from",
            "next.opened AS silent_until",
            f"(unix_micros(next.opened) - unix_micros(closed)) / {MICROS_PER_SECOND} AS seconds",
        )
        .filter(F.col("seconds") > threshold_seconds)
    )


def undelivered_records(captures: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """Return the distinct captured payloads missing from the log, as records ready to republish.

    The anti-join uses SHA-256 digests to avoid shuffling the log's payloads.
    """
    digest = F.expr("unhex(sha2(value, 256)) AS digest")
    captured = (
        to_records(capture_payloads(captures), topic, keep=("received_at",))
        .groupBy(digest, "key", "value", "topic")
        .agg(
            F.expr("count(*) AS times_captured"),
            F.expr("min(received_at) AS first_received"),
        )
    )
    return captured.join(log.select(digest).distinct(), "digest", "left_anti").drop(
        "digest"
    )


def upstream_offset_gaps(log: DataFrame) -> DataFrame:
    """Return the ranges of upstream offsets missing between those that reached the log."""
    upstream_keys = ["upstream_topic", "upstream_partition"]
    received_offsets = (
        parse_payload_fields(log, "meta.topic", "meta.partition", "meta.offset")
        .selectExpr(
            "meta.topic AS upstream_topic",
            "meta.partition AS upstream_partition",
            "meta.offset",
        )
        .dropna()
        .distinct()
    )
    return (
        with_neighbours(
            received_offsets, upstream_keys, ["offset"], offset_block("offset")
        )
        .filter("next.offset - 1 > offset")
        .selectExpr(
            *upstream_keys,
            "offset + 1 AS first_missing",
            "next.offset - 1 AS last_missing",
            "try_subtract(next.offset - 1, offset) AS missing",
        )
    )


def redeliveries_by_hour(log: DataFrame) -> DataFrame:
    """Report events, redelivered events, duplicates and the longest redelivery delay per hour of first arrival.

    The change counts are not deduplicated, so this shows how much they overstate the actual number of changes.
    """
    return (
        parse_payload_fields(log, "meta.id")
        .filter("meta.id IS NOT NULL")
        .groupBy("meta.id")
        .agg(
            F.expr("count(*) - 1 AS copies"),
            F.expr("min(arrival_ts) AS first"),
            F.expr("max(arrival_ts) AS last"),
        )
        .groupBy(floor_time("first", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(copies > 0) AS resent_events"),
            F.expr("sum(copies) AS extra_deliveries"),
            F.expr(
                f"max(unix_micros(last) - unix_micros(first)) / {MICROS_PER_SECOND} AS longest_span_seconds"
            ),
        )
    )


def delivery_lags(log: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the exact maximum of event-to-arrival latency per wiki."""
    return (
        parse_payload_fields(log, "wiki", "timestamp")
        .filter(f"wiki IS NOT NULL AND timestamp BETWEEN 1 AND {_MAX_EPOCH_SECONDS}")
        .selectExpr("wiki", "unix_millis(arrival_ts) - 1000 * timestamp AS lag")
        .groupBy("wiki")
        .agg(
            F.expr("count(*) AS changes"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.expr("max(lag) AS max_ms"),
        )
        .selectExpr(
            "wiki",
            "changes",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p95_ms",
            "quantiles[2] AS p99_ms",
            "max_ms",
        )
    )
