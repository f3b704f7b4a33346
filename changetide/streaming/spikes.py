"""Detect minutes in which a wiki's change rate spikes above its recent baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.functions.times import MINUTE, floor_time, timestamp_literal
from changetide.operators.changes import parse_payload_fields
from changetide.operators.ordered import with_trailing_sum
from changetide.streaming.live import SummarizedTable, filter_near_changes


class RateSpikes(SummarizedTable):
    """Flags minutes whose change count is at least `min_changes` and exceeds `factor` times the trailing mean.

    Nothing is flagged until the log covers a full baseline window. If late records raise a baseline,
    spikes that no longer exceed the threshold are retracted.
    """

    columns = "wiki string, minute_start timestamp, changes bigint, previous bigint"
    keys = ("wiki", "minute_start")
    summary_columns = (
        "wiki string, minute_start timestamp, changes bigint, earliest timestamp"
    )
    time_column = "earliest"
    baseline_minutes, factor, min_changes = 30, 4, 5

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = parse_payload_fields(stream, "wiki").withColumn(
            "minute_start", floor_time("arrival_ts", MINUTE)
        )
        return changes.selectExpr(*self.keys, "1L AS changes", "arrival_ts AS earliest")

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*self.keys).agg(
            F.expr("sum(changes) AS changes"), F.expr("min(earliest) AS earliest")
        )

    def refresh(self, batch_id: int, min_ts: int | None, max_ts: int | None) -> None:
        baseline_seconds = self.baseline_minutes * MINUTE
        minute = F.col("minute_start")
        prev_min_ts, _ = self.span_through(batch_id - 1)
        has_baseline = minute >= F.least(
            timestamp_literal(prev_min_ts, baseline_seconds),
            timestamp_literal(min_ts, baseline_seconds),
        )
        recent_counts = (
            self.summary.read(batch_id)
            .filter(minute > timestamp_literal(min_ts, -MINUTE - baseline_seconds))
            .dropna()
        )
        # A change affects its wiki's minute and the later minutes whose baseline includes it. A change that
        # lowers the log's minimum timestamp also completes the baseline of additional minutes, for all wikis.
        minute_range_expr = f"sequence(minute_start, minute_start + INTERVAL {baseline_seconds} SECONDS, INTERVAL 1 MINUTE)"
        affected_keys = (
            recent_counts.filter(
                has_baseline
                & (minute < timestamp_literal(prev_min_ts, baseline_seconds))
            )
            .select(*self.keys)
            .union(
                self.summary.changes(batch_id).selectExpr(
                    "wiki", f"explode({minute_range_expr})"
                )
            )
            .distinct()
        )
        nearby_counts = filter_near_changes(
            recent_counts, affected_keys, ["wiki"], "minute_start", baseline_seconds
        )
        spikes = (
            with_trailing_sum(
                nearby_counts,
                ["wiki"],
                "minute_start",
                "changes",
                baseline_seconds + MINUTE,
                "with_previous",
            )
            .withColumn("previous", F.expr("with_previous - changes"))
            .filter(has_baseline)
            .filter(
                f"changes >= {self.min_changes} AND changes * {self.baseline_minutes} > previous * {self.factor}"
            )
        )
        prev_spikes = self.table.read(batch_id - 1).filter(
            minute > timestamp_literal(min_ts, -MINUTE)
        )
        spikes, prev_spikes = (
            df.join(affected_keys, list(self.keys), "left_semi")
            for df in (spikes, prev_spikes)
        )
        self.table.upsert(spikes, batch_id, replacing=prev_spikes)
