"""Live tables of per-user activity. The data can be skewed, as one user may make a large share of all changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetide.analytics.bursts import throttle_events
from changetide.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_number,
    timestamp_literal,
)
from changetide.operators.changes import human_changes, parse_payload_fields
from changetide.operators.counts import SlidingWindows, time_span
from changetide.operators.joins import skew_join
from changetide.operators.ordered import with_trailing_sum
from changetide.streaming.live import LiveTable, SummarizedTable, filter_near_changes
from changetide.workspace import cached


class EditorSessions(LiveTable):
    """Sessionizes a stream of typed changes by user. A late change may merge two sessions.

    Changes in the same time bucket of `gap_seconds` always share a session. Each batch is therefore pre-aggregated
    to one span per user and bucket, at most 48 a day even for the busiest bot, and only spans are sorted.
    """

    columns = "user string, first_ts timestamp, last_ts timestamp, changes bigint, edits bigint"
    keys = ("user", "last_ts")
    gap_seconds = 30 * MINUTE

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("user IS NOT NULL").selectExpr(
            "user",
            "arrival_ts AS first_ts",
            "arrival_ts AS last_ts",
            "1L AS changes",
            "bigint(type <=> 'edit') AS edits",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            self._united(
                batch.withColumn("part", bucket_number("first_ts", self.gap_seconds))
            )
        ) as spans:
            min_ts, _ = time_span(spans, "first_ts")
            candidate_sessions = (
                self.table.read(batch_id - 1)
                .filter(
                    F.col("last_ts") >= timestamp_literal(min_ts, -self.gap_seconds)
                )
                .join(spans, "user", "left_semi")
            )
            self.table.upsert(
                self._sessions(candidate_sessions.unionByName(spans)),
                batch_id,
                replacing=candidate_sessions,
            )

    def _sessions(self, spans: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user").orderBy("first_ts")
        prev_max_end = F.max(F.unix_micros("last_ts")).over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_spans = spans.withColumn(
            "after_pause",
            F.unix_micros("first_ts") - prev_max_end
            > self.gap_seconds * MICROS_PER_SECOND,
        )
        return self._united(
            flagged_spans.withColumn(
                "part", F.count_if("after_pause").over(user_window)
            )
        )

    @staticmethod
    def _united(spans: DataFrame) -> DataFrame:
        return (
            spans.groupBy("user", "part")
            .agg(
                F.expr("min(first_ts) AS first_ts"),
                F.expr("max(last_ts) AS last_ts"),
                F.expr("sum(changes) AS changes"),
                F.expr("sum(edits) AS edits"),
            )
            .drop("part")
        )


class UserPeakRates(SummarizedTable):
    """Tracks each user's peak window in a stream of typed changes. Ties go to the earliest window.

    The peak window always ends with a pane in which the user was active, so only those windows are summed.
    Counts never decrease, so a batch only has to merge the maximum of its affected windows with the stored peak.
    """

    columns = "user string, window_start timestamp, window_end timestamp, peak bigint, changes bigint"
    keys = ("user",)
    summary_columns = "user string, pane timestamp, changes bigint"
    time_column = "pane"
    windows = SlidingWindows()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("user IS NOT NULL").select(
            "user", self.windows.pane("arrival_ts"), F.expr("1L AS changes")
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("user", "pane").agg(F.expr("sum(changes) AS changes"))

    def refresh(self, batch_id: int, min_ts: int | None, max_ts: int | None) -> None:
        length = self.windows.length
        slide = self.windows.slide
        batch_panes = self.summary.changes(batch_id)
        in_range = F.col("pane").between(
            timestamp_literal(min_ts, -length), timestamp_literal(max_ts, length)
        )
        nearby_panes = filter_near_changes(
            self.summary.read(batch_id - 1).filter(in_range),
            batch_panes,
            ["user"],
            "pane",
            length,
        )
        panes = batch_panes.selectExpr("*", "changes AS added").union(
            nearby_panes.selectExpr("*", "0L")
        )
        candidate_peaks = with_trailing_sum(
            panes, ["user"], "pane", "changes", length, "peak"
        ).selectExpr(
            "user",
            f"timestamp_seconds(unix_seconds(pane) + {slide - length}) AS window_start",
            f"timestamp_seconds(unix_seconds(pane) + {slide}) AS window_end",
            "peak",
            "added AS changes",
        )
        self.table.upsert(self.merge(candidate_peaks), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        peak_window = F.expr(
            "min(struct(-peak AS rank, window_start, window_end)) AS best"
        )
        merged = df.groupBy("user").agg(peak_window, F.expr("sum(changes) AS changes"))
        return merged.selectExpr(
            "user",
            "best.window_start",
            "best.window_end",
            "-best.rank AS peak",
            "changes",
        )


class EditBurstAlerts(SummarizedTable):
    """Alerts on users without the bot flag who edit at a bot-like rate, with a cooldown between alerts.

    Alerts are recomputed from each user's earliest edit in the batch onward, using their stored edits from the
    preceding minute and their last alert. A late edit can move an alert earlier, which also shifts later alerts.
    """

    columns = "user string, alert_at timestamp, edits bigint"
    keys = ("user", "alert_at")
    summary_columns = "user string, at timestamp, arrived bigint"
    time_column = "at"
    min_edits, burst_seconds, pause_seconds = 10, 60, 300

    def prepare(self, stream: DataFrame) -> DataFrame:
        edits = human_changes(
            parse_payload_fields(stream, "bot", "type", "user")
        ).filter("type = 'edit' AND user IS NOT NULL")
        return edits.selectExpr("user", "arrival_ts AS at", "1L AS arrived")

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("user", "at").agg(F.expr("sum(arrived) AS arrived"))

    def refresh(self, batch_id: int, min_ts: int | None, max_ts: int | None) -> None:
        affected_users = (
            self.summary.changes(batch_id)
            .groupBy("user")
            .agg(F.expr("min(at) AS since"))
        )

        def filter_to_affected_users(
            df: DataFrame, time_col: str, lookback_seconds: int
        ) -> DataFrame:
            df = skew_join(
                df.filter(
                    F.col(time_col) > timestamp_literal(min_ts, -lookback_seconds)
                ),
                affected_users,
                ["user"],
            )
            return df.filter(
                f"{time_col} > since - INTERVAL {lookback_seconds} SECONDS"
            )

        recent_edits = filter_to_affected_users(
            self.summary.read(batch_id), "at", self.burst_seconds
        )
        needs_recompute = F.expr("alert_at >= since")
        bursts = (
            with_trailing_sum(
                recent_edits, ["user"], "at", "arrived", self.burst_seconds, "edits"
            )
            .selectExpr("user", "at AS alert_at", "edits", "since")
            .filter(needs_recompute & (F.col("edits") >= self.min_edits))
        )
        prev_alerts = filter_to_affected_users(
            self.table.read(batch_id - 1), "alert_at", self.pause_seconds
        )
        alerts = throttle_events(
            bursts.union(prev_alerts.filter(~needs_recompute)),
            ["user"],
            "alert_at",
            self.pause_seconds,
        )
        self.table.upsert(
            alerts.filter(needs_recompute),
            batch_id,
            replacing=prev_alerts.filter(needs_recompute),
        )
