"""Counts per key, per tumbling batch and per sliding window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetide.functions.times import DAY, bucket_number, floor_time, to_seconds
from changetide.operators.ordered import top_n_per_key, with_running_aggregates

# Rolling count intervals in seconds, and the number of messages between progress reports.
BATCH_SECONDS = 5
WINDOW_SECONDS = 300
SLIDE_SECONDS = 10
MILESTONE_MESSAGES = 100

TimeSpan = tuple[int | None, int | None]


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned, end-exclusive windows of `length` seconds that start every `slide` seconds.

    Rows are pre-aggregated into *panes*, one slide long. Only the panes are exploded into the
    windows they belong to, so overlapping windows do not multiply the input rows.
    """

    length: int = WINDOW_SECONDS
    slide: int = SLIDE_SECONDS

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    def pane(self, time_col: str) -> Column:
        """Return the start of the pane containing each timestamp, aliased as `pane`."""
        return floor_time(time_col, self.slide).alias("pane")

    def spread(self, panes: DataFrame) -> DataFrame:
        """Explode each row into the windows that cover its `pane`, adding `window_start` and `window_end`."""
        return panes.selectExpr(
            "*",
            f"explode(sequence(0, {self.length - self.slide}, {self.slide})) AS _age",
        ).selectExpr(
            "timestamp_seconds(unix_seconds(pane) - _age) AS window_start",
            f"timestamp_seconds(unix_seconds(pane) - _age + {self.length}) AS window_end",
            "* EXCEPT (_age)",
        )

    def top(
        self, panes: DataFrame, keys: Sequence[str], value_col: str, n: int
    ) -> DataFrame:
        """Rank the top `n` keys per window by the sum of a positive `value_col`, breaking ties by key.

        Exploding a row per key and pane would multiply nearly the whole input. A key's sum changes only
        when one of its panes enters or leaves the window, so it is constant over intervals of consecutive windows.
        Only the top keys of each distinct interval can rank in any window, so only those are exploded.
        """
        rank_order = [F.desc(value_col), *keys]
        key_window = Window.partitionBy(*keys).orderBy("since")
        entry_sql, exit_sql = (
            f"unix_seconds(pane) + {self.slide - age}" for age in (self.length, 0)
        )
        intervals = (
            panes.selectExpr(
                *keys,
                f"stack(2, {entry_sql}, {value_col}, {exit_sql}, -{value_col}) AS (since, {value_col})",
            )
            .withColumns(
                {
                    value_col: F.sum(value_col).over(key_window),
                    "until": F.lead("since").over(key_window),
                }
            )
            .filter(f"{value_col} > 0 AND since < until")
        )
        candidates = top_n_per_key(
            intervals, ["since", "until"], rank_order, n
        ).withColumn(
            "start",
            F.expr(f"explode(sequence(since, until - {self.slide}, {self.slide}))"),
        )
        return top_n_per_key(candidates, ["start"], rank_order, n).selectExpr(
            "timestamp_seconds(start) AS window_start",
            f"timestamp_seconds(start + {self.length}) AS window_end",
            "rank",
            *keys,
            value_col,
        )


def with_batch(
    records: DataFrame, time_col: str = "timestamp", every: int | str = BATCH_SECONDS
) -> DataFrame:
    """Add `batch_start`, the start of the tumbling batch that each record arrived in."""
    return records.withColumn("batch_start", floor_time(time_col, to_seconds(every)))


def count_by(
    df: DataFrame, key: str = "type", group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count rows grouped by `group_cols` and `key`, with `key` cast to string."""
    return df.groupBy(*group_cols, F.col(key).cast("string").alias(key)).count()


def merge_counts(partial_counts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum partial counts by `keys`."""
    return partial_counts.groupBy(*keys).agg(F.expr("sum(count) AS count"))


def batch_counts(
    df: DataFrame, time_col: str, every: int | str = BATCH_SECONDS, key: str = "type"
) -> DataFrame:
    """Count rows per tumbling batch and `key` in a batch or streaming DataFrame."""
    batch_window = F.window(time_col, f"{to_seconds(every)} seconds")
    return count_by(df, key, [batch_window]).selectExpr(
        "window.start AS batch_start", key, "count"
    )


def sliding_counts(
    df: DataFrame,
    time_col: str,
    key: str = "type",
    length: int | str = WINDOW_SECONDS,
    slide: int | str = SLIDE_SECONDS,
    watermark: str | None = None,
) -> DataFrame:
    """Count rows per sliding window and `key`. Empty windows are omitted.

    Streaming input requires a `watermark` delay and append mode: each window is emitted once, when the
    watermark passes its end, and rows arriving after that are dropped.
    """
    windows = SlidingWindows(to_seconds(length), to_seconds(slide))
    length = f"{windows.length} seconds"
    slide = f"{windows.slide} seconds"
    if watermark is not None:
        df = df.withWatermark(time_col, watermark)
    panes = count_by(df, key, [F.window(time_col, slide)])
    return merge_counts(panes, [F.window("window", length, slide), key]).selectExpr(
        "window.start AS window_start", "window.end AS window_end", key, "count"
    )


def with_running_totals(
    batches: DataFrame, batch_col: str, every: int = MILESTONE_MESSAGES
) -> DataFrame:
    """Add the running `total` of `messages` and the number of `milestones` reached, one per `every` messages."""
    totals = with_running_aggregates(
        batches,
        [],
        [batch_col],
        bucket_number(batch_col, DAY),
        total=(F.sum, "messages"),
    )
    return totals.selectExpr(
        batch_col, "messages", "total", f"total div {every} AS milestones"
    )


def message_totals(
    records: DataFrame, batch_col: str, every: int = MILESTONE_MESSAGES
) -> DataFrame:
    """Count messages per batch, with the running total and the number of milestones reached."""
    return with_running_totals(
        records.groupBy(batch_col).agg(F.expr("count(*) AS messages")), batch_col, every
    )


def time_span(df: DataFrame, time_col: str) -> TimeSpan:
    """Return the min and max of `time_col` in epoch microseconds, or `(None, None)` if `df` is empty."""
    return tuple(
        df.selectExpr(
            f"unix_micros(min({time_col}))", f"unix_micros(max({time_col}))"
        ).first()
    )
