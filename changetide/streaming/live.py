"""Result tables that are incrementally updated from a stream.

A watermark would drop late records and delay the last windows of an idle stream. These jobs
store small mergeable summaries instead and rewrite only the result rows that a micro-batch can
affect. The result is therefore independent of record order, batch size and restarts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changetide.functions.times import bucket_number, timestamp_literal
from changetide.operators.counts import SlidingWindows, TimeSpan, time_span
from changetide.operators.joins import skew_join
from changetide.sinks.streams import (
    AVAILABLE_NOW,
    Trigger,
    await_queries,
    write_each_batch,
)
from changetide.sinks.upserts import Merge, UpsertTable


class LiveTable:
    """A table with one row per key, stored in `folder` together with its checkpoint.

    Subclasses set `columns` and `keys`, and define `merge` to aggregate rows with the same key instead of overwriting them.
    """

    columns: str
    keys: tuple[str, ...]
    merge: Merge | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @cached_property
    def table(self) -> UpsertTable:
        """The upsert table that stores the result."""
        return UpsertTable(
            self.spark, f"{self.folder}/result", self.columns, self.keys, self.merge
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming plan."""
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one prepared micro-batch into the table. This operation is idempotent."""
        self.table.upsert(self.merge(batch) if self.merge else batch, batch_id)

    def read(self) -> DataFrame:
        """Return the result for all batches processed so far."""
        return self.table.read()

    def start(self, stream: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        return write_each_batch(
            self.prepare(stream),
            self.apply,
            f"{self.folder}/checkpoint",
            trigger,
            "update",
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data currently available in `stream`, stop, and return the result."""
        await_queries(self.start(stream, AVAILABLE_NOW))
        return self.read()


class StatefulTable(LiveTable):
    """A live table whose `prepare` aggregates in Spark's state store and emits the rows that changed."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # A retried batch's rows are already written, but Spark commits its state only if the batch is executed.
            batch.write.format("noop").mode("append").save()
        super().apply(batch, batch_id)


class SummarizedTable(LiveTable, ABC):
    """A live table that is derived from a stored summary of the stream."""

    summary_columns: str
    time_column: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.summary = UpsertTable(
            spark, f"{folder}/summary", self.summary_columns, (), self.combine
        )
        self._known_span: tuple[int, TimeSpan] = (-1, (None, None))

    @abstractmethod
    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge summary rows that share a grouping key."""

    def summarize(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch into summary rows. By default, each prepared row is a single-record summary."""
        return self.combine(batch)

    @abstractmethod
    def refresh(self, batch_id: int, min_ts: int | None, max_ts: int | None) -> None:
        """Rewrite the result rows affected by a batch whose summary spans `min_ts` to `max_ts`."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.summary.upsert(self.summarize(batch), batch_id)
        batch_span = time_span(self.summary.changes(batch_id), self.time_column)
        timestamps = [
            ts
            for ts in (*self.span_through(batch_id - 1), *batch_span)
            if ts is not None
        ]
        self.refresh(batch_id, *batch_span)
        self._known_span = batch_id, (
            min(timestamps, default=None),
            max(timestamps, default=None),
        )

    def span_through(self, batch_id: int) -> TimeSpan:
        """Return the summary's time range as of `batch_id`. The range is cached, so only a restart requires a scan."""
        if self._known_span[0] != batch_id:
            self._known_span = batch_id, time_span(
                self.summary.read(batch_id), self.time_column
            )
        return self._known_span[1]


class WindowedTable(SummarizedTable):
    """A live table of sliding-window aggregates, derived from a summary per `pane`."""

    windows = SlidingWindows()
    time_column = "pane"

    @abstractmethod
    def totals(self, panes: DataFrame) -> DataFrame:
        """Compute the result rows for all windows that contain the given panes."""

    def refresh(self, batch_id: int, min_ts: int | None, max_ts: int | None) -> None:
        panes = self.summary.read(batch_id)
        bounds = (
            timestamp_literal(min_ts),
            timestamp_literal(max_ts, self.windows.length),
        )
        if batch_id == 0:
            self.table.upsert(self.totals_between(panes, *bounds), batch_id)
            return
        changed_panes = self.summary.changes(batch_id).select("pane").distinct()
        totals = self.totals_between(
            filter_near_changes(panes, changed_panes, [], "pane", self.windows.length),
            *bounds,
        )
        self.table.upsert(
            totals.join(self.windows.spread(changed_panes), "window_end", "left_semi"),
            batch_id,
        )

    def totals_between(self, panes: DataFrame, start: Column, end: Column) -> DataFrame:
        """Compute the result rows for windows ending in (`start`, `end`], reading only the panes they contain."""
        pane_cutoff = start - F.expr(f"INTERVAL {self.windows.length} SECONDS")
        panes_in_range = panes.filter(
            (F.col("pane") > pane_cutoff) & (F.col("pane") < end)
        )
        return self.totals(panes_in_range).filter(
            (F.col("window_end") > start) & (F.col("window_end") <= end)
        )


def filter_near_changes(
    df: DataFrame, changes: DataFrame, keys: list[str], time_col: str, seconds: int
) -> DataFrame:
    """Filter `df` to rows within `seconds` of a change with the same `keys`. May include rows up to twice as far away."""
    bucket = bucket_number(time_col, seconds)
    nearby_buckets = changes.select(
        *keys, F.explode(F.sequence(bucket - 1, bucket + 1)).alias("_period")
    ).distinct()
    return skew_join(
        df.withColumn("_period", bucket),
        nearby_buckets,
        [*keys, "_period"],
        "left_semi",
    ).select(*df.columns)
