"""Additional live tables over the five-minute sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changetide.functions.sketches import distinct_sketch
from changetide.operators.changes import (
    content_changes,
    counted_changes,
    human_changes,
    parse_payload_fields,
)
from changetide.operators.counts import merge_counts
from changetide.operators.sites import with_site
from changetide.schemas import PAGE_KEYS, POSITION_KEYS
from changetide.sinks.tables import append_batch, read_batches
from changetide.streaming.live import WindowedTable
from changetide.workspace import cached

_WINDOW_COLUMNS = "window_start timestamp, window_end timestamp"
_WINDOW_KEYS = ("window_start", "window_end")


class EventTimeCounts(WindowedTable):
    """Rolling counts by event time. Late records and those with a missing or implausible event time are quarantined.

    A record's event time is compared with its own arrival time, not with a watermark, so its
    classification does not depend on record order.
    """

    columns = f"{_WINDOW_COLUMNS}, type string, count bigint"
    keys = (*_WINDOW_KEYS, "type")
    summary_columns = "pane timestamp, type string, count bigint"
    late_columns = "topic string, partition int, offset bigint, arrival_ts timestamp, reason string, value binary"
    max_delay_seconds, max_lead_seconds = 600, 60

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = "CAST(unix_micros(arrival_ts) AS decimal(20)) / 1000000 - timestamp"
        reason = f"""CASE WHEN timestamp IS NULL THEN 'no_event_time'
                          WHEN {delay} > {self.max_delay_seconds} THEN 'late'
                          WHEN {delay} < -{self.max_lead_seconds} THEN 'early' END"""
        return (
            counted_changes(stream, "timestamp")
            .withColumn("reason", F.expr(reason))
            .selectExpr(
                *POSITION_KEYS,
                "arrival_ts",
                "reason",
                "if(reason IS NULL, NULL, value) AS value",
                "type",
                "if(reason IS NULL, timestamp_seconds(timestamp), NULL) AS happened",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_batch(
                batch.filter("reason IS NOT NULL").drop("type", "happened"),
                f"{self.folder}/late",
                batch_id,
            )
            super().apply(batch.filter("reason IS NULL"), batch_id)

    def summarize(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(self.windows.pane("happened"), "type").count()

    def combine(self, summaries: DataFrame) -> DataFrame:
        return merge_counts(summaries, ["pane", "type"])

    def totals(self, panes: DataFrame) -> DataFrame:
        return merge_counts(self.windows.spread(panes), self.keys)

    def set_aside(self) -> DataFrame:
        """Return the quarantined records from the late table, with their rejection reason and raw payload."""
        return read_batches(
            self.spark, f"{self.folder}/late", StructType.fromDDL(self.late_columns)
        )


class TrendingPages(WindowedTable):
    """The top pages by number of non-bot edits in each window."""

    columns = f"{_WINDOW_COLUMNS}, rank int, wiki string, title string, edits bigint"
    keys = (*_WINDOW_KEYS, "rank")
    summary_columns = "pane timestamp, wiki string, title string, edits bigint"
    pages = 10

    def prepare(self, stream: DataFrame) -> DataFrame:
        edits = content_changes(
            human_changes(parse_payload_fields(stream, "bot", "type", *PAGE_KEYS))
        ).dropna(subset=PAGE_KEYS)
        return edits.select(
            self.windows.pane("arrival_ts"), *PAGE_KEYS, F.expr("1L AS edits")
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("pane", *PAGE_KEYS).agg(F.expr("sum(edits) AS edits"))

    def totals(self, panes: DataFrame) -> DataFrame:
        return self.windows.top(panes, PAGE_KEYS, "edits", self.pages)


class SiteBotShare(WindowedTable):
    """The share of bot changes per site family. Records are pre-aggregated before the join with the site lookup table."""

    columns = f"{_WINDOW_COLUMNS}, family string, changes bigint, bot_changes bigint, bot_share double"
    keys = (*_WINDOW_KEYS, "family")
    summary_columns = (
        "pane timestamp, family string, changes bigint, bot_changes bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, sites: DataFrame) -> None:
        super().__init__(spark, folder)
        self.sites = sites

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = parse_payload_fields(stream, "bot", "wiki").filter("bot IS NOT NULL")
        return changes.select(
            self.windows.pane("arrival_ts"),
            "wiki",
            F.expr("1L AS changes"),
            F.expr("bigint(bot) AS bot_changes"),
        )

    def summarize(self, batch: DataFrame) -> DataFrame:
        return self.combine(with_site(self._added(batch, "pane", "wiki"), self.sites))

    def combine(self, summaries: DataFrame) -> DataFrame:
        return self._added(summaries, "pane", "family")

    def totals(self, panes: DataFrame) -> DataFrame:
        totals = self._added(self.windows.spread(panes), *self.keys)
        return totals.withColumn("bot_share", F.expr("bot_changes / changes"))

    @staticmethod
    def _added(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.expr("sum(changes) AS changes"), F.expr("sum(bot_changes) AS bot_changes")
        )


class DistinctEditors(WindowedTable):
    """The approximate distinct count of non-bot users in each window, from one HyperLogLog sketch per pane."""

    columns = f"{_WINDOW_COLUMNS}, changes bigint, editors bigint"
    keys = _WINDOW_KEYS
    summary_columns = "pane timestamp, changes bigint, editors binary"

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = human_changes(parse_payload_fields(stream, "bot", "user")).filter(
            "user IS NOT NULL"
        )
        return changes.select(self.windows.pane("arrival_ts"), "user")

    def summarize(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("pane").agg(
            F.expr("count(*) AS changes"), distinct_sketch("user").alias("editors")
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return self._united(summaries, "pane")

    def totals(self, panes: DataFrame) -> DataFrame:
        sketches = self._united(self.windows.spread(panes), *_WINDOW_KEYS)
        return sketches.withColumn("editors", F.hll_sketch_estimate("editors"))

    @staticmethod
    def _united(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.expr("sum(changes) AS changes"),
            F.expr("hll_union_agg(editors) AS editors"),
        )
