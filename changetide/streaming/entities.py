"""Live tables with one row per event or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changetide.analytics.followups import FOLLOWUP_SECONDS, page_followups
from changetide.functions.times import timestamp_literal
from changetide.operators.changes import content_changes, parse_payload_fields
from changetide.operators.joins import skew_join
from changetide.schemas import CHANGE_EVENT, PAGE_KEYS, POSITION_KEYS
from changetide.sinks.streams import Trigger
from changetide.streaming.live import LiveTable, StatefulTable, SummarizedTable

_POSITION_COLUMNS = "topic string, partition int, offset bigint"


class DeduplicatedFeed(StatefulTable):
    """Events deduplicated by ID, keeping the earliest delivery however far apart the duplicates arrive.

    Spark's state store persists every event ID across restarts, with only the arrival time and log position of
    its earliest delivery. `dropDuplicates` would keep whichever is read first; `min` keeps the earliest.
    Each batch writes new events with the declared `fields`, and updates events if it finds an earlier delivery.
    """

    keys = ("event_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: tuple[str, ...] = ("wiki", "type"),
    ) -> None:
        fields_ddl = "".join(
            f", {name} {CHANGE_EVENT[name].dataType.simpleString()}" for name in fields
        )
        self.columns = (
            f"event_id string, {_POSITION_COLUMNS}, arrival_ts timestamp{fields_ddl}"
        )
        self.fields = fields
        super().__init__(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries = parse_payload_fields(stream, "meta.id").filter(
            "meta.id IS NOT NULL"
        )
        earliest = F.min(F.struct("arrival_ts", *POSITION_KEYS)).alias("first")
        state_df = (
            deliveries.groupBy(F.expr("meta.id AS event_id"))
            .agg(earliest)
            .selectExpr("event_id", "first.*")
        )
        # Payloads bypass the state store and are matched with its output in the same micro-batch.
        records = parse_payload_fields(stream, "meta.id", *self.fields).filter(
            "meta.id IS NOT NULL"
        )
        records = records.selectExpr(
            "meta.id AS event_id",
            "arrival_ts",
            *POSITION_KEYS,
            "false AS recalled",
            *self.fields,
        )
        return records.unionByName(
            state_df.withColumn("recalled", F.lit(True)), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Keep a record only if it is the earliest delivery according to the state store.
        earliest = F.min(
            F.struct("arrival_ts", *POSITION_KEYS, "recalled", *self.fields)
        ).alias("first")
        earliest_df = (
            batch_df.groupBy("event_id").agg(earliest).select("event_id", "first.*")
        )
        super().apply(earliest_df.filter("NOT recalled"), batch_id)


class PageState(LiveTable):
    """The latest revision of each page by revision ID, so a late-arriving older revision never overwrites it."""

    columns = "wiki string, title string, revision bigint, length bigint, user string"
    keys = PAGE_KEYS

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        super().__init__(spark, folder)
        self.history = history

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._revisions(
            parse_payload_fields(
                stream, *PAGE_KEYS, "revision.new", "length.new", "user"
            )
        )

    def start(self, stream: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Bootstrap the table from `history` on the first run, then start consuming the log."""
        if self.table.last_batch() < 0:
            super().apply(self._revisions(self.history), 0)
        return super().start(stream, trigger)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id + 1)

    def merge(self, df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("revision", "length", "user")).alias("latest")
        return df.groupBy(*PAGE_KEYS).agg(latest).select(*PAGE_KEYS, "latest.*")

    @staticmethod
    def _revisions(changes: DataFrame) -> DataFrame:
        revisions = changes.selectExpr(
            *PAGE_KEYS, "revision.new AS revision", "length.new AS length", "user"
        )
        return revisions.dropna(subset=[*PAGE_KEYS, "revision"])


class NewPageFollowups(SummarizedTable):
    """One row per page creation, summarizing follow-up edits by other users within the next hour.

    Each batch recomputes only the creations of pages it touches that fall within an hour of its records.
    """

    columns = (
        f"{_POSITION_COLUMNS}, wiki string, title string, creator string, created_at timestamp, "
        "followups bigint, first_followup_at timestamp"
    )
    keys = POSITION_KEYS
    summary_columns = (
        f"{_POSITION_COLUMNS}, wiki string, title string, user string, revision bigint, type string, "
        "arrival_ts timestamp"
    )
    time_column = "arrival_ts"

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = content_changes(
            parse_payload_fields(stream, *PAGE_KEYS, "user", "revision.new", "type")
        )
        return changes.selectExpr(
            *POSITION_KEYS,
            *PAGE_KEYS,
            "user",
            "revision.new AS revision",
            "type",
            "arrival_ts",
        ).dropna()

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries

    def refresh(self, batch_id: int, min_ts: int | None, max_ts: int | None) -> None:
        changes = self.summary.changes(batch_id)
        creations = changes.filter("type = 'new'")
        if batch_id > 0:
            in_time_range = F.col("arrival_ts").between(
                timestamp_literal(min_ts, -FOLLOWUP_SECONDS),
                timestamp_literal(max_ts, FOLLOWUP_SECONDS),
            )
            affected_pages = changes.select(*PAGE_KEYS).distinct()
            changes = skew_join(
                self.summary.read(batch_id).filter(in_time_range),
                affected_pages,
                PAGE_KEYS,
                "left_semi",
            )
            creations = changes.filter("type = 'new'").filter(
                F.col("arrival_ts") <= timestamp_literal(max_ts)
            )
        self.table.upsert(
            page_followups(creations, changes.filter("type = 'edit'")), batch_id
        )
