"""Streaming counts per five-second batch, based on arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetide.operators.changes import counted_changes
from changetide.operators.counts import (
    batch_counts,
    merge_counts,
    with_running_totals,
    with_batch,
)
from changetide.operators.inference import loosely_counted_changes
from changetide.streaming.live import LiveTable, StatefulTable


class BatchTypeCounts(LiveTable):
    """Stateless non-bot change counts per batch and type. Partial counts are additive, so late data is kept."""

    columns = "batch_start timestamp, type string, count bigint"
    keys = ("batch_start", "type")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_batch(counted_changes(stream), "arrival_ts").selectExpr(
            *self.keys, "1L AS count"
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return merge_counts(df, self.keys)


class WatermarkedBatchCounts(StatefulTable):
    """Like `BatchTypeCounts`, but drops late records using a watermark delay of `lateness`, such as "1 hour".

    Spark's state store holds the batches within that delay. Create the stream in a `small_state_session`.
    """

    columns, keys = BatchTypeCounts.columns, BatchTypeCounts.keys

    def __init__(self, spark: SparkSession, folder: str, lateness: str) -> None:
        super().__init__(spark, folder)
        self.lateness = lateness

    def prepare(self, stream: DataFrame) -> DataFrame:
        return batch_counts(
            counted_changes(stream).withWatermark("arrival_ts", self.lateness),
            "arrival_ts",
        )


class InferredBatchCounts(LiveTable):
    """Counts computed with schema inference, alongside those computed with the declared schema."""

    columns = "batch_start timestamp, type string, count bigint, declared_count bigint"
    keys = ("batch_start", "type")

    def prepare(self, stream: DataFrame) -> DataFrame:
        documents = loosely_counted_changes(
            with_batch(stream).select("batch_start", "value")
        )
        return documents.selectExpr(
            *self.keys, "1L AS count", "bigint(declared) AS declared_count"
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            F.expr("sum(count) AS count"),
            F.expr("sum(declared_count) AS declared_count"),
        )


class IngestProgress(LiveTable):
    """Message counts per batch. Running totals are computed on read, as a late record changes every later total."""

    columns = "batch_start timestamp, messages bigint"
    keys = ("batch_start",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_batch(stream).selectExpr("batch_start", "1L AS messages")

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_start").agg(F.expr("sum(messages) AS messages"))

    def read(self) -> DataFrame:
        return with_running_totals(self.table.read(), "batch_start")
