"""Streaming sinks. Each takes a trigger and a checkpoint location from which a restarted query resumes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changetide.schemas import ENVELOPE
from changetide.sources.log import KafkaTopic, LogLocation
from changetide.workspace import new_folder_path

# Keyword arguments for `DataStreamWriter.trigger`. With `None`, micro-batches run back to back.
Trigger = Mapping[str, Any] | None
AVAILABLE_NOW: Trigger = {"availableNow": True}

CONSOLE_ROWS = 20

_SMALL_STATE_PARTITIONS = 4


def processing_time_trigger(seconds: int) -> Trigger:
    """Return a trigger that starts a micro-batch at each multiple of `seconds`."""
    return {"processingTime": f"{seconds} seconds"}


def small_state_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with few shuffle partitions, leaving `spark` unchanged.

    Spark opens one state store per shuffle partition and commits each in every micro-batch. State for counts
    by time and type does not grow with traffic, so on a large cluster those commits would dominate the runtime.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects changes to application-level configs, which both sessions share anyway.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", _SMALL_STATE_PARTITIONS)
    return session


def _build_writer(
    stream: DataFrame, checkpoint: str, trigger: Trigger, mode: str = "append"
) -> DataStreamWriter:
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger) if trigger else writer


def write_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], Any],
    checkpoint: str,
    trigger: Trigger = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch(batch_df, batch_id)` for each micro-batch. The same batch is replayed after a failure."""
    return (
        _build_writer(stream, checkpoint, trigger, mode)
        .foreachBatch(write_batch)
        .start()
    )


def write_archive(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: Trigger = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a table exactly once. The "delta" format requires the Delta Lake connector."""
    writer = _build_writer(stream, checkpoint, trigger).format(format)
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(path)


def write_log(
    records: DataFrame,
    log: LogLocation,
    checkpoint: str,
    trigger: Trigger = None,
    **options: str,
) -> StreamingQuery:
    """Publish records to a log. A batch is committed only after all of its records are written.

    Kafka assigns its own offsets and timestamps, uses `acks=all` and may duplicate a retried
    batch. A folder sink writes all envelope columns unchanged, exactly once.
    """
    if not isinstance(log, KafkaTopic):
        return write_archive(
            records.select(*ENVELOPE.names), log, checkpoint, trigger=trigger
        )
    kafka_options = {
        "kafka.bootstrap.servers": log.servers,
        "topic": log.topic,
        "kafka.acks": "all",
    }
    writer = _build_writer(records.select("key", "value"), checkpoint, trigger)
    return writer.format("kafka").options(**kafka_options, **options).start()


def show_batch(
    batch_df: DataFrame,
    batch_id: int,
    num_rows: int = CONSOLE_ROWS,
    truncate: bool = True,
) -> None:
    """Print a micro-batch's ID and its first `num_rows` rows."""
    print(f"Batch: {batch_id}")
    batch_df.show(num_rows, truncate)


def write_console(
    stream: DataFrame,
    num_rows: int = CONSOLE_ROWS,
    truncate: bool = True,
    checkpoint: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Print each micro-batch of a stateless stream. Without a checkpoint, every run replays the stream.

    Only the displayed rows are fetched, whereas Spark's console sink collects the whole batch first.
    """
    return write_each_batch(
        stream,
        lambda batch_df, batch_id: show_batch(batch_df, batch_id, num_rows, truncate),
        checkpoint or new_folder_path(stream.sparkSession, "console"),
        trigger,
    )


def await_queries(
    *queries: StreamingQuery, watch: Callable[[], None] = lambda: None
) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error.

    The `watch` callback runs every few seconds while waiting, and once more after the last query terminates.
    """
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            watch()
    finally:
        for query in active_queries:
            query.stop()
