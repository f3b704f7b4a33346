"""Test that live tables match the single-batch result regardless of arrival order, batch sizes and failures."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from changetide.plans.live import rolling_distinct_editors
from changetide.schemas import TABLES
from changetide.sinks.streams import AVAILABLE_NOW, await_queries
from changetide.sources.tables import read_table, stream_parquet
from changetide.streaming.batches import (
    BatchTypeCounts,
    InferredBatchCounts,
    IngestProgress,
)
from changetide.streaming.entities import DeduplicatedFeed, NewPageFollowups, PageState
from changetide.streaming.spikes import RateSpikes
from changetide.streaming.users import EditBurstAlerts, EditorSessions, UserPeakRates
from changetide.streaming.windows import (
    DistinctEditors,
    EventTimeCounts,
    SiteBotShare,
    TrendingPages,
)
from tests import awkward
from tests.support import (
    timestamp_at,
    row_multiset,
    write_source_file,
    make_record,
    make_table_df,
)


def run_with_late_data_and_failure(spark, tmp_path, job_factory, table):
    """Stream a table in three batches (middle, end, late records), injecting a failure after the second is written."""
    rng = Random(4)
    rows = sorted(
        awkward.tables()[table],
        key=lambda row: row.get("arrival_ts") or row["timestamp"],
    )
    batches = [[], [], []]
    for index, row in enumerate(rows):
        is_late = index < len(rows) // 20 or (
            index < 0.9 * len(rows) and rng.random() < 0.3
        )
        batches[2 if is_late else 2 * index // len(rows)].append(row)

    def append_and_stream(batch_rows):
        return stream_parquet(
            spark,
            write_source_file(tmp_path / "source", batch_rows, table),
            TABLES[table],
        )

    await_queries(job_factory().start(append_and_stream(batches[0]), AVAILABLE_NOW))

    failing_job = job_factory()

    def apply_then_fail(batch_df, batch_id):
        type(failing_job).apply(failing_job, batch_df, batch_id)
        raise RuntimeError("failure made up for the test")

    failing_job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        await_queries(failing_job.start(append_and_stream(batches[1]), AVAILABLE_NOW))
    return job_factory().catch_up(append_and_stream(batches[2]))


def test_sketches_merge_across_batches(spark, tmp_path, awkward_dir):
    result_df = run_with_late_data_and_failure(
        spark,
        tmp_path,
        lambda: DistinctEditors(spark, str(tmp_path / "job")),
        "change_log",
    )
    assert row_multiset(result_df) == row_multiset(
        rolling_distinct_editors(spark, awkward_dir)
    )


def make_edit_records(event_seconds, user="Ana", wiki="aa"):
    change = {"bot": False, "type": "edit", "wiki": wiki, "title": "A", "user": user}
    return [
        make_record(
            change | {"timestamp": int(timestamp_at(seconds).timestamp())}, seconds
        )
        for seconds in event_seconds
    ]


def rows_written_by_last_batch(job, *batches, table="change_log"):
    """Apply `batches` in order and return the result rows written by the last one."""
    for batch_id, rows in enumerate(batches):
        job.apply(job.prepare(make_table_df(job.spark, rows, table)), batch_id)
    return job.table.changes(len(batches) - 1)


@pytest.mark.parametrize("job_class", [TrendingPages, EventTimeCounts, DistinctEditors])
def test_two_records_five_hours_apart_rewrite_only_their_own_windows(
    spark, tmp_path, job_class
):
    updates_df = rows_written_by_last_batch(
        job_class(spark, str(tmp_path)),
        make_edit_records(range(0, 20_000, 100)),
        make_edit_records([1000, 19_000]),
    )
    assert updates_df.select("window_end").distinct().count() == 60


def test_late_edit_rewrites_alerts_only_for_affected_user(spark, tmp_path):
    initial_batch = make_edit_records(range(100, 112)) + make_edit_records(
        range(100, 112), "Bo"
    )
    updates_df = rows_written_by_last_batch(
        EditBurstAlerts(spark, str(tmp_path)), initial_batch, make_edit_records([99])
    )
    assert row_multiset(updates_df) == row_multiset([("Ana", timestamp_at(108), 10)])


def test_late_change_rewrites_peak_only_for_affected_user(spark, tmp_path):
    initial_batch = [
        {"arrival_ts": timestamp_at(seconds), "user": user}
        for seconds in range(0, 9000, 100)
        for user in ("Ana", "Bo")
    ]
    late_batch = [
        {"arrival_ts": timestamp_at(seconds), "user": "Ana"} for seconds in (50, 8000)
    ]
    updates_df = rows_written_by_last_batch(
        UserPeakRates(spark, str(tmp_path)),
        initial_batch,
        late_batch,
        table="change_history",
    )
    assert row_multiset(updates_df.select("user", "peak")) == row_multiset([("Ana", 4)])


def test_late_change_rewrites_only_affected_spikes(spark, tmp_path):
    burst_seconds = [0, *[4000] * 9, *[9000] * 9]
    updates_df = rows_written_by_last_batch(
        RateSpikes(spark, str(tmp_path)),
        make_edit_records(burst_seconds) + make_edit_records(burst_seconds, wiki="bb"),
        make_edit_records([3000, 20_000]),
    )
    assert row_multiset(updates_df) == row_multiset([("aa", timestamp_at(3960), 9, 1)])
