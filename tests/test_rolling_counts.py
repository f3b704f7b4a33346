"""Tests for window arithmetic and for the output and timing of the rolling count jobs."""

from collections import Counter
from random import Random

import pytest

from changetide.functions.times import to_seconds
from changetide.operators.counts import (
    SlidingWindows,
    batch_counts,
    count_by,
    merge_counts,
    message_totals,
    sliding_counts,
    with_batch,
)
from tests.support import (
    START,
    timestamp_at,
    row_multiset,
    make_df,
    make_record,
    collect_rows,
    make_table_df,
)

EDIT = {"bot": False, "type": "edit"}
HALF_MINUTE = SlidingWindows(length=30, slide=10)


def counts_by_window_end(counts_df):
    """Return sorted (window end in seconds since START, count) pairs."""
    return sorted(
        ((row["window_end"] - START).total_seconds(), row["count"])
        for row in collect_rows(counts_df)
    )


def test_window_end_is_exclusive(spark):
    edits_df = make_df(
        spark,
        "time timestamp, type string",
        [(timestamp_at(seconds), "edit") for seconds in (0, 9, 10, 300)],
    )
    expected = {end: 3 if end <= 300 else 1 for end in range(10, 601, 10)} | {
        10: 2,
        310: 2,
    }
    assert counts_by_window_end(sliding_counts(edits_df, "time")) == sorted(
        expected.items()
    )


def test_pane_aggregation_matches_naive_window_counts(spark):
    rng = Random(3)
    rows = [(rng.uniform(-200, 200), rng.choice("ab")) for _ in range(300)]
    expected = Counter(
        (timestamp_at(start), timestamp_at(start + 60), key)
        for seconds, key in rows
        for start in range(-300, 300, 15)
        if start <= seconds < start + 60
    )
    events_df = make_df(
        spark,
        "time timestamp, wiki string",
        [(timestamp_at(seconds), key) for seconds, key in rows],
    )
    counts_df = sliding_counts(
        events_df, "time", key="wiki", length="1 minute", slide="15 seconds"
    )
    assert row_multiset(counts_df) == row_multiset(
        [(*window, count) for window, count in expected.items()]
    )
    assert row_multiset(
        merge_counts(batch_counts(events_df, "time", key="wiki"), ["wiki"])
    ) == row_multiset(count_by(events_df, "wiki"))


def test_rejects_invalid_durations():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(length=25, slide=10)
    with pytest.raises(ValueError, match="duration"):
        to_seconds("soon")


def test_message_totals_accumulate_across_days(spark):
    log_df = make_table_df(
        spark,
        [make_record(None, 0)] * 3
        + [make_record("x", 7)] * 2
        + [make_record("x", 200_000)] * 4,
    )
    assert row_multiset(
        message_totals(with_batch(log_df), "batch_start", every=4)
    ) == row_multiset(
        [
            (timestamp_at(0), 3, 3, 0),
            (timestamp_at(5), 2, 5, 1),
            (timestamp_at(200_000), 4, 9, 2),
        ]
    )
