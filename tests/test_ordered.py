"""Compare block-wise ordered operators with plain Python reference implementations on skewed data."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from changetide.analytics.bursts import throttle_events
from changetide.analytics.followups import page_followups
from changetide.operators.joins import range_join
from changetide.operators.ordered import (
    with_neighbours,
    with_row_number,
    with_running_aggregates,
    with_trailing_sum,
)
from tests.support import timestamp_at, row_multiset, make_df, settings

MANY_TASKS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 40,
}


@pytest.fixture(scope="module")
def series():
    """Return sorted (position, value) pairs for each key, with unique positions per key."""
    rng = Random(5)
    sizes = {"hot": 400, "few": 7, "one": 1, None: 20}
    return {
        key: [
            (position, rng.randrange(-9, 10))
            for position in sorted(rng.sample(range(-300, 300), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [
        (key, position, timestamp_at(position), value)
        for key, points in series.items()
        for position, value in points
    ]
    return make_df(
        spark,
        "key string, position bigint, time timestamp, value bigint",
        records[::-1],
    )


@pytest.mark.parametrize("block_bits", [0, 4, 20])
def test_neighbours_are_found_across_blocks(rows, series, block_bits):
    expected = [
        (key, point[0], prev_point, next_point)
        for key, points in series.items()
        for prev_point, point, next_point in zip(
            [None, *points], points, [*points[1:], None]
        )
    ]
    result_df = with_neighbours(
        rows,
        ["key"],
        ["position"],
        F.shiftright("position", block_bits),
        carry=["value"],
    )
    assert row_multiset(
        result_df.select("key", "position", "previous", "next")
    ) == row_multiset(expected)


@pytest.mark.parametrize("block_bits", [0, 4, 20])
def test_running_aggregates_accumulate_across_blocks(rows, series, block_bits):
    expected = []
    for key, points in series.items():
        for position, _ in points:
            values = [
                value for other_position, value in points if other_position <= position
            ]
            expected.append((key, position, sum(values), max(values)))
    block = F.shiftright("position", block_bits)
    result_df = with_running_aggregates(
        rows,
        ["key"],
        ["position"],
        block,
        total=(F.sum, "value"),
        peak=(F.max, "value"),
    )
    assert row_multiset(
        result_df.select("key", "position", "total", "peak")
    ) == row_multiset(expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark, rows, series):
    expected = [
        (key, point[0], number)
        for key, points in series.items()
        for number, point in enumerate(points, 1)
    ]
    with settings(spark, MANY_TASKS):
        result_df = with_row_number(rows, ["key"], ["position"], "number")
    assert row_multiset(result_df.select("key", "position", "number")) == row_multiset(
        expected
    )


def test_trailing_sums_exclude_window_start_and_include_ties(rows, series):
    expected = [
        (
            key,
            position,
            2
            * sum(
                value
                for other_position, value in points
                if position - 7 < other_position <= position
            ),
        )
        for key, points in series.items()
        for position, _ in points
    ]
    result_df = with_trailing_sum(
        rows.union(rows), ["key"], "time", "value", 7, "recent"
    )
    assert row_multiset(result_df.select("key", "position", "recent")) == row_multiset(
        expected * 2
    )


def test_throttle_events_matches_sequential_scan(spark, rows, series):
    expected = []
    for key in series.keys() - {None}:
        last_emitted = None
        for position, _ in series[key]:
            if last_emitted is None or position - last_emitted >= 6:
                last_emitted = position
                expected.append((key, position))
    with settings(spark, MANY_TASKS):
        throttled_df = throttle_events(
            rows.filter("key IS NOT NULL"), ["key"], "time", 6
        )
    assert row_multiset(throttled_df.select("key", "position")) == row_multiset(
        expected
    )


@pytest.mark.parametrize("crowded_above", [0, 8, 1000])
def test_followups_match_for_join_and_sweep_strategies(spark, crowded_above):
    rng = Random(6)

    def generate_changes(count):
        titles = ["hot"] * 12 + ["a", "b", "c"]
        arrival_seconds = [
            rng.randrange(-20, 20) * 600 + rng.choice([0, 0, 1e-6, 30])
            for _ in range(count)
        ]
        return [
            (
                "w",
                rng.choice(titles),
                rng.choice("xxxyz"),
                rng.randrange(9),
                timestamp_at(s),
            )
            for s in arrival_seconds
        ]

    creations = generate_changes(90)
    edits = generate_changes(160)
    expected = []
    for wiki, title, creator, _, created_at in creations:
        followups = defaultdict(list)
        for _, edit_title, user, revision, edited_at in edits:
            if (
                edit_title == title
                and user != creator
                and 0 <= (edited_at - created_at).total_seconds() <= 3600
            ):
                followups[revision].append(edited_at)
        expected.append(
            (
                wiki,
                title,
                creator,
                created_at,
                len(followups),
                min(map(min, followups.values()), default=None),
            )
        )
    schema = (
        "wiki string, title string, user string, revision bigint, arrival_ts timestamp"
    )
    result_df = page_followups(
        make_df(spark, schema, creations), make_df(spark, schema, edits), crowded_above
    )
    assert row_multiset(result_df.drop("revision")) == row_multiset(expected)


def test_range_join_matches_nested_loop_join(spark):
    rng = Random(14)
    bounds = [
        -(2**63),
        2**63 - 1,
        *(
            rng.randrange(-(2**bits), 2**bits)
            for bits in range(1, 63)
            for _ in range(2)
        ),
    ]
    ranges = [("key", *sorted(rng.sample(bounds, 2))) for _ in range(150)] + [
        ("key", bound, None) for bound in bounds[:9]
    ]
    points_df = make_df(
        spark,
        "key string, id bigint",
        [("key", point) for point in bounds] + [("other", 0)],
    )
    joined_df = range_join(
        points_df,
        make_df(spark, "key string, after bigint, through bigint", ranges),
        ["key"],
        "id",
    )
    expected = [
        (point, lo, hi)
        for point in bounds
        for _, lo, hi in ranges
        if lo < point and (hi is None or point <= hi)
    ]
    assert row_multiset(joined_df.select("id", "after", "through")) == row_multiset(
        expected
    )
