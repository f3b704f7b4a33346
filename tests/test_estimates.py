"""Test sketch-based estimates against exact counts, with enough distinct values to saturate the sketches."""

from datetime import date, timedelta

import pytest

from changetide.analytics.activity import active_editors, daily_editor_sketches
from changetide.analytics.pages import heavy_hitters
from changetide.plans.activity import weekly_active_editors
from changetide.plans.live import rolling_distinct_editors
from changetide.plans.shared_sql import parsed_log_ctes, explode_windows
from tests.support import row_multiset, run_sql


@pytest.fixture(params=["larger", "awkward"])
def data_dir(request, test_data, awkward_dir):
    return str(test_data / "sf0.1") if request.param == "larger" else awkward_dir


def index_by_first_two_columns(result):
    return {row[:2]: row[2:] for row in row_multiset(result)}


def test_rolling_distinct_editors(spark, data_dir):
    sql = f"""WITH {parsed_log_ctes()} SELECT window_start, window_end, count(*), count(DISTINCT "user")
              FROM {explode_windows("changes", "arrival_ts")} WHERE NOT bot AND "user" IS NOT NULL GROUP BY ALL"""
    exact_counts = index_by_first_two_columns(run_sql(data_dir, sql))
    expected = {
        window: (changes, pytest.approx(editors, rel=0.03))
        for window, (changes, editors) in exact_counts.items()
    }
    assert (
        index_by_first_two_columns(rolling_distinct_editors(spark, data_dir))
        == expected
    )


def test_weekly_active_editors(spark, data_dir):
    sql = """WITH active AS (SELECT DISTINCT wiki, arrival_ts::DATE AS day, "user" FROM change_history
                             WHERE NOT bot AND wiki IS NOT NULL AND "user" IS NOT NULL)
             SELECT d.wiki, d.day, count(*) FILTER (a.day = d.day), count(DISTINCT a.user)
             FROM (SELECT DISTINCT wiki, day FROM active) AS d
             JOIN active AS a ON a.wiki = d.wiki AND d.day - a.day BETWEEN 0 AND 6 GROUP BY ALL"""
    expected = {
        key: pytest.approx(counts, rel=0.03)
        for key, counts in index_by_first_two_columns(run_sql(data_dir, sql)).items()
    }
    assert (
        index_by_first_two_columns(weekly_active_editors(spark, data_dir)) == expected
    )


def test_saturated_sketches_count_returning_editors_once(spark):
    changes_df = spark.range(450_000).selectExpr(
        "timestamp_seconds(id div 50000 * 86400) AS arrival_ts",
        "false AS bot",
        "'w' AS wiki",
        "string(id % 50000 + id div 50000 * 10000) AS user",
    )
    expected = {
        ("w", date(1970, 1, 1) + timedelta(day)): pytest.approx(
            (50_000, 50_000 + 10_000 * min(day, 6)), rel=0.03
        )
        for day in range(9)
    }
    assert (
        index_by_first_two_columns(active_editors(daily_editor_sketches(changes_df)))
        == expected
    )


def assert_heavy_hitters(result, exact_counts, total):
    estimates = index_by_first_two_columns(result)
    assert (
        estimates
        and {page for page, count in exact_counts.items() if count >= 0.002 * total}
        <= estimates.keys()
    )
    for page, metrics in estimates.items():
        assert exact_counts[page] >= 0.001 * total
        assert metrics == (pytest.approx(exact_counts[page], abs=0.0005 * total), total)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    changes_df = spark.range(400_000).selectExpr(
        "'w' AS wiki",
        "if(id % 4 = 0, 'popular ' || int(sqrt(id div 4 % 10000)), string(id)) AS title",
    )
    exact_counts = {("w", f"popular {i}"): 10 * (2 * i + 1) for i in range(100)}
    assert_heavy_hitters(heavy_hitters(changes_df), exact_counts, 400_000)
