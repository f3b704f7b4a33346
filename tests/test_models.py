"""Tests for model quality on holdout data and for data leakage from the holdout period."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, product
from random import Random

import numpy as np
import pytest

from changetide.models.clusters import cluster_editors
from changetide.models.edit_scores import score_bots, score_revert_risk
from changetide.models.forecast import forecast_traffic
from changetide.models.recommendations import recommend_pages
from changetide.models.topics import summary_topics
from changetide.sources.tables import read_table
from tests import awkward
from tests.support import (
    timestamp_at,
    row_multiset,
    collect_rows,
    run_sql,
    make_table_df,
)

DAY = 86_400
HOLDOUT_CONDITION = (
    "arrival_ts::DATE > (SELECT max(arrival_ts)::DATE - 7 FROM change_history)"
)


@pytest.fixture(scope="module")
def larger_dir(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def history(spark, larger_dir):
    return read_table(spark, larger_dir, "change_history")


def make_history_df(spark, rows):
    return make_table_df(spark, rows, "change_history")


def area_under_roc(rows, label_col):
    positive, negative = (
        np.array([row["score"] for row in rows if row[label_col] == label])
        for label in (True, False)
    )
    return np.mean(np.sign(positive[:, None] - negative) + 1) / 2


def test_bot_classifier_has_high_holdout_auc(history, larger_dir):
    scored = score_bots(history)
    sql = f"""SELECT meta.id, arrival_ts, bot FROM change_history
              WHERE type IN ('edit', 'new') AND bot IS NOT NULL AND {HOLDOUT_CONDITION}"""
    assert row_multiset(scored.rows.drop("score")) == row_multiset(
        run_sql(larger_dir, sql)
    )
    rows = collect_rows(scored.rows)
    assert scored.quality["area_under_roc"] == pytest.approx(
        area_under_roc(rows, "bot"), abs=0.002
    )
    assert scored.quality["area_under_roc"] > 0.9 and all(
        0 <= row["score"] <= 1 for row in rows
    )


def test_bot_scores_are_independent_of_users_and_holdout_labels(spark):
    rows = awkward.tables()["change_history"]
    modified_rows = [row | {"user": "Same"} for row in rows]
    for row in modified_rows:
        if row["arrival_ts"] >= timestamp_at(13 * DAY) and row.get("bot") is not None:
            row["bot"] = not row["bot"]
    results = (
        score_bots(make_history_df(spark, dataset)).rows.collect()
        for dataset in (rows, modified_rows)
    )
    before, after = (sorted(row.score for row in result) for result in results)
    assert before and before == pytest.approx(after, abs=1e-6)


def test_scores_are_constant_for_single_class_training_data(spark):
    rows = [
        {
            "arrival_ts": timestamp_at(day * DAY),
            "type": "edit",
            "bot": day == 9,
            "comment": str(day),
        }
        for day in (0, 1, 8, 9)
    ]
    scores = row_multiset(score_bots(make_history_df(spark, rows)).rows.select("score"))
    assert list(scores.values()) == [2]


REVERT_LABELS_SQL = f"""
WITH edits AS (SELECT * FROM change_history WHERE type = 'edit' AND wiki || title || "user" IS NOT NULL
               AND revision.new + revision.old + length.new + length.old IS NOT NULL)
SELECT wiki, a.revision.new, arrival_ts, EXISTS (
    SELECT 1 FROM edits AS b WHERE (b.wiki, b.title) = (a.wiki, a.title) AND b.user <> a.user
    AND b.revision.old = a.revision.new AND b.length.new = a.length.old AND b.length.new <> a.length.new)
FROM edits AS a WHERE {HOLDOUT_CONDITION}"""


def test_revert_risk_has_high_holdout_auc(history, larger_dir):
    scored = score_revert_risk(history)
    assert row_multiset(scored.rows.drop("score")) == row_multiset(
        run_sql(larger_dir, REVERT_LABELS_SQL)
    )
    assert area_under_roc(collect_rows(scored.rows), "reverted") > 0.75


def test_revert_risk_ignores_future_events(spark, awkward_dir):
    rows = awkward.tables()["change_history"]
    scored_df = score_revert_risk(make_history_df(spark, rows)).rows
    assert row_multiset(scored_df.drop("score")) == row_multiset(
        run_sql(awkward_dir, REVERT_LABELS_SQL)
    )
    future_rows = [
        row | {"arrival_ts": timestamp_at(20 * DAY - 1), "user": "Undoer"}
        for row in rows
    ]
    rescored_rows = collect_rows(
        score_revert_risk(make_history_df(spark, rows + future_rows)).rows
    )
    earlier_scores = sorted(
        row["score"]
        for row in rescored_rows
        if row["arrival_ts"] < timestamp_at(20 * DAY - 1)
    )
    assert earlier_scores == pytest.approx(
        sorted(row.score for row in scored_df.collect()), abs=1e-6
    )


def test_editor_clusters_converge_with_low_unexplained_variance(history, larger_dir):
    clustered = cluster_editors(history)
    share_conditions = ["minor", "type = 'new'", "type = 'log'", "namespace = 1"]
    sql = f"""SELECT "user", count(*), {", ".join(f"count(*) FILTER ({condition}) / count(*)" for condition in share_conditions)}
              FROM change_history WHERE NOT bot AND "user" IS NOT NULL GROUP BY ALL"""
    assert row_multiset(clustered.rows.drop("cluster")) == row_multiset(
        run_sql(larger_dir, sql)
    )
    matrix = np.array([row[1:] for row in clustered.rows.collect()])
    features, labels = np.column_stack([np.log(matrix[:, 0]), matrix[:, 1:5]]), matrix[
        :, 5
    ].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) > 0.98
    unexplained = (
        squared_distances[np.arange(len(features)), labels].sum() / (features**2).sum()
    )
    assert unexplained < 0.45 and clustered.quality[
        "unexplained_variance"
    ] == pytest.approx(unexplained, abs=0.01)


@pytest.mark.parametrize(
    "minor_flags, clusters", [([False] * 4, 1), ([False, False, True, True], 2)]
)
def test_editors_with_equal_features_share_a_cluster(spark, minor_flags, clusters):
    rows = [
        {"arrival_ts": timestamp_at(0), "bot": False, "user": str(n), "minor": minor}
        for n, minor in enumerate(minor_flags)
    ]
    assignments = row_multiset(
        cluster_editors(make_history_df(spark, rows)).rows.select(
            "minor_share", "cluster"
        )
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == clusters


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(history, larger_dir):
    forecast = forecast_traffic(history)
    sql = "SELECT wiki, date_trunc('hour', arrival_ts) FROM change_history"
    counts = row_multiset(run_sql(larger_dir, sql))
    rows = list(row_multiset(forecast.rows))
    test_start = max(hour for _, hour in counts).replace(hour=0) - timedelta(days=7)
    wikis = {wiki for wiki, hour in counts if wiki is not None and hour < test_start}
    grid = [
        (wiki, test_start + timedelta(hours=hour))
        for wiki in wikis
        for hour in range(168)
    ]
    assert row_multiset([row[:3] for row in rows]) == row_multiset(
        [(*key, counts[key]) for key in grid]
    )
    model_sse = sum((predicted - actual) ** 2 for _, _, actual, predicted in rows)
    naive_sse = sum(
        (counts[wiki, hour - timedelta(days=7)] - actual) ** 2
        for wiki, hour, actual, _ in rows
    )
    assert forecast.quality["squared_error_of_week_before"] == naive_sse
    assert (
        model_sse < 0.6 * naive_sse
        and model_sse < forecast.quality["squared_error_of_mean"]
    )
    assert min(row[3] for row in rows) >= 0


def test_forecast_is_independent_of_holdout_week(spark):
    rows = awkward.tables()["change_history"]
    rows_with_spike = rows + [
        {"arrival_ts": timestamp_at(12 * DAY + 60 * n), "wiki": wiki}
        for n in range(500)
        for wiki in ("aa", "zz")
    ]
    before, after = (
        row_multiset(forecast_traffic(make_history_df(spark, r)).rows.drop("actual"))
        for r in (rows, rows_with_spike)
    )
    assert before and before == after


@pytest.mark.parametrize(
    "oddities", [[-(10**5)], [100] * 5000], ids=["stray old row", "replay"]
)
def test_forecast_is_robust_to_outliers(spark, oddities):
    rows = [
        {"arrival_ts": timestamp_at(1800 * half_hour), "wiki": "aa"}
        for half_hour in [*oddities, *range(29 * 48)]
    ]
    forecasts = [
        row.forecast
        for row in forecast_traffic(make_history_df(spark, rows)).rows.collect()
    ]
    assert forecasts == pytest.approx([2] * 168, rel=0.2)


def get_articles_by_user(data_dir):
    """Return the articles each user edited in the training period and in the holdout week."""
    sql = f"""SELECT {HOLDOUT_CONDITION}, "user", wiki, title FROM change_history
              WHERE NOT bot AND namespace = 0 AND type IN ('edit', 'new') AND "user" || wiki || title IS NOT NULL"""
    splits = defaultdict(set), defaultdict(set)
    for is_holdout, user, *page in row_multiset(run_sql(data_dir, sql)):
        splits[is_holdout][user].add(tuple(page))
    return splits


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_recommendations_are_complete_rankings_of_unseen_pages(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training, holdout = get_articles_by_user(data_dir)
    editor_counts = Counter(page for pages in training.values() for page in pages)
    result = recommend_pages(read_table(spark, data_dir, "change_history"))
    rankings = defaultdict(dict)
    for user, rank, *page in result.rows.collect():
        rankings[user][tuple(page)] = rank
    assert rankings.keys() <= training.keys()
    for user, seen_pages in training.items():
        assert sorted(rankings[user].values()) == list(
            range(1, min(10, len(editor_counts) - len(seen_pages)) + 1)
        )
        assert all(
            page in editor_counts and page not in seen_pages for page in rankings[user]
        )

    popular_pages = sorted(editor_counts, key=lambda page: (-editor_counts[page], page))
    returning_users = training.keys() & holdout.keys()
    baseline = {
        user: [page for page in popular_pages if page not in training[user]][:10]
        for user in returning_users
    }
    hits, baseline_hits = (
        sum(bool(holdout[user] & set(recs[user])) for user in returning_users)
        for recs in (rankings, baseline)
    )
    assert result.quality == {"hits": hits, "hits_of_popularity": baseline_hits}
    assert len(returning_users) < 200 or hits > 2 * baseline_hits


def test_topic_model_recovers_synthetic_topics(spark):
    rng = Random(12)
    words_by_wiki = {
        "birds": "wren finch heron swift crane robin",
        "камни": "гранит базальт мрамор сланец кварц яшма",
    }
    edit = {"arrival_ts": timestamp_at(0), "type": "edit"}
    rows = [
        edit
        | {"wiki": wiki, "comment": " ".join(rng.choices(words.split(), k=8)).upper()}
        for wiki, words in words_by_wiki.items()
        for _ in range(150)
    ]
    rows += [
        edit | {"wiki": "mute", "comment": comment} for comment in (None, "", "12 !")
    ]
    result = summary_topics(make_history_df(spark, rows), topics=2)
    dominant_topics = result.rows.filter("share > 0.8").collect()
    assert {
        row.wiki: (set(row.top_words.split()), row.summaries) for row in dominant_topics
    } == {wiki: (set(words.split()), 150) for wiki, words in words_by_wiki.items()}
    assert result.rows.count() == 4 and result.quality["focus"] > 0.8


def test_topics_cover_all_summaries_with_large_vocabulary(spark):
    vocabulary = ("".join(letters) for letters in product("abcdefgh", repeat=5))
    edit = {"arrival_ts": timestamp_at(0), "type": "edit"}
    rows = [
        edit | {"wiki": "large", "comment": " ".join([*islice(vocabulary, 60)] * 2)}
        for _ in range(400)
    ]
    rows += [edit | {"wiki": "small", "comment": next(vocabulary)} for _ in range(50)]
    topics_df = summary_topics(make_history_df(spark, rows), topics=3, passes=2).rows
    assert row_multiset(topics_df.groupBy("wiki").sum("summaries")) == row_multiset(
        [("large", 400), ("small", 50)]
    )
