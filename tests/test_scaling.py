"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changetide.analytics.pages import version_history
from changetide.functions.times import timestamp_literal
from changetide.maintenance.history import merge_history
from changetide.models import topics
from changetide.operators import pagerank
from changetide.operators.changes import counted_changes
from changetide.operators.counts import sliding_counts
from changetide.operators.graphs import shortest_paths
from changetide.operators.joins import BROADCAST_ROWS_SETTING, lookup_join, skew_join
from changetide.operators.ordered import (
    offset_block,
    with_neighbours,
    with_running_aggregates,
    with_trailing_sum,
)
from changetide.plans.catalog import PLANS
from changetide.sources.tables import LOG_TASKS_SETTING, read_table
from changetide.streaming.windows import TrendingPages
from changetide.workspace import ScratchSpace
from tests.support import (
    timestamp_at,
    with_read_counter,
    make_df,
    make_record,
    settings,
    make_table_df,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_counting_reads_two_columns_and_parses_valid_payload_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        sliding_counts(
            counted_changes(read_table(spark, sample_dir, "change_log")), "arrival_ts"
        )
    )
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan
    second_parse, first_parse = re.findall(r"from_json\(.*", plan)
    assert (
        plan.count("from_json(") == 2
        and "CASE WHEN (isnotnull" in second_parse
        and "comment" not in first_parse
    )
    assert plan.index("Expand") < plan.index("partial_count")


def test_top_editors_uses_predicate_pushdown_schema_pruning_and_window_group_limit(
    spark, sample_dir, plan_of
):
    plan = plan_of(PLANS["top_editors"](spark, sample_dir), "formatted")
    assert (
        "In(type, [edit,new])" in plan
        and "revision:struct<new:bigint>" in plan
        and "comment" not in plan
    )
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_streaming_summary_supports_data_skipping_by_pane(spark, tmp_path, plan_of):
    job = TrendingPages(spark, str(tmp_path))
    edit = {"bot": False, "type": "edit", "wiki": "aa", "title": "A"}
    for batch_id in range(2):
        job.apply(
            job.prepare(make_table_df(spark, [make_record(edit, 1000 * batch_id)])),
            batch_id,
        )
    plan = plan_of(
        job.totals_between(
            job.summary.read(), timestamp_literal(0), timestamp_literal(0, 10)
        ),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(pane.*LessThan\(pane", plan)
    files = list((tmp_path / "summary").rglob("*.parquet"))
    assert files and all(
        pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
        for file in files
    )


@pytest.mark.parametrize(
    "name", ["consumer_lag", "wiki_editor_overlap", "activity_rollup"]
)
def test_plans_avoid_cartesian_products_and_forced_broadcasts(
    spark, sample_dir, plan_of, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not re.search(
            "Cartesian|Broadcast", plan_of(PLANS[name](spark, sample_dir))
        )


def test_size_estimates_do_not_compound_over_iterations(spark, plan_of):
    paths_df = shortest_paths(
        spark.range(8).selectExpr("id AS source", "id + 1 AS target")
    )
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", plan_of(paths_df, "cost"))


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_conf):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        assert len(aggregated_df.collect()) == 40_001
        assert "skew=true" in plan_of(aggregated_df)


@pytest.mark.parametrize(
    "step",
    [
        lambda df: with_neighbours(df, ["key"], ["id"], offset_block("id")),
        lambda df: with_running_aggregates(
            df, ["key"], ["id"], offset_block("id"), total=(F.sum, "id")
        ),
        lambda df: with_trailing_sum(df, ["key"], "time", "id", 60, "recent"),
    ],
    ids=["neighbours", "running", "trailing"],
)
def test_single_key_is_distributed_across_partitions(spark, step):
    df = spark.range(0, 10**7, 500).selectExpr(
        "id div 10000000 AS key", "id", "timestamp_seconds(id) AS time"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partition_stats = (
            step(df)
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max(F.hash("*")))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 20_000 / 4


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_change_log_is_repartitioned_only_when_configured(
    spark, test_data, plan_of, scale
):
    assert "Exchange" not in plan_of(
        read_table(spark, str(test_data / scale), "change_log")
    )
    with settings(spark, {LOG_TASKS_SETTING: 5}):
        assert "RoundRobinPartitioning(5)" in plan_of(
            read_table(spark, str(test_data / scale), "change_log")
        )


def test_version_history_limits_exchanges_and_windows(spark, sample_dir, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(version_history(read_table(spark, sample_dir, "change_history")))
    assert (
        plan.count("Exchange ") <= 6
        and plan.count("Window [") == 2
        and "comment" not in plan
    )


def test_merge_history_reads_log_once(spark, tmp_path):
    log_df, read_counter = with_read_counter(
        make_table_df(
            spark,
            [make_record({"meta": {"id": event_id}}) for event_id in ("a", "a", None)],
        )
    )
    merged_df = merge_history(
        make_table_df(spark, [], "change_history"),
        log_df,
        f"{tmp_path}/merged",
        f"{tmp_path}/aside",
    )
    assert (merged_df.count(), read_counter.value) == (1, 3)


def test_shortest_paths_writes_each_path_once(spark):
    row_counts = []
    original_store = ScratchSpace.store

    def store_and_count(scratch, df):
        row_counts.append((stored_df := original_store(scratch, df)).count())
        return stored_df

    with mock.patch.object(ScratchSpace, "store", store_and_count):
        paths_df = shortest_paths(
            spark.range(8).selectExpr("id AS source", "(id + 1) % 8 AS target")
        )
    assert sum(row_counts) == paths_df.count() == 56


def test_page_rank_does_not_reshuffle_cached_edges(spark):
    plans = []
    original_materialize = pagerank.materialize_measuring

    def capture_plan(df, **aggregates):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, **aggregates)

    nodes_df = spark.range(3).toDF("node")
    edges_df = make_df(spark, "source bigint, target bigint", [(0, 1), (0, 2)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with mock.patch.object(pagerank, "materialize_measuring", capture_plan):
            pagerank.page_rank(nodes_df, edges_df)
    assert (
        len(
            re.findall(
                r"ShuffledHashJoin.*\n(?:.*Filter.*\n)?.*InMemoryTableScan", plans[0]
            )
        )
        == 8
    )


def test_lda_partition_count_scales_with_word_count(spark):
    rows = [
        {
            "arrival_ts": timestamp_at(0),
            "type": "edit",
            "wiki": str(wiki),
            "comment": "two words",
        }
        for wiki in range(99)
    ]
    with mock.patch.object(topics, "_WORDS_PER_TASK", 2), mock.patch.object(
        topics, "LDA"
    ) as mock_lda:
        mock_lda().fit.side_effect = StopIteration
        with pytest.raises(StopIteration):
            topics.summary_topics(make_table_df(spark, rows, "change_history"))
    assert mock_lda().fit.call_args.args[0].rdd.getNumPartitions() >= 99


@pytest.mark.parametrize("limit, broadcast", [(10, True), (9, False)])
def test_lookup_join_respects_broadcast_row_limit(spark, plan_of, limit, broadcast):
    with settings(
        spark,
        {BROADCAST_ROWS_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        joined_df = lookup_join(spark.range(100), spark.range(10), ["id"])
        assert ("Broadcast" in plan_of(joined_df), joined_df.count()) == (broadcast, 10)
