"""Tests that sink tables stay consistent when writes fail or are retried."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from changetide.operators.counts import merge_counts
from changetide.sinks.results import (
    JDBC_URL_SETTING,
    STORE_FOLDER_SETTING,
    get_append_table,
    get_keyed_table,
    create_session_store,
)
from changetide.sinks.tables import append_batch, read_batches, replace_partitions
from changetide.sinks.upserts import UpsertTable
from changetide.workspace import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    materialize,
    new_folder_path,
    get_shared_folder,
)
from tests.support import timestamp_at, row_multiset, make_df, settings

COLUMNS = "time timestamp, name string, count bigint"
KEYS = ("time", "name")


def test_append_creates_table_and_preserves_values(spark, store):
    table = get_append_table(spark, store, "things", COLUMNS)
    assert table.read().collect() == []
    rows = [
        (timestamp_at(0.000001), "\U0001f642 ", 2**62),
        (timestamp_at(-(10**8)), "x" * 40_000, 0),
        (None, None, None),
    ]
    for _ in range(2):
        table.append(make_df(spark, COLUMNS, rows))
    assert row_multiset(table.read()) == row_multiset(rows * 2)


def test_upsert_keys_are_case_and_whitespace_sensitive(spark, store):
    table = get_keyed_table(spark, store, "things", COLUMNS, KEYS)
    table.upsert(
        make_df(
            spark,
            COLUMNS,
            [(timestamp_at(0), name, 1) for name in ("edit", "edit ", "Edit", "")],
        ),
        0,
    )
    for _ in range(2):
        table.upsert(
            make_df(
                spark,
                COLUMNS,
                [(timestamp_at(0), "edit", 5), (timestamp_at(1), "edit", 6)],
            ),
            1,
        )
    unchanged_rows = [(timestamp_at(0), name, 1) for name in ("edit ", "Edit", "")]
    assert row_multiset(table.read()) == row_multiset(
        [*unchanged_rows, (timestamp_at(0), "edit", 5), (timestamp_at(1), "edit", 6)]
    )


def test_replace_span_overwrites_only_rows_in_range(spark, store):
    table = get_keyed_table(spark, store, "things", COLUMNS, KEYS)
    table.upsert(
        make_df(
            spark, COLUMNS, [(timestamp_at(seconds), "old", 1) for seconds in range(5)]
        ),
        0,
    )
    table.replace_span(
        make_df(
            spark, COLUMNS, [(timestamp_at(1), "new", 2), (timestamp_at(3), "old", 2)]
        ),
        "time",
    )
    table.replace_span(make_df(spark, COLUMNS, []), "time")
    assert row_multiset(table.read()) == row_multiset(
        [
            (timestamp_at(0), "old", 1),
            (timestamp_at(1), "new", 2),
            (timestamp_at(3), "old", 2),
            (timestamp_at(4), "old", 1),
        ]
    )


def test_batch_compaction_preserves_read_results(spark, tmp_path):
    latest_table = UpsertTable(
        spark, str(tmp_path / "newest"), "name string, count bigint", ["name"], fold=2
    )
    totals_table = UpsertTable(
        spark,
        str(tmp_path / "summed"),
        "name string, count bigint",
        ["name"],
        lambda df: merge_counts(df, ["name"]),
        2,
    )
    assert (latest_table.last_batch(), latest_table.read().collect()) == (-1, [])
    for batch_id in range(7):
        batch_df = make_df(
            spark,
            "name string, count bigint",
            [("each", batch_id), (f"only {batch_id}", 1)],
        )
        latest_table.upsert(
            batch_df,
            batch_id,
            replacing=latest_table.read().filter(
                F.col("name") == f"only {batch_id - 2}"
            ),
        )
        totals_table.upsert(batch_df.filter("name = 'each'"), batch_id)
        assert latest_table.last_batch() == batch_id
    assert row_multiset(latest_table.read()) == row_multiset(
        [("each", 6), ("only 5", 1), ("only 6", 1)]
    )
    assert row_multiset(latest_table.read(through=2)) == row_multiset(
        [("each", 2), ("only 1", 1), ("only 2", 1)]
    )
    assert row_multiset(totals_table.read()) == row_multiset([("each", 21)])
    folders = {Path(file).parent.name for file in totals_table.read().inputFiles()}
    assert folders == {"batches-0-3", "batches-4-5", "batches-6-6"}
    with pytest.raises(ValueError, match="checkpoint"):
        totals_table.upsert(batch_df, 0)


def test_compacted_batches_are_deleted_and_retries_are_idempotent(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "count bigint",
        [],
        lambda df: merge_counts(df, []),
        fold=2,
        retain=1,
    )
    for batch_id in range(10):
        for _ in range(2):
            table.upsert(make_df(spark, "count bigint", [(1,)]), batch_id)
    assert [row_multiset(table.read(as_of_batch)) for as_of_batch in (8, 9)] == [
        row_multiset([(9,)]),
        row_multiset([(10,)]),
    ]
    assert {folder.name.removeprefix("batches-") for folder in tmp_path.iterdir()} == {
        "0-7",
        "8-8",
        "9-9",
        "8-9",
    }
    with pytest.raises(ValueError, match="after batch 2"):
        table.read(2)


def test_cleanup_preserves_folders_from_previous_runs(spark, tmp_path):
    for batch_id in range(4):
        table = UpsertTable(
            spark, str(tmp_path), "count bigint", ["count"], fold=2, retain=1
        )
        table.upsert(make_df(spark, "count bigint", [(1,)]), batch_id)
    assert len(list(tmp_path.iterdir())) == 7


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        tables = [scratch.store(spark.range(3)) for _ in range(2)]
        assert scratch.together(tables).count() == 6
        folders = [
            Path(urlparse(table.inputFiles()[0]).path).parent for table in tables
        ]
        scratch.release(tables[0])
        assert [folder.exists() for folder in folders] == [False, True]
    assert not folders[1].parent.exists()


def test_upsert_rejects_table_created_by_append(spark, database):
    df = make_df(spark, COLUMNS, [(timestamp_at(0), "a", 1)])
    get_append_table(spark, database, "things", COLUMNS).append(df)
    with pytest.raises(ValueError, match="made by appending"):
        get_keyed_table(spark, database, "things", COLUMNS, KEYS).upsert(df)


def test_append_batch_is_atomic_and_idempotent(spark, tmp_path):
    df = spark.range(8, numPartitions=4)
    with pytest.raises(Exception, match="made up"):
        append_batch(
            df.filter("id < 7 OR raise_error('failure made up for the test') IS NULL"),
            str(tmp_path),
            0,
        )
    assert read_batches(spark, str(tmp_path), df.schema).count() == 0 and not list(
        tmp_path.iterdir()
    )
    for _ in range(2):
        append_batch(df, str(tmp_path), 0)
    assert row_multiset(read_batches(spark, str(tmp_path), df.schema)) == row_multiset(
        df
    )


def test_replace_partitions_overwrites_only_partitions_in_input(spark, tmp_path):
    replace_partitions(
        make_df(spark, "day int, n int", [(1, 1), (2, 1)]), str(tmp_path), ["day"]
    )
    result_df = replace_partitions(
        make_df(spark, "day int, n int", [(2, 2), (3, 2)]), str(tmp_path), ["day"]
    )
    assert row_multiset(result_df) == row_multiset([(1, 1), (2, 2), (3, 2)])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    materialize(spark.range(1))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_folder_path(spark, "run").startswith(checkpoint_dir)


def test_cluster_session_never_falls_back_to_local_storage(spark):
    cluster_spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.conf = {}
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_spark)
    cluster_spark.conf = {CHECKPOINT_SETTING: "hdfs:///shared"}
    with pytest.raises(RuntimeError, match=JDBC_URL_SETTING):
        create_session_store(cluster_spark)
    cluster_spark.conf[STORE_FOLDER_SETTING] = "hdfs:///results"
    assert create_session_store(cluster_spark).startswith("hdfs:///results/")
    with settings(spark, {JDBC_URL_SETTING: "jdbc:postgresql://db.invalid/counts"}):
        assert create_session_store(spark).url == "jdbc:postgresql://db.invalid/counts"
