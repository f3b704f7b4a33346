"""Test that maintenance jobs are idempotent and recover from partial runs."""

from unittest import mock

import pytest
from changetide.maintenance.history import merge_history
from changetide.maintenance.warehouse import Warehouse
from changetide.plans.archive import (
    ARCHIVE_BACKFILL_SQL,
    ARCHIVE_REPLAY_SQL,
    warehouse_load,
)
from changetide.schemas import TABLES
from changetide.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    row_multiset,
    make_record,
    make_table_df,
)


def test_repeated_history_merge_inserts_only_new_events(spark, tmp_path):
    history = [
        {"arrival_ts": timestamp_at(9), "meta": {"id": "a"}, "comment": "stored"}
    ] + [{"arrival_ts": timestamp_at(0)}] * 2
    log = [
        make_record({"meta": {"id": event_id}, "comment": "logged"})
        for event_id in ("a", "b", None, "c")
    ]
    paths = str(tmp_path / "merged"), str(tmp_path / "aside")
    for retained_log in (log[:3], log, log[2:]):
        merged_df = merge_history(
            make_table_df(spark, history, "change_history"),
            make_table_df(spark, retained_log),
            *paths
        )
    assert merged_df.columns == ["event_id", "source", *TABLES["change_history"].names]
    assert row_multiset(
        merged_df.select("event_id", "source", "comment")
    ) == row_multiset(
        [("a", "history", "stored"), ("b", "log", "logged"), ("c", "log", "logged")]
    )
    quarantine_df = spark.read.parquet(paths[1]).select("source", "comment", "copies")
    assert row_multiset(quarantine_df) == row_multiset(
        [("history", None, 2), ("log", "logged", 1)]
    )


def test_warehouse_loads_all_valid_changes_with_one_to_one_surrogate_keys(
    spark, awkward_dir
):
    sql = """SELECT arrival_ts, meta.id AS event_id, type,
                    if(arrival_ts::DATE < (SELECT max(arrival_ts)::DATE FROM change_history), 1, 2) AS run,
                    "user", wiki, title, coalesce(family, 'unknown') AS family
             FROM change_history LEFT JOIN wiki_sites USING (wiki) WHERE wiki IS NOT NULL AND title IS NOT NULL"""
    facts = warehouse_load(spark, awkward_dir).toArrow()
    assert_matches_sql(
        facts.drop_columns(["user_key", "page_key", "site_key"]), awkward_dir, sql
    )
    for surrogate_key, *natural_key in (
        ["user_key", "user"],
        ["page_key", "wiki", "title"],
        ["site_key", "wiki"],
    ):
        assert (
            len(
                {
                    len(row_multiset(facts.select(columns)))
                    for columns in (
                        [surrogate_key],
                        natural_key,
                        [surrogate_key, *natural_key],
                    )
                }
            )
            == 1
        )


def test_retrying_interrupted_warehouse_load_is_idempotent(spark, tmp_path):
    rows = [
        {"arrival_ts": timestamp_at(0), "wiki": "aa", "title": title}
        for title in ("A", "A", None)
    ]
    changes_df = make_table_df(spark, rows, "change_history")
    sites_df = make_table_df(spark, [], "wiki_sites")
    warehouse = Warehouse(spark, str(tmp_path))
    with mock.patch(
        "changetide.maintenance.warehouse.with_site",
        side_effect=OSError("failure made up for the test"),
    ):
        with pytest.raises(OSError, match="made up"):
            warehouse.load(changes_df, sites_df, run=1)
    for _ in range(2):
        warehouse.load(changes_df, sites_df, run=1)
    assert [
        warehouse.table(name).count() for name in ("user", "page", "site", "fact")
    ] == [1, 1, 1, 2]
    assert warehouse.set_aside().count() == 1
