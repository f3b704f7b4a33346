"""Merge newly logged changes into the typed history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.operators.changes import parse_payload_fields
from changetide.operators.joins import skew_join
from changetide.schemas import TABLES
from changetide.sinks.tables import insert_missing
from changetide.workspace import ScratchSpace

_COLUMNS = TABLES["change_history"].names
_CHANGE_STRUCT_SQL = f"struct({', '.join(_COLUMNS)})"
_DEDUP_ORDER = (
    "arrival_ts, wiki IS NULL, wiki, title IS NULL, title, type IS NULL, type"
)


def merge_history(
    history: DataFrame, log: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Merge the history and the log into the table at `path`, deduplicated by event id, and return the table.

    History rows take precedence over log rows; within a source, the earliest arrival is kept. Changes
    without an event id are written to `quarantine_path` with their occurrence count. Only missing rows are
    inserted into either table, so the job can be interrupted at any point and rerun, even with a newer log.
    """
    with ScratchSpace(history.sparkSession) as scratch:
        parsed_log = scratch.store(
            parse_payload_fields(log).filter("readable").select(*_COLUMNS)
        )
        for source, changes in (("history", history), ("log", parsed_log)):
            _quarantine_changes(
                changes.filter("meta.id IS NULL"), source, quarantine_path
            )
            events = changes.filter("meta.id IS NOT NULL").selectExpr(
                "meta.id AS event_id", f"{_CHANGE_STRUCT_SQL} AS change"
            )
            duplicate_ids = scratch.store(
                events.groupBy("event_id").count().filter("count > 1").drop("count")
            )
            deduplicated = _deduplicate_events(events, duplicate_ids).select(
                "event_id", F.lit(source).alias("source"), "change.*"
            )
            merged = insert_missing(deduplicated, path, ["event_id"])
    return merged


def _quarantine_changes(changes: DataFrame, source: str, path: str) -> None:
    digest = F.expr(
        f"sha2(to_json({_CHANGE_STRUCT_SQL}, map('timeZone', 'UTC')), 256) AS digest"
    )
    distinct_changes = changes.groupBy(*_COLUMNS).agg(F.expr("count(*) AS copies"))
    keyed = distinct_changes.select(digest, F.lit(source).alias("source"), "*")
    insert_missing(keyed, path, ["digest", "source", "arrival_ts"])


def _deduplicate_events(events: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep each event's first `change` by `_DEDUP_ORDER`. Only rows matching `duplicate_ids` are compared."""
    duplicates = skew_join(events, duplicate_ids, ["event_id"], "left_semi").select(
        "event_id", "change.*"
    )
    deduplicated = duplicates.groupBy("event_id").agg(
        F.expr(f"min(struct({_DEDUP_ORDER}, {_CHANGE_STRUCT_SQL} AS change)).change")
    )
    return skew_join(events, duplicate_ids, ["event_id"], "left_anti").union(
        deduplicated
    )
