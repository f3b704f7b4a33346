"""How well payloads and typed changes match the declared schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changetide.functions.times import HOUR, floor_time
from changetide.operators.counts import with_batch
from changetide.operators.inference import (
    check_structure,
    descend,
    members,
    shapes,
    with_documents,
)
from changetide.operators.validation import with_count_outcome
from changetide.schemas import CHANGE_EVENT, field_types, leaf_types
from changetide.workspace import materialize_measuring

# The kind of JSON value that each declared type expects.
_EXPECTED_JSON_TYPES = {
    "boolean": "boolean",
    "long": "integer",
    "string": "string",
    "struct": "object",
}

_log = logging.getLogger(__name__)


def check_required_fields(
    log: DataFrame, required: tuple[str, ...] = ("bot",)
) -> DataFrame:
    """Check each batch of arrivals for the `required` fields. Failures are logged and stop nothing."""
    verdicts, failed = materialize_measuring(
        check_structure(with_batch(log), "batch_start", required),
        batches="count_if(NOT ok)",
        first="string(min(if(ok, NULL, batch_start)))",
        last="string(max(if(ok, NULL, batch_start)))",
    )
    if failed["batches"]:
        _log.warning(
            "%d batches from %s to %s lack %s", *failed.values(), " or ".join(required)
        )
    return verdicts


def exclusions_by_hour(log: DataFrame) -> DataFrame:
    """Per hour, how many records were counted or left out for each reason, and their share."""
    return (
        with_count_outcome(log)
        .groupBy(floor_time("arrival_ts", HOUR).alias("hour_start"), "outcome")
        .agg(F.expr("count(*) AS records"))
        .withColumn(
            "share",
            F.col("records") / F.sum("records").over(Window.partitionBy("hour_start")),
        )
    )


def schema_drift_report(log: DataFrame) -> DataFrame:
    """Each path and kind of JSON value seen: whether it is declared, how often it occurs, and when."""
    expected = {
        path: _EXPECTED_JSON_TYPES[kind.typeName()]
        for path, kind in field_types(CHANGE_EVENT).items()
    }
    structs = [path for path, kind in expected.items() if kind == "object"]
    expected_kind = " ".join(
        f"WHEN '{path}' THEN '{kind}'" for path, kind in expected.items()
    )
    measures = {"records": "sum", "first_seen": "min", "last_seen": "max"}
    totals = [F.expr(f"{total}({name}) AS {name}") for name, total in measures.items()]
    seen = (
        shapes(log, "timestamp")
        .selectExpr("value", "1", "timestamp", "timestamp")
        .toDF("value", *measures)
    )
    objects = with_documents(seen.groupBy("value").agg(*totals)).filter("whole")
    fields = members(objects).selectExpr(
        "array(name) AS path", "json", "kind", *measures
    )
    return (
        descend(fields, into=F.col("path")[0].isin(structs))
        .groupBy(F.expr("array_join(path, '.') AS path"), F.expr("kind AS json_type"))
        .agg(*totals)
        .withColumn("expected", F.expr(f"CASE path {expected_kind} END"))
        .selectExpr(
            "path",
            "json_type",
            """CASE WHEN expected IS NULL THEN 'undeclared'
                    WHEN json_type IN ('null', expected) THEN 'declared'
                    ELSE 'mistyped' END AS status""",
            "records",
            "first_seen",
            "last_seen",
        )
    )


def leaf_completeness(changes: DataFrame) -> DataFrame:
    """Per change type and declared leaf, how many values are null or empty. One pass counts all leaves."""
    profiles = [
        f"struct('{path}' AS leaf, count(*) AS changes, count(*) - count({path}) AS nulls, "
        + (f"count_if({path} = '')" if isinstance(kind, StringType) else "0L")
        + " AS empties)"
        for path, kind in leaf_types(CHANGE_EVENT).items()
    ]
    return (
        changes.groupBy(F.expr("coalesce(type, '(none)') AS reported_type"))
        .agg(F.expr(f"array({', '.join(profiles)}) AS profiles"))
        .selectExpr("reported_type AS type", "inline(profiles)")
    )
