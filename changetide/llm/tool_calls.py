"""Convert tool-use conversations to canonical JSON, with each tool call followed by its result.

Input messages have `conv_id`, `turn`, `role` and `text` columns. The optional `tool_calls` column is an
array of structs with `id`, `name`, `arguments` (a JSON string) and `depends_on` (ids of other calls).
A result has the role `tool` and references its call through `tool_call_id`. No stage requires an
entire conversation to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from changetide.llm.tool_arguments import (
    Schema,
    validate_calls,
    require_supported_schema,
)
from changetide.operators.joins import skew_join
from changetide.operators.ordered import with_row_number
from changetide.workspace import materialize

_CALL_FIELDS = "id: string, name: string, arguments: string, depends_on: array<string>"
TOOL_CALLS_TYPE = f"array<struct<{_CALL_FIELDS}>>"


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Link tool calls to their results, returning one row per text, call and result.

    The output columns are `conv_id`, `position` (1-based), `kind`, `message` and `problems`.
    `tool_schemas` maps each tool to the JSON schema of its arguments.

    Messages are ordered by `turn`, nulls first, with ties broken by a content hash. A message's text
    comes first, then its calls in topological order. Each call becomes a separate message followed by
    its result, regardless of the result's original position. `message` is compact JSON with sorted
    keys; null text becomes empty content, and other null fields are omitted.

    No messages are dropped. For duplicate ids, the first call is linked to the first result. The other
    duplicates keep their position and are flagged in `problems`, as are orphaned results and calls with
    unmet dependencies. Rows with a null `conv_id` form one conversation. Extra columns are ignored.
    """
    for schema in tool_schemas.values():
        require_supported_schema(schema)
    validated = materialize(_validate_messages(messages, tool_schemas))
    calls = validated.selectExpr(
        "conv", "place", "role", "posexplode(calls) AS (step, call)"
    ).selectExpr("*", "call.id")
    results = validated.where("role = 'tool'").selectExpr(
        "conv", "place", "role", "text", "tool_call_id AS id"
    )
    first_calls = calls.groupBy("conv", "id").agg(
        F.expr("min(struct(place, step, call.name)) AS made")
    )
    first_results = results.groupBy("conv", "id").agg(F.expr("min(place) AS answered"))
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), ["conv", "id"], "left")
    )
    text_events = validated.where(
        "NOT role <=> 'tool' AND (text <> '' OR size(calls) = 0)"
    ).selectExpr(
        "conv",
        "place",
        "-1 AS step",
        "'text' AS kind",
        "to_json(struct(text AS content, role)) AS message",
    )
    events = _call_events(calls, links).unionByName(_result_events(results, links))
    events = events.unionByName(text_events.withColumn("problems", F.array()))
    numbered = with_row_number(events, ["conv"], ["place", "step", "kind"], "position")
    return numbered.select("conv.conv_id", "position", "kind", "message", "problems")


def format_chats(
    messages: DataFrame,
    tool_schemas: Mapping[str, Schema],
    messages_per_part: int = 1000,
) -> DataFrame:
    """Aggregate the output of `link_tool_calls` into JSON chat documents.

    The output columns are `conv_id`, `part`, `n_messages`, `n_calls`, `problems` and `chat`. Each
    conversation is split into parts of at most `messages_per_part` messages, one row per part,
    numbered from 0.
    """
    parts = link_tool_calls(messages, tool_schemas).selectExpr(
        "*", f"(position - 1) DIV {messages_per_part} AS part"
    )
    ordered_messages_sql = (
        "array_join(sort_array(collect_list(struct(position, message))).message, ',')"
    )
    return parts.groupBy("conv_id", "part").agg(
        F.expr("count(*) AS n_messages"),
        F.expr("count_if(kind = 'call') AS n_calls"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(problems)))) AS problems"
        ),
        F.concat(
            F.lit('{"messages":['), F.expr(ordered_messages_sql), F.lit("]}")
        ).alias("chat"),
    )


def _validate_messages(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Validate each message's `calls` and add a unique sort key, `place`."""
    validated_type = DataType.fromDDL(
        f"array<struct<{_CALL_FIELDS}, outside: array<string>, problems: array<string>>>"
    )

    @F.arrow_udf(validated_type)
    def validate_calls_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [validate_calls(calls or [], tool_schemas) for calls in batch.to_pylist()],
            to_arrow_type(validated_type),
        )

    def column_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in messages.columns else F.lit(None).cast(data_type)

    calls = F.transform(
        F.array_compact(column_or_null("tool_calls", TOOL_CALLS_TYPE)),
        lambda call: F.struct(
            call["id"], call["name"], call["arguments"], call["depends_on"]
        ),
    ).cast(TOOL_CALLS_TYPE)
    normalized = messages.select(
        "conv_id",
        "turn",
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
        column_or_null("tool_call_id", "string").alias("tool_call_id"),
        calls.alias("calls"),
    )
    sort_key = "struct(turn, xxhash64(role, text, tool_call_id, calls) AS tie, monotonically_increasing_id() AS row)"
    # Struct equality treats null fields as equal, so wrapping `conv_id` makes `conv` a null-safe join key.
    keyed = normalized.selectExpr(
        "struct(conv_id) AS conv",
        f"{sort_key} AS place",
        "role",
        "text",
        "tool_call_id",
        "calls",
    )
    return keyed.withColumn("calls", validate_calls_udf("calls"))


def _call_events(calls: DataFrame, links: DataFrame) -> DataFrame:
    dependencies = calls.selectExpr(
        "conv", "place", "step", "explode(call.outside) AS id"
    )
    unmet_deps = skew_join(dependencies, links, ["conv", "id"], "left").where(
        "made IS NULL OR made.place > place"
    )
    unmet_deps = unmet_deps.selectExpr(
        "place", "step", "'unmet dependency' AS unmet"
    ).distinct()
    link_problem_sql = """CASE WHEN id IS NULL THEN 'missing id'
                           WHEN made.place <> place OR made.step <> step THEN 'repeated call'
                           WHEN answered IS NULL THEN 'missing result' END"""
    call_struct_sql = "struct(call.arguments, call.depends_on, id, call.name)"
    return (
        skew_join(calls, links, ["conv", "id"], "left")
        .join(unmet_deps, ["place", "step"], "left")
        .selectExpr(
            "conv",
            "place",
            "step",
            "'call' AS kind",
            f"to_json(struct(role, array({call_struct_sql}) AS tool_calls)) AS message",
            f"concat(call.problems, array_compact(array(unmet, {link_problem_sql}))) AS problems",
        )
    )


def _result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    joined = skew_join(results, links, ["conv", "id"], "left").selectExpr(
        "*", "answered <=> place AS linked"
    )
    return joined.selectExpr(
        "conv",
        "if(linked, made.place, place) AS place",
        "if(linked, made.step, -1) AS step",
        "'result' AS kind",
        "to_json(struct(text AS content, made.name, role, id AS tool_call_id)) AS message",
        "if(linked, array(), array(if(made IS NULL, 'result without call', 'repeated result'))) AS problems",
    )
