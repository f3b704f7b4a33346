"""Parse log records into typed changes and filter the changes included in the counts.

All transformations are stateless and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from changetide.functions.evaluation import once
from changetide.functions.json_text import (
    STRING_TAG,
    original_text_sql,
    may_be_respelled_sql,
    payload_text,
    quote_numbers,
    parse_framed_json,
    unwrap_object,
    tag_strings,
)
from changetide.operators.messages import drop_tombstones, expand
from changetide.schemas import CHANGE_EVENT, leaf_types, prune_schema

# Change types that appear in the feed but are excluded from the counts.
EXCLUDED_TYPES = ("142",)


def parse_payload_fields(
    records: DataFrame, *paths: str, schema: StructType = CHANGE_EVENT
) -> DataFrame:
    """Parse the payload fields at `paths` (all by default) into new columns, preserving the valid fields.

    Fields with a type mismatch become null, string fields accept any value as text, and duplicate keys
    take the last value. `readable` is true if the value is a single JSON object; otherwise all fields are null.
    `mistyped` is true if any field has the wrong type. The record's own `timestamp` is renamed to
    `arrival_ts`, so the result matches the change history schema.

    A valid payload is parsed once, for the requested fields only. A payload the parser rejects is
    reparsed as strings to distinguish malformed JSON from a type mismatch. A payload that appears to have a
    fractional number in a string field is also reparsed, to preserve the number's original formatting.
    """
    schema = prune_schema(schema, paths) if paths else schema
    records = records.withColumnRenamed("timestamp", "arrival_ts")
    text = payload_text()
    reparse_conditions = [
        "_first.rejected IS NOT NULL",
        *map(may_be_respelled_sql, _string_fields_sql(schema, "_object")),
    ]
    reparse_text = F.when(
        F.expr(" OR ".join(reparse_conditions)), quote_numbers(tag_strings(text))
    )
    parsed = (
        records.withColumn("_first", once(parse_framed_json(text, schema)))
        .withColumn("_object", unwrap_object("_first"))
        .withColumn(
            "_second", once(parse_framed_json(reparse_text, _to_string_schema(schema)))
        )
        .withColumns(
            {
                "_typed": F.when(F.expr("_second.rejected IS NULL"), F.col("_object")),
                "_raw": unwrap_object("_second"),
            }
        )
    )
    field_exprs, mismatch_exprs = _type_checked_fields_sql(schema, "_typed", "_raw")
    return parsed.selectExpr(
        *[f"`{name}`" for name in records.columns],
        *field_exprs,
        "_typed IS NOT NULL AS readable",
        f"_typed IS NOT NULL AND ({' OR '.join(mismatch_exprs) or 'false'}) AS mistyped",
    )


def _to_string_schema(schema: StructType) -> StructType:
    """Build a schema that reads the fields of `schema` as strings from tagged JSON."""
    return StructType(
        [StructField(STRING_TAG + name, StringType()) for name in schema.names]
    )


def _string_fields_sql(schema: StructType, typed_struct: str) -> Iterator[str]:
    """Yield a SQL expression for each string field of a struct, including nested fields."""
    for field in schema:
        if isinstance(field.dataType, StringType):
            yield f"{typed_struct}.`{field.name}`"
        elif isinstance(field.dataType, StructType):
            yield from _string_fields_sql(
                field.dataType, f"{typed_struct}.`{field.name}`"
            )


def _type_checked_fields_sql(
    schema: StructType, typed_struct: str, raw_struct: str
) -> tuple[list[str], list[str]]:
    """Return SQL expressions for a struct's fields (null on type mismatch) and predicates that detect mismatches."""
    field_exprs, mismatch_exprs = [], []
    for field in schema:
        value = f"{typed_struct}.`{field.name}`"
        raw_text = f"{raw_struct}.`{STRING_TAG}{field.name}`"
        if isinstance(field.dataType, StringType):
            field_exprs.append(
                f"if({typed_struct} IS NULL, NULL, coalesce({original_text_sql(raw_text)}, {value})) AS `{field.name}`"
            )
            continue
        if isinstance(field.dataType, StructType):
            type_check = f"startswith({raw_text}, '{{')"
            string_ddl = ", ".join(
                f"`{name}` string" for name in _to_string_schema(field.dataType).names
            )
            nested_fields, nested_mismatches = _type_checked_fields_sql(
                field.dataType, value, f"from_json({raw_text}, 'struct<{string_ddl}>')"
            )
            value = f"if({value} IS NULL, NULL, struct({', '.join(nested_fields)}))"
            mismatch_exprs += nested_mismatches
        elif isinstance(field.dataType, (BooleanType, IntegralType)):
            type_check = f"replace({raw_text}, '-0', '0') <=> string({value})"
        else:
            type_check = f"{value} IS NOT NULL"
        mismatch_exprs.append(f"({raw_text} IS NOT NULL AND NOT ({type_check}))")
        field_exprs.append(f"if({mismatch_exprs[-1]}, NULL, {value}) AS `{field.name}`")
    return field_exprs, mismatch_exprs


def parse_changes(
    records: DataFrame,
    schema: StructType = CHANGE_EVENT,
    strict: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse each non-tombstone record into a row with the `keep` columns and the fields of `schema`.

    A malformed payload yields all-null fields. With `strict`, so does a type mismatch in any field.
    """
    fields_sql = ", ".join(f"`{name}`" for name in schema.names)
    change_sql = (
        f"if(mistyped, NULL, struct({fields_sql}))"
        if strict
        else f"struct({fields_sql})"
    )
    parsed = parse_payload_fields(drop_tombstones(records), schema=schema)
    return expand(parsed.selectExpr(*keep, f"{change_sql} AS change"), "change")


def flatten_changes(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the `keep` columns and one column per declared leaf field, naming nested fields `parent_child`."""
    leaf_exprs = [
        f"{path} AS {path.replace('.', '_')}" for path in leaf_types(CHANGE_EVENT)
    ]
    return changes.selectExpr(*keep, *leaf_exprs)


def human_changes(changes: DataFrame) -> DataFrame:
    """Keep changes whose `bot` flag is false. Rows with a null flag are dropped."""
    return changes.filter("NOT bot")


def exclude_types(
    changes: DataFrame, types: tuple[str, ...] = EXCLUDED_TYPES
) -> DataFrame:
    """Drop changes whose type is null or in `types`."""
    return changes.filter(F.col("type").isNotNull() & ~F.col("type").isin(*types))


def content_changes(changes: DataFrame) -> DataFrame:
    """Keep changes that write page content: edits and page creations."""
    return changes.filter("type IN ('edit', 'new')")


def counted_changes(records: DataFrame, *extra_paths: str) -> DataFrame:
    """Return the records included in the counts: non-bot changes whose type is not excluded."""
    return exclude_types(
        human_changes(parse_payload_fields(records, "bot", "type", *extra_paths))
    )


def counted_type() -> Column:
    """Return the change type if the change is counted, else null, for jobs that also need uncounted records."""
    return F.when(
        ~F.col("bot") & ~F.col("type").isin(*EXCLUDED_TYPES), F.col("type")
    ).alias("type")
