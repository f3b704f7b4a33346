"""Declared schemas of the change event, the log record and the stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BOOLEAN = BooleanType()
_INT = IntegerType()
_BIGINT = LongType()
_STRING = StringType()
_BINARY = BinaryType()
_TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schema of a change event, as published in the feed's JSON payloads.
CHANGE_EVENT = _struct(
    bot=_BOOLEAN,
    comment=_STRING,
    id=_BIGINT,
    length=_struct(new=_BIGINT, old=_BIGINT),
    meta=_struct(
        domain=_STRING,
        dt=_STRING,
        id=_STRING,
        offset=_BIGINT,
        partition=_BIGINT,
        request_id=_STRING,
        stream=_STRING,
        topic=_STRING,
        uri=_STRING,
    ),
    minor=_BOOLEAN,
    namespace=_BIGINT,
    parsedcomment=_STRING,
    patrolled=_BOOLEAN,
    revision=_struct(new=_BIGINT, old=_BIGINT),
    server_name=_STRING,
    server_script_path=_STRING,
    server_url=_STRING,
    timestamp=_BIGINT,
    title=_STRING,
    type=_STRING,
    user=_STRING,
    wiki=_STRING,
)

# Schema of a log record, matching Spark's Kafka source. `timestamp` is the arrival time.
ENVELOPE = _struct(
    key=_BINARY,
    value=_BINARY,
    topic=_STRING,
    partition=_INT,
    offset=_BIGINT,
    timestamp=_TIMESTAMP,
    timestampType=_INT,
)

POSITION_KEYS = ("topic", "partition", "offset")
PAGE_KEYS = ("wiki", "title")

TABLES = {
    "change_log": ENVELOPE,
    "log_archive": ENVELOPE,
    "feed_captures": _struct(
        capture_id=_BIGINT, connection_id=_BIGINT, received_at=_TIMESTAMP, body=_STRING
    ),
    "log_positions": _struct(
        consumer=_STRING,
        topic=_STRING,
        partition=_INT,
        next_offset=_BIGINT,
        saved_at=_TIMESTAMP,
    ),
    "change_history": StructType(
        [StructField("arrival_ts", _TIMESTAMP), *CHANGE_EVENT]
    ),
    "wiki_sites": _struct(
        wiki=_STRING, server_name=_STRING, family=_STRING, lang=_STRING
    ),
}


def field_types(schema: StructType) -> dict[str, DataType]:
    """Map each field's dotted path to its data type, listing each struct before its nested fields."""
    types = {}
    for field in schema:
        types[field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            types |= {
                f"{field.name}.{path}": data_type
                for path, data_type in field_types(field.dataType).items()
            }
    return types


def leaf_types(schema: StructType) -> dict[str, DataType]:
    """Map each non-struct field's dotted path to its data type."""
    return {
        path: data_type
        for path, data_type in field_types(schema).items()
        if not isinstance(data_type, StructType)
    }


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune `schema` to the given dotted `paths`, preserving its field order."""
    paths = set(paths)
    if unknown := paths - field_types(schema).keys():
        raise ValueError(f"fields not in the schema: {sorted(unknown)}")
    fields = []
    for field in schema:
        prefix = f"{field.name}."
        if field.name in paths:
            fields.append(field)
        elif nested_paths := [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]:
            fields.append(
                StructField(field.name, prune_schema(field.dataType, nested_paths))
            )
    return StructType(fields)
