"""Schema evolution for tables whose columns are inferred from their payloads."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from changetide.functions.evaluation import once
from changetide.functions.json_text import END_MARKER
from changetide.operators.inference import (
    KIND_BITS,
    SPARK_TYPES,
    FieldPath,
    merged_type,
    parse_documents,
)


@dataclass(frozen=True)
class ColumnSet:
    """The JSON types observed so far at each field path, with paths in first-seen order.

    Types only widen: bigint to double, and any other combination to string. A name that collides case-insensitively
    with an earlier or `reserved` name gets a numeric suffix. An object becomes a column only once it has a field.
    """

    kinds: Mapping[FieldPath, int] = field(default_factory=dict)
    reserved: tuple[str, ...] = ()

    def widened(self, observed_kinds: Mapping[FieldPath, int]) -> ColumnSet:
        """Return a copy widened to also cover the paths and JSON types in `observed_kinds`."""
        kinds = dict(self.kinds)
        for path in sorted(
            observed_kinds,
            key=lambda path: [(name.lower(), name.swapcase()) for name in path],
        ):
            kind_mask = kinds.get(path, 0) | observed_kinds[path]
            # Normalize all combinations that widen to string, so a new type in such a column is not a schema change.
            kinds[path] = (
                KIND_BITS["string"]
                if kind_mask and merged_type(kind_mask) == "string"
                else kind_mask
            )
        return replace(self, kinds=kinds)

    def schema(self) -> StructType:
        """Return the schema of the table's payload columns."""
        return self._structs(())[1]

    def parse(self, records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Parse each document into a row with the `keep` columns followed by the payload columns."""
        payload_schema, table_schema = self._structs(())
        renamed = F.col("document").cast(table_schema.add(END_MARKER, StringType()))
        documents = parse_documents(records, payload_schema).select(
            *keep, once(renamed).alias("document")
        )
        return documents.select(*keep, "document.*").drop(END_MARKER)

    def conform(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Convert rows stored with an earlier schema to the current schema."""
        stored = df.select(*keep, F.struct("*").alias("_row"))
        return stored.select(
            *keep, *_widen_struct_fields(F.col("_row"), df.schema, self.schema())
        )

    def to_json(self) -> str:
        """Serialize to JSON for storage alongside the table."""
        return json.dumps(
            {"kinds": list(self.kinds.items()), "reserved": self.reserved}
        )

    @classmethod
    def from_json(cls, text: str) -> ColumnSet:
        """Deserialize the output of `to_json`."""
        stored = json.loads(text)
        return cls(
            {tuple(path): kinds for path, kinds in stored["kinds"]},
            tuple(stored["reserved"]),
        )

    def _structs(self, parent: FieldPath) -> tuple[StructType, StructType]:
        """Build two schemas for the object at `parent`: one with payload field names, one with table column names."""
        payload_schema = StructType()
        table_schema = StructType()
        used_names = {""} if parent else {"", *map(str.lower, self.reserved)}
        for path in (path for path in self.kinds if path[:-1] == parent):
            type_name = merged_type(self.kinds[path])
            types = (
                self._structs(path)
                if type_name == "struct"
                else (SPARK_TYPES[type_name],) * 2
            )
            if types[0] == StructType():
                continue
            name, suffixes = path[-1], count(2)
            while name.lower() in used_names:
                name = f"{path[-1]}_{next(suffixes)}"
            used_names.add(name.lower())
            payload_schema.add(path[-1], types[0])
            table_schema.add(name, types[1])
        return payload_schema, table_schema


def _widen_struct_fields(
    struct_col: Column, old_schema: StructType, new_schema: StructType
) -> list[Column]:
    return [
        (
            _widen_column(
                struct_col[new_field.name],
                old_schema[new_field.name].dataType,
                new_field.dataType,
            )
            if new_field.name in old_schema.names
            else F.lit(None).cast(new_field.dataType)
        ).alias(new_field.name)
        for new_field in new_schema
    ]


def _widen_column(value: Column, old_type: DataType, new_type: DataType) -> Column:
    if old_type == new_type:
        return value
    if isinstance(old_type, StringType):
        # A string column changes type only if all of its values so far were null.
        return F.lit(None).cast(new_type)
    if isinstance(new_type, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_widen_struct_fields(value, old_type, new_type)),
        )
    return (
        F.to_json(value)
        if isinstance(old_type, (StructType, ArrayType))
        else value.cast(new_type)
    )
