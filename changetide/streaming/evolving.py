"""A payload table with schema evolution: columns are added and types widened as the feed's schema drifts."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changetide.operators.evolution import ColumnSet
from changetide.operators.inference import infer_kinds
from changetide.schemas import POSITION_KEYS
from changetide.sinks.streams import Trigger, write_each_batch
from changetide.sinks.tables import (
    append_batch,
    create_empty_df,
    read_batches,
    write_once,
)
from changetide.workspace import exists

_LINEAGE_FIELDS = (*POSITION_KEYS, "element", "arrival_ts")
_LINEAGE_COLUMNS = (
    "topic string, partition int, offset bigint, element int, arrival_ts timestamp"
)

_log = logging.getLogger(__name__)


class EvolvingTable:
    """One row per JSON document in the log, with lineage columns followed by one column per observed field.

    A batch that introduces a new field or value type creates a new schema version. Existing rows
    are never rewritten; they are conformed to the latest schema on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._versions: list[ColumnSet] = []

    def start(self, stream: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start consuming the log, resuming from the checkpoint if one exists."""
        records = stream.withColumnRenamed("timestamp", "arrival_ts")
        return write_each_batch(
            records, self.append, f"{self.folder}/checkpoint", trigger
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Infer a batch's schema, evolve the table schema to fit it, and append its documents idempotently."""
        versions = self.versions()
        current_columns = (
            versions[-1] if versions else ColumnSet(reserved=_LINEAGE_FIELDS)
        )
        columns = current_columns.widened(infer_kinds(batch_df, current_columns.kinds))
        if [columns] != versions[-1:]:
            schema_df = self.spark.range(1, numPartitions=1).select(
                F.lit(columns.to_json()).alias("columns")
            )
            write_once(schema_df, f"{self.folder}/columns/{len(versions)}")
            _log.info(
                "batch %d starts version %d: %s",
                batch_id,
                len(versions),
                columns.schema().simpleString(),
            )
            self._versions.append(columns)
        append_batch(
            columns.parse(batch_df, _LINEAGE_FIELDS),
            f"{self.folder}/rows/{len(self._versions) - 1}",
            batch_id,
        )

    def versions(self) -> list[ColumnSet]:
        """Return the table's schema versions, oldest first."""
        while exists(
            self.spark, path := f"{self.folder}/columns/{len(self._versions)}"
        ):
            (schema_json,) = (
                self.spark.read.schema("columns string").parquet(path).first()
            )
            self._versions.append(ColumnSet.from_json(schema_json))
        return list(self._versions)

    def read(self) -> DataFrame:
        """Read all rows, conformed to the latest schema."""
        lineage_schema = StructType.fromDDL(_LINEAGE_COLUMNS)
        versions = self.versions()
        version_dfs = [
            read_batches(
                self.spark,
                f"{self.folder}/rows/{version}",
                StructType([*lineage_schema, *columns.schema()]),
            )
            for version, columns in enumerate(versions)
        ]
        if not version_dfs:
            return create_empty_df(self.spark, lineage_schema)
        return reduce(
            DataFrame.union,
            [versions[-1].conform(df, _LINEAGE_FIELDS) for df in version_dfs[:-1]],
            version_dfs[-1],
        )
