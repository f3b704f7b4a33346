"""Idempotent Parquet writes that can be retried without duplicating rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changetide.workspace import exists, rename_atomically, remove_owned_folder


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(1).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


def read_back(source_df: DataFrame, path: str) -> DataFrame:
    """Read the table at `path` using the schema of the batch or streaming DataFrame written to it."""
    return source_df.sparkSession.read.schema(source_df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if `path` exists."""
    df.write.parquet(path)
    return read_back(df, path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` unless an earlier attempt succeeded, and read it back.

    Data is staged in a hidden folder and renamed atomically, so readers never see a partial write.
    """
    if not exists(df.sparkSession, path):
        parent, separator, _ = path.rpartition("/")
        staging_path = f"{parent}{separator}.draft-{uuid.uuid4().hex}"
        try:
            df.write.parquet(staging_path)
            rename_atomically(df.sparkSession, staging_path, path)
        except Exception:
            remove_owned_folder(df.sparkSession, staging_path)
            raise
    return read_back(df, path)


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append a micro-batch to a table idempotently and read the batch back."""
    return write_once(batch_df, f"{path}/batch-{batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all rows written to a table by `append_batch`."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in `df` and read the table back.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return read_back(df, path).select(*df.columns)


def insert_missing(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose `keys` are not yet in the table, creating it if needed, and read it back.

    `df` must be unique by `keys`. Rows already written by an interrupted run are not duplicated.
    """
    if exists(df.sparkSession, path):
        df = df.join(read_back(df, path).select(*keys), list(keys), "left_anti").select(
            *df.columns
        )
    df.write.mode("append").parquet(path)
    return read_back(df, path)
