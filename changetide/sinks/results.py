"""Result tables backed by either a database or a Parquet folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changetide.functions.times import timestamp_literal
from changetide.operators.counts import time_span
from changetide.sinks.jdbc import Database, JdbcTable, JdbcUpsertTable
from changetide.sinks.tables import create_empty_df
from changetide.sinks.upserts import UpsertTable
from changetide.workspace import exists

JDBC_URL_SETTING = "spark.changetide.jdbc.url"
STORE_FOLDER_SETTING = "spark.changetide.store.folder"

# Storage backend for result tables: a database, or a folder with one Parquet table per name.
Store = Database | str


class FolderTable:
    """An append-only Parquet table."""

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        df.select(*self.schema.names).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


class FolderUpsertTable:
    """A Parquet table with one row per key. As with a database table, multiple jobs may write sequentially."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ) -> None:
        self._writes = UpsertTable(spark, path, columns, keys)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, which must have unique keys. This is idempotent without a `batch_id`."""
        self._writes.upsert(df, self._writes.last_batch() + 1)

    def replace_span(self, df: DataFrame, time_col: str) -> None:
        """Overwrite the time range covered by `df`, from its minimum to its maximum `time_col` inclusive."""
        min_ts, max_ts = time_span(df, time_col)
        stale_df = self.read().filter(
            F.col(time_col).between(
                timestamp_literal(min_ts), timestamp_literal(max_ts)
            )
        )
        self._writes.upsert(df, self._writes.last_batch() + 1, stale_df)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        return self._writes.read()


AppendTable = JdbcTable | FolderTable
KeyedTable = JdbcUpsertTable | FolderUpsertTable


def get_append_table(
    spark: SparkSession, store: Store, name: str, columns: str
) -> AppendTable:
    """Return the append-only table `name` in `store`."""
    if isinstance(store, Database):
        return JdbcTable(spark, store, name, columns)
    return FolderTable(spark, f"{store}/{name}", columns)


def get_keyed_table(
    spark: SparkSession, store: Store, name: str, columns: str, keys: Sequence[str]
) -> KeyedTable:
    """Return the upsert table `name` in `store`. In a folder store, it is separate from the append-only table."""
    if isinstance(store, Database):
        return JdbcUpsertTable(spark, store, name, columns, keys)
    return FolderUpsertTable(spark, f"{store}/{name}_by_key", columns, keys)


def create_session_store(spark: SparkSession) -> Store:
    """Create a store for a single run from `spark.changetide.jdbc.url` or `spark.changetide.store.folder`.

    In local mode, fall back to an in-memory Derby database if neither is set.
    """
    run_id = f"run_{uuid.uuid4().hex[:12]}"
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return Database(url, table_prefix=f"{run_id}_")
    if folder := spark.conf.get(STORE_FOLDER_SETTING, None):
        return f"{folder.rstrip('/')}/{run_id}"
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database, or {STORE_FOLDER_SETTING} to a shared folder"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:memory:{run_id};create=true")
