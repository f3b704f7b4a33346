"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changetide.schemas import TABLES
from changetide.session import build_session

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session with task retries and a fractional-hour UTC offset to expose time zone dependence."""
    spark = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Override session config within a `with` block and restore it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_record(
    payload,
    seconds: float = 0,
    offset: int = 0,
    partition: int = 0,
    topic: str = "changes",
) -> dict:
    """Build a log record from a payload of bytes, text, or a dict or list to serialize as JSON."""
    text = (
        json.dumps(payload, ensure_ascii=False)
        if isinstance(payload, (dict, list))
        else payload
    )
    value = text.encode() if isinstance(text, str) else text
    position = {"topic": topic, "partition": partition, "offset": offset}
    return {
        "key": None,
        "value": value,
        **position,
        "timestamp": timestamp_at(seconds),
        "timestampType": 0,
    }


def make_sequential_records(payloads) -> list[dict]:
    return [
        make_record(payload, offset=offset) for offset, payload in enumerate(payloads)
    ]


def make_arrow_table(rows: list[dict], table: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table]))


def make_table_df(
    spark: SparkSession, rows: list[dict], table: str = "change_log"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table))


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def with_read_counter(df: DataFrame):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_source_file(
    source_dir: Path, rows: list[dict], table: str = "change_log"
) -> str:
    """Write rows to a new Parquet file in the source directory and return the directory path."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table), source_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(source_dir)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a directory of three Parquet files and return `data_dir`. Omitted tables are empty."""
    for name in TABLES:
        for part in range(3):
            write_source_file(
                data_dir / f"{name}.parquet", tables.get(name, [])[part::3], name
            )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return round(value, 8) if isinstance(value, float) else value


def row_multiset(result) -> Counter:
    """Return the rows of a DataFrame, Arrow table or list as a multiset of tuples."""
    return Counter(
        map(
            _to_hashable,
            (
                collect_rows(result)
                if isinstance(result, (DataFrame, pa.Table))
                else result
            ),
        )
    )


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> int:
    """Assert that a result matches a DuckDB query and return the row count.

    Columns that SQL cannot reproduce (`load_dttm`, `files`) are only checked for nulls.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    excluded_columns = [
        name for name in actual.column_names if name in ("load_dttm", "files")
    ]
    assert all(actual[name].null_count == 0 for name in excluded_columns)
    assert actual.drop_columns(excluded_columns).column_names == expected.column_names
    assert row_multiset(actual.drop_columns(excluded_columns)) == row_multiset(expected)
    return expected.num_rows
