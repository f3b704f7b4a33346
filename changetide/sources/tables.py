"""Readers for the tables in a data folder, each a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changetide.schemas import TABLES
from changetide.workspace import is_file

# Optional partition count for the message log. Improves parallelism when it has only a few unsplittable files.
LOG_TASKS_SETTING = "spark.changetide.log.tasks"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame using its declared schema."""
    return _repartition_if_configured(
        spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name)), name
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from the beginning using its declared schema."""
    return _repartition_if_configured(
        stream_parquet(spark, table_path(data_dir, name), TABLES[name]), name
    )


def _repartition_if_configured(df: DataFrame, name: str) -> DataFrame:
    num_partitions = df.sparkSession.conf.get(LOG_TASKS_SETTING, None)
    return (
        df.repartition(int(num_partitions))
        if num_partitions and name == "change_log"
        else df
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a Parquet folder or single file, passing `options` such as `maxBytesPerTrigger` to the reader."""
    if is_file(spark, path):
        # The file source accepts only folders and globs, so wrap the file name in a single-alternative glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)
