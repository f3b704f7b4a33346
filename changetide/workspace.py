"""Shared storage for intermediate results, and helpers for caching and checkpointing DataFrames."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PIECE_BYTES = 16 << 20
_SMALL_DICTIONARY_BYTES = 16 << 10
_LISTS_IN_TASK = 1 << 17
_VALUES_IN_TASK = 4_000_000
_VALUES_IN_FILE = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder
    that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if urlparse(configured_dir).path.rstrip("/") + "/" not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="changetide-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller named and wrote during this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def rename_atomically(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a staged file or folder to its final path, so that readers never see partial output."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, target_path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"could not publish {target_path}; is another job writing to it?")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, truncating its lineage. The result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class ScratchSpace:
    """Context manager that stores intermediate tables in a new folder and deletes it on exit.

    A checkpoint inherits its plan's size estimate, whereas a stored table reports its actual size. This matters
    for iterative self-joins, which would square the estimate in every iteration. Call `materialize` on any
    result that must outlive the block. Set `hashes` for tables that contain mostly hashes, so that Parquet
    falls back from dictionary encoding early.
    """

    def __init__(self, spark: SparkSession, hashes: bool = False):
        self._spark = spark
        self._folder = new_folder_path(spark, "scratch")
        self._options = (
            {"parquet.dictionary.page.size": _SMALL_DICTIONARY_BYTES} if hashes else {}
        )
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        remove_owned_folder(self._spark, self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage. The result survives executor loss."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.options(**self._options).option(
            "parquet.block.size", _PIECE_BYTES
        ).parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def together(self, tables: Sequence[DataFrame]) -> DataFrame:
        """Read the union of several stored tables with the same schema in a single scan."""
        return self._spark.read.schema(tables[0].schema).parquet(
            *[self._paths[table] for table in tables]
        )

    def release(self, table: DataFrame) -> None:
        """Delete a table returned by `store`. The table must no longer be in use."""
        remove_owned_folder(self._spark, self._paths.pop(table))


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a `with` block, delete each action's shuffle files as soon as it completes.

    They would otherwise accumulate until the next garbage collection. Intended for steps that store their results.
    """
    return _override_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def bounded_arrow_batches(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Within a `with` block, limit Arrow batches sent to Python to `max_bytes`. A batch's last row may exceed the limit.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    return _override_setting(spark, BATCH_BYTES_SETTING, str(max_bytes))


@contextmanager
def _small_task_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily apply `settings` that avoid spilling for speed, and cap partition sizes so that tasks fit in memory."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    size_limits = {
        name: min(parse_bytes(spark.conf.get(name)), _PIECE_BYTES) for name in size_keys
    }
    with ExitStack() as stack:
        for name, value in (size_limits | settings).items():
            stack.enter_context(_override_setting(spark, name, str(value)))
        yield


def in_memory_aggregation(
    spark: SparkSession, num_values: int
) -> AbstractContextManager[None]:
    """Within a `with` block, let `collect_list` aggregate `num_values` values from `ScratchSpace` tables without sorting.

    Whole-stage codegen stays enabled, because without it `explode` copies the rest of the row for each element.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_values // _VALUES_IN_TASK,
    )
    settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": _LISTS_IN_TASK,
        "spark.sql.files.maxRecordsPerFile": _VALUES_IN_FILE,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.codegen.wholeStage": "true",
    }
    return _small_task_settings(spark, settings)


def prefer_shuffled_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a `with` block, prefer shuffled hash joins to sort-merge joins when all partitions of one side are small."""
    return _small_task_settings(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": _PIECE_BYTES}
    )


def input_sized_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a `with` block, partition by input size instead of spreading even small tables across all cores.

    Each executor compiles and warms up a step's code separately, which can dominate runtime in a long chain of steps.
    """
    settings = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.files.minPartitionNum": 1,
    }
    return _small_task_settings(spark, settings)


def materialize_measuring(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the values of the named SQL aggregates over its rows."""
    materialized_df = materialize(df)
    return materialized_df, dict(
        zip(aggregates, materialized_df.selectExpr(*aggregates.values()).first())
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
