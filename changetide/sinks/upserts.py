"""A keyed Parquet table that supports streaming upserts without a table format such as Delta."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changetide.sinks.tables import create_empty_df, write_once
from changetide.workspace import list_folder, remove_owned_folder

Merge = Callable[[DataFrame], DataFrame]


class UpsertTable:
    """A keyed merge-on-read table with one folder of changes per micro-batch.

    Write cost scales with the batch size rather than the table size. Files are immutable, so a
    retried batch sees the same data as its first attempt. Every `fold` batches are also compacted into
    one folder, as are every `fold` compacted folders and so on, which limits the number of folders to read.

    Snapshots of the last `retain` batches stay readable, which gives in-flight readers time to finish.
    Folders needed only by older snapshots are deleted if this instance wrote them; folders that have
    not expired before a restart are left in place.

    By default the latest row per key is kept. A `merge` function aggregates each key's rows instead, for
    example by summing counts; it must be commutative and associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        merge: Merge | None = None,
        fold: int = 8,
        retain: int = 64,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self.schema = StructType.fromDDL(columns)
        self._merge = merge
        self._fold = fold
        self._retain = retain
        self._own_folders: set[tuple[int, int]] = set()
        self._stored_columns = (
            columns if merge else f"{columns}, _batch bigint, _live boolean"
        )

    def upsert(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert a batch of rows with unique keys, skipping it if it is already committed.

        Batch IDs must be consecutive from 0. Rows of `replacing` whose key is not in `df`
        are deleted, which is supported only for tables without a `merge` function.
        """
        stored_ranges = self._stored()
        if batch_id - _last_batch_id(stored_ranges) not in (0, 1):
            raise ValueError(
                f"batch {batch_id} does not continue {self.path}; was the checkpoint replaced?"
            )
        if self._merge and replacing is not None:
            raise ValueError(
                "rows cannot be withdrawn from a table with a merge function"
            )
        changes = (
            df.select(*self.schema.names)
            if self._merge
            else self._marked(df, batch_id, True)
        )
        if replacing is not None and batch_id > 0:
            changes = self._newest(
                changes.union(self._marked(replacing, batch_id, False))
            )
        span = 1
        while (batch_id + 1) % span == 0:
            if span > 1:
                child_span = span // self._fold
                changes = self._merged(
                    [
                        self._folder(end_id, child_span)
                        for end_id in range(batch_id, batch_id - span, -child_span)
                    ]
                )
            if (batch_id, span) not in stored_ranges:
                write_once(changes, self._folder(batch_id, span))
                self._own_folders.add((batch_id, span))
            span *= self._fold
        self._release(stored_ranges, batch_id - self._retain)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return self._visible([self._folder(batch_id, 1)])

    def read(self, through: int | None = None) -> DataFrame:
        """Read the snapshot as of batch `through`, which defaults to the latest batch."""
        stored_ranges, folders = self._stored(), []
        batch_id = _last_batch_id(stored_ranges) if through is None else through
        while batch_id >= 0:
            span = max(
                (span for end_id, span in stored_ranges if end_id == batch_id),
                default=None,
            )
            if span is None:
                raise ValueError(
                    f"{self.path} does not hold its state after batch {through}"
                )
            folders.append(self._folder(batch_id, span))
            batch_id -= span
        return self._visible(folders)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return batch_id <= self.last_batch()

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return _last_batch_id(self._stored())

    def _stored(self) -> set[tuple[int, int]]:
        """Return each folder's batch range as (last batch ID, number of batches)."""
        ranges = (
            map(int, name.split("-")[1:]) for name in list_folder(self.spark, self.path)
        )
        return {(end_id, end_id - start_id + 1) for start_id, end_id in ranges}

    def _release(
        self, stored_ranges: set[tuple[int, int]], oldest_retained_id: int
    ) -> None:
        for end_id, span in list(self._own_folders):
            parent_span = span * self._fold
            parent_end_id = end_id // parent_span * parent_span + parent_span - 1
            if (
                parent_end_id <= oldest_retained_id
                and (parent_end_id, parent_span) in stored_ranges
            ):
                remove_owned_folder(self.spark, self._folder(end_id, span))
                self._own_folders.remove((end_id, span))

    def _folder(self, end_id: int, span: int) -> str:
        return f"{self.path}/batches-{end_id - span + 1}-{end_id}"

    def _marked(self, df: DataFrame, batch_id: int, is_live: bool) -> DataFrame:
        return df.selectExpr(
            *self.schema.names, f"bigint({batch_id}) AS _batch", f"{is_live} AS _live"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = ", ".join(name for name in df.columns if name not in self.keys)
        latest = F.expr(
            f"max_by(struct({value_columns}), struct(_batch, _live)) AS newest"
        )
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "newest.*")

    def _merged(self, folders: list[str]) -> DataFrame:
        df = self.spark.read.schema(self._stored_columns).parquet(*folders)
        return df if len(folders) == 1 else (self._merge or self._newest)(df)

    def _visible(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        df = self._merged(folders)
        return (df if self._merge else df.filter("_live")).select(*self.schema.names)


def _last_batch_id(stored_ranges: set[tuple[int, int]]) -> int:
    return max((end_id for end_id, _ in stored_ranges), default=-1)
