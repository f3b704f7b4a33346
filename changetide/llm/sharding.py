"""Split a corpus into contiguous shards of roughly equal byte size, using only DataFrame operations.

Rows are range-partitioned by sort key. A prefix sum of the partition sizes gives each partition's
starting byte offset, and a running sum within the partition gives each row's global offset. The corpus
is then split at equal byte intervals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetide.llm.frames import temp_column_name
from changetide.workspace import ScratchSpace, materialize


def stored_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus one byte for the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add `size` (default: `stored_size`), a zero-based `shard`, and a consecutive zero-based `slot` within the shard.

    Rows are sorted by `order_by`, nulls first, with ties broken by size. Duplicate rows get adjacent slots.
    Each row is assigned whole to the shard containing its byte midpoint, so a shard's size differs from the
    mean by at most the largest row. A very long text or very few rows can leave shards empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sized = docs.withColumn(
        "size", stored_size() if size is None else size.cast("long")
    )
    # The unique tiebreaker lets Spark split a long run of equal keys across partitions.
    sort_key = F.struct(
        *order_by, "size", F.monotonically_increasing_id().alias(temp_column_name())
    )
    keyed = sized.select(
        sort_key.alias("key"),
        "size",
        F.struct(*_other_columns(sized, "shard", "slot")).alias("row"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        # Materialize before the shuffle so that tiebreaker keys stay stable across task retries.
        partitioned = materialize(
            scratch.store(keyed)
            .repartitionByRange("key")
            .withColumn("range", F.spark_partition_id())
        )
    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    assigned = (
        partitioned.withColumns(
            {
                "through": F.sum("size").over(running_window),
                "number": F.count("*").over(running_window),
            }
        )
        .join(F.broadcast(_partition_offsets(partitioned)), "range")
        .selectExpr(
            "row",
            f"int(CAST(2 * (bytes_before + through) - size AS decimal(20)) * {num_shards} DIV (2 * total)) AS shard",
            "rows_before + number AS rank",
        )
    )
    shard_starts = assigned.groupBy("shard").agg(F.min("rank").alias("first"))
    return assigned.join(F.broadcast(shard_starts), "shard").selectExpr(
        "row.*", "shard", "rank - first AS slot"
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Assign shards and write `docs` to a new Parquet table, partitioned by shard and sorted by slot."""
    assigned = assign_shards(docs, num_shards).repartitionByRange("shard", "slot")
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _other_columns(df: DataFrame, *excluded: str) -> list[Column]:
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.drop(*excluded).columns
    ]


def _partition_offsets(partitioned: DataFrame) -> DataFrame:
    """Return each range partition's starting byte and row offsets, plus the `total` bytes across all partitions."""
    totals = partitioned.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    return totals.selectExpr(
        "range",
        "sum(bytes) OVER (ORDER BY range) - bytes AS bytes_before",
        "sum(rows) OVER (ORDER BY range) - rows AS rows_before",
        "sum(bytes) OVER () AS total",
    )
