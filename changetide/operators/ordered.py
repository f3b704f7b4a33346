"""Skew-resistant window operations that stay parallel when one key holds a large share of the rows.

A plain window function sends all rows of a key to one task. These operations split each key's rows
into *blocks* of adjacent rows, process each block independently, and pass at most two rows per block
through the per-key window. A `block` is any expression that is non-decreasing in the sort order, such
as an offset divided by a constant or a timestamp truncated to the hour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetide.functions.times import MICROS_PER_SECOND
from changetide.workspace import materialize

Aggregate = Callable[[str], Column]


def offset_block(column: str) -> Column:
    """Return a block ID (up to 16,384 rows per block) for unique integers that are mostly consecutive per key."""
    return F.shiftright(column, 14)


def id_block(column: str) -> Column:
    """Return a block ID (up to 262,144 rows per block) for unique IDs from a sequence shared by many keys."""
    return F.shiftright(column, 18)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add `previous` and `next`: structs of the `order_by` and `carry` columns of the adjacent rows.

    `previous` is null for a key's first row and `next` for its last. `order_by` must be unique within a key.
    """
    row_struct = F.struct(*order_by, *carry)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    blocks_df = df.withColumn("_block", block).withColumns(
        {
            "previous": F.lag(row_struct).over(block_window),
            "next": F.lead(row_struct).over(block_window),
        }
    )
    boundary_df = blocks_df.filter("previous IS NULL OR next IS NULL").withColumns(
        {
            "previous": F.coalesce("previous", F.lag(row_struct).over(key_window)),
            "next": F.coalesce("next", F.lead(row_struct).over(key_window)),
        }
    )
    return (
        blocks_df.filter("previous IS NOT NULL AND next IS NOT NULL")
        .unionByName(boundary_df)
        .drop("_block")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **aggregates: tuple[Aggregate, str],
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row.

    Pass each aggregate as `name=(function, column)`, using `F.sum`, `F.min` or `F.max`. Each block is
    seeded with an extra row holding the aggregate of all preceding blocks. `df` is read twice.
    """
    blocks_df = df.withColumns(
        {"_block": block}
        | {name: F.col(source) for name, (_, source) in aggregates.items()}
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_given", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks_df.withColumn("_given", F.lit(True))
        .unionByName(
            seed_df.withColumn("_given", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .filter("_given")
        .drop("_block", "_given")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, using range partitions as blocks for orderings with no natural ones."""
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    numbered_df = with_running_aggregates(
        partitioned_df.withColumn(output_col, F.lit(1)),
        keys,
        order_by,
        F.col("_range"),
        **{output_col: (F.sum, output_col)},
    )
    return numbered_df.drop("_range")


def with_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the per-key sum of `value_col` over (t - `window_seconds`, t], where t is the row's timestamp.

    Each block covers several window lengths and overlaps the previous block by one. The result is the
    difference of two running sums, so its cost does not depend on the number of rows in a window.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    block_micros = 4 * window_micros
    blocks_df = (
        df.withColumn("_at", F.unix_micros(time_col))
        .withColumn("_home", F.expr(f"_at - pmod(_at, {block_micros})"))
        .withColumn(
            "_block",
            F.expr(
                f"explode(if(_at + {window_micros} > _home + {block_micros}, array(_home, _home + {block_micros}), array(_home)))"
            ),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    running_sum = F.sum(value_col).over(
        block_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_sum = F.sum(value_col).over(
        block_window.rangeBetween(Window.unboundedPreceding, -window_micros)
    )
    return (
        blocks_df.withColumn(
            output_col, running_sum - F.coalesce(expired_sum, F.lit(0))
        )
        .filter("_block = _home")
        .drop("_at", "_home", "_block")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key with their `rank`. Spark applies the per-key limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")
