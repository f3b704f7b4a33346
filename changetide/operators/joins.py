"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_SETTING = "spark.changetide.broadcastRows"


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform `left.join(right, keys, how)` so that Spark can always split skewed partitions.

    Adaptive query execution splits a skewed join only if neither side reuses the partitioning of an
    upstream aggregate and nothing downstream relies on the join's output partitioning. Adding a hash of the keys
    as an extra join key rules out both. A side that turns out to be small is still broadcast.
    """
    key_hash = F.xxhash64(*keys)
    sides = left.withColumn("_digest", key_hash), right.withColumn("_digest", key_hash)
    return sides[0].join(sides[1], [*keys, "_digest"], how).drop("_digest")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the row count is within `spark.changetide.broadcastRows` (default: one million).

    Intended for materialized tables with a few fixed-width columns.
    """
    return table.count() <= int(
        table.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "1000000")
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast `table` to avoid shuffling `rows` if its row count passes `fits_broadcast`, else use `skew_join`."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return skew_join(rows, table, keys, how)


def range_join(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], point_col: str
) -> DataFrame:
    """Join `points` to `ranges` on `keys` where `after` < `point_col` <= `through`; a null `through` is unbounded.

    Each range is assigned to at most two bins, with a bin size close to its length, and each point probes one
    bin per bin size in use for its key. The points of a hot key are therefore compared only with nearby ranges.
    """
    bin_bits_sql = (
        "coalesce(least(4 * length(hex(try_subtract(through, after))), 63), 63)"
    )
    upper_bound_sql = f"coalesce(through, {2**63 - 1})"
    sized_ranges = ranges.withColumn("_bits", F.expr(bin_bits_sql))
    binned_ranges = sized_ranges.selectExpr(
        "*",
        f"explode(sequence(shiftright(after, _bits), shiftright({upper_bound_sql}, _bits))) AS _cell",
    )
    probes = skew_join(points, sized_ranges.select(*keys, "_bits").distinct(), keys)
    probes = probes.withColumn("_cell", F.expr(f"shiftright({point_col}, _bits)"))
    joined = skew_join(probes, binned_ranges, [*keys, "_bits", "_cell"])
    return joined.filter(
        f"after < {point_col} AND {point_col} <= {upper_bound_sql}"
    ).drop("_bits", "_cell")
