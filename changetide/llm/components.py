"""Connected components using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.operators.joins import skew_join
from changetide.workspace import ScratchSpace


def merge_connected_groups(
    groups: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign one `group` label per connected component, given `edges` as pairs of `group` values.

    In each iteration, every node adopts a neighbour's label or keeps its own, and the resulting self-loops
    are dropped. The first iteration labels nodes by the right endpoint of their edges, which fully contracts
    a star graph. The next ones pick the smallest neighbour, and later ones rank nodes by a periodically
    reseeded hash, so that even a long path shrinks by a constant factor.
    """
    edges = scratch.store(edges.toDF("left", "right"))
    iteration, converged = 0, edges.isEmpty()
    while not converged:
        stack_args = (
            "4, left, right, right, right, right, left, left, left"
            if iteration
            else "2, left, right, right, right"
        )
        neighbours = edges.selectExpr(f"stack({stack_args}) AS (node, other)")
        rank = (
            F.xxhash64("other", F.lit(iteration // 4))
            if iteration >= 4
            else F.col("other")
        )
        labels = scratch.store(
            neighbours.groupBy("node").agg(F.min_by("other", rank).alias("name"))
        )
        contracted = _relabel(_relabel(edges, "left", labels), "right", labels).filter(
            "left <> right"
        )
        previous_edges = edges
        edges = scratch.store(contracted.distinct())
        scratch.release(previous_edges)
        groups = _relabel(groups, "group", labels)
        iteration = iteration + 1
        converged = edges.isEmpty()
        if converged or iteration % 4 == 0:
            groups = scratch.store(groups)
    return groups


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = skew_join(df, labels.toDF(column, "name"), [column], "left")
    return joined.withColumn(column, F.coalesce("name", column)).select(*df.columns)
