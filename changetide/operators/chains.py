"""Resolve the terminal nodes of linked chains of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changetide.operators.joins import skew_join
from changetide.workspace import ScratchSpace, materialize


def resolve_chain_ends(
    links: DataFrame, keys: Sequence[str], near: Sequence[str] = ()
) -> DataFrame:
    """Follow `link` from each `node` and return the terminal node (`last`) and the number of `steps`.

    Nodes must be integers, unique within non-null `keys`. A link must be null or another node with the
    same keys, and links must be acyclic. The `near` columns are a locality hint that only affects
    performance: nodes of one chain should mostly share their values.

    Links are first resolved locally within sorted range partitions, which completes every chain that
    stays within one batch. The same pass then runs on the boundary nodes only, followed by pointer doubling.
    """
    initial_paths = links.selectExpr(
        *keys,
        *near,
        "node",
        "coalesce(link, node) AS last",
        "nvl2(link, 1L, 0L) AS steps",
        "link IS NULL AS done",
    )
    paths = materialize(_extend_within_batches(initial_paths, list(keys), near))
    if _count_unfinished(paths):
        boundary_nodes = (
            paths.where("NOT done").selectExpr(*keys, "last AS node").distinct()
        )
        boundary_paths = _extend_within_batches(
            paths.join(boundary_nodes, [*keys, "node"], "left_semi"), list(keys)
        )
        paths = _extend_paths(paths, _run_pointer_doubling(boundary_paths, keys), keys)
    return paths.drop("done")


def _run_pointer_doubling(paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    with ScratchSpace(paths.sparkSession) as scratch:
        paths = scratch.store(paths)
        unfinished_count = _count_unfinished(paths)
        while previous_count := unfinished_count:
            previous_paths, paths = paths, scratch.store(
                _extend_paths(paths, paths, keys)
            )
            scratch.release(previous_paths)
            if (unfinished_count := _count_unfinished(paths)) == previous_count:
                raise ValueError("the links form a cycle")
        return materialize(paths)


def _count_unfinished(paths: DataFrame) -> int:
    return paths.where("NOT done").count()


def _extend_paths(
    paths: DataFrame, next_paths: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Extend each unfinished path with the path in `next_paths` that starts at its last node."""
    next_paths = next_paths.selectExpr(
        *keys, "node AS via", "last", "steps AS more", "done"
    )
    unfinished = paths.where("NOT done").selectExpr(
        *keys, "node", "last AS via", "steps"
    )
    extended = skew_join(unfinished, next_paths, [*keys, "via"])
    return paths.where("done").union(
        extended.selectExpr(*keys, "node", "last", "steps + more", "done")
    )


def _extend_within_batches(
    paths: DataFrame, keys: list[str], near: Sequence[str] = ()
) -> DataFrame:
    """Extend each path as far as possible using only the paths in the same Arrow batch."""

    def follow_links(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            node_index = pd.MultiIndex.from_frame(pdf[[*keys, "node"]])
            next_row = node_index.get_indexer(
                pd.MultiIndex.from_frame(pdf[[*keys, "last"]])
            )
            last, steps, done = (
                pdf[name].to_numpy(copy=True) for name in ("last", "steps", "done")
            )
            for _ in range(len(pdf).bit_length()):
                active_rows = np.flatnonzero(~done & (next_row >= 0))
                via = next_row[active_rows]
                steps[active_rows] += steps[via]
                last[active_rows], done[active_rows], next_row[active_rows] = (
                    last[via],
                    done[via],
                    next_row[via],
                )
            yield pdf.assign(last=last, steps=steps, done=done)

    sort_cols = [*keys, *near, "node"]
    sorted_paths = (
        paths.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(*near)
    )
    return sorted_paths.mapInPandas(follow_links, sorted_paths.schema)
