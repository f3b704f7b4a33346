"""Graph algorithms on edge lists with the columns `source` and `target`.

Each algorithm runs to convergence regardless of path length and materializes every iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.operators.joins import skew_join
from changetide.workspace import ScratchSpace, materialize

_EDGES_PER_SLICE = 500_000
# Maximum ratio of extended paths to known paths in one iteration.
_MAX_JOIN_EXPANSION = 4


def shortest_paths(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the shortest `distance` from each `source` to every other reachable `target` within `keys`.

    Every undiscovered shortest path starts with one of the longest found so far (the frontier), so only those are
    extended, using all known paths no longer than a stride. The stride doubles the search depth along sparse chains
    and falls back to single hops in dense regions, where long strides would produce many duplicate pairs.
    Each iteration writes only the newly discovered paths.
    """
    path_keys = [*keys, "source", "target"]
    min_distance = F.expr("min(distance) AS distance")
    with ScratchSpace(edges.sparkSession) as scratch:
        path_batches, depth = [
            scratch.store(
                edges.where("source <> target")
                .selectExpr(*path_keys, "1 AS distance")
                .distinct()
            )
        ], 1
        while True:
            known_paths = scratch.together(path_batches)
            frontier = (
                path_batches[-1]
                .where(f"distance = {depth}")
                .selectExpr(*keys, "source", "target AS via")
            )
            next_paths = known_paths.withColumnRenamed("source", "via")
            stride = _choose_stride(frontier, next_paths, keys, depth)
            if stride is None:
                return materialize(known_paths)
            extended = skew_join(
                frontier, next_paths.where(f"distance <= {stride}"), [*keys, "via"]
            )
            candidates = extended.where("source <> target").selectExpr(
                *path_keys, f"distance + {depth} AS distance"
            )
            active_source_paths = skew_join(
                known_paths,
                frontier.drop("via").distinct(),
                [*keys, "source"],
                "left_semi",
            )
            new_paths = (
                candidates.unionByName(active_source_paths)
                .groupBy(*path_keys)
                .agg(min_distance)
                .where(f"distance > {depth}")
            )
            path_batches.append(scratch.store(new_paths))
            depth += stride


def _choose_stride(
    frontier: DataFrame, next_paths: DataFrame, keys: Sequence[str], depth: int
) -> int | None:
    """Return the largest stride within the join expansion limit (at least 1), or `None` if no path can be extended."""
    strides = [2**power for power in range(depth.bit_length())]
    join_size_exprs = [
        f"count(source) * count_if(distance <= {stride}) AS by_{stride}"
        for stride in strides
    ]
    known_count, *join_sizes = (
        frontier.unionByName(next_paths, allowMissingColumns=True)
        .groupBy(*keys, "via")
        .agg(F.expr("count(distance) AS known"), *map(F.expr, join_size_exprs))
        .selectExpr("sum(known)", *[f"sum(by_{stride})" for stride in strides])
        .first()
    )
    if not join_sizes[0]:
        return None
    return max(
        (
            stride
            for stride, size in zip(strides, join_sizes)
            if size <= _MAX_JOIN_EXPANSION * known_count
        ),
        default=1,
    )


def connected_components(
    edges: DataFrame, edges_per_slice: int = _EDGES_PER_SLICE
) -> DataFrame:
    """Label each `node` of an undirected graph with a `root`, an arbitrary representative of its component.

    Tasks contract bounded slices of the edges to one root per local component. A node that appears
    in several slices connects their roots, and those connections are the edges of the next iteration.
    Roots are chosen by a hash reseeded every iteration, so even a long path shrinks by a constant factor.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        levels, edges = [], scratch.store(edges.select("source", "target"))
        for iteration in count():
            symmetric_edges = edges.selectExpr(
                "stack(2, source, target, target, source) AS (source, target)"
            )
            sorted_edges = symmetric_edges.repartitionByRange(
                "source", "target"
            ).sortWithinPartitions("source")
            local_roots = scratch.store(
                _collapse_slices(sorted_edges, edges_per_slice, iteration)
            )
            scratch.release(edges)
            levels.append(local_roots.groupBy("node").agg(F.expr("min(root) AS root")))
            root_edges = skew_join(
                local_roots.toDF("node", "source"),
                levels[-1].toDF("node", "target"),
                ["node"],
            )
            edges = scratch.store(
                root_edges.where("source <> target").drop("node").distinct()
            )
            if edges.isEmpty():
                break
        roots = levels.pop()
        for level in reversed(levels):
            merged = skew_join(level, roots.toDF("root", "final"), ["root"], "left")
            roots = scratch.store(
                merged.selectExpr("node", "coalesce(final, root) AS root")
            )
        return materialize(roots)


def _collapse_slices(edges: DataFrame, edges_per_slice: int, seed: int) -> DataFrame:
    def collapse_partition(batches):
        import numpy as np
        import pandas as pd

        def find_roots(pdf):
            codes, nodes = pd.factorize(pd.concat([pdf["source"], pdf["target"]]))
            hashes = pd.util.hash_array(
                pd.util.hash_array(nodes.to_numpy(), categorize=False) + np.uint64(seed)
            )
            hash_order = np.argsort(hashes)
            endpoints = np.argsort(hash_order)[codes].reshape(2, -1)
            root = np.arange(len(nodes))
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(root, root[root]):
                    root = root[root]
                endpoints = root[endpoints]
            return pd.DataFrame(
                {"node": nodes[hash_order], "root": nodes[hash_order[root]]}
            )

        buffer = []
        for pdf in batches:
            buffer.append(pdf)
            if sum(map(len, buffer)) >= edges_per_slice:
                yield find_roots(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_roots(pd.concat(buffer))

    return edges.mapInPandas(collapse_partition, edges.toDF("node", "root").schema)
