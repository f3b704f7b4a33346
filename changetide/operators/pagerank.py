"""PageRank, iterated to convergence.

With uniform teleportation and uniform redistribution from dangling nodes, the scores are proportional
to the solution of `mass = 1 + propagate(mass)`, where `propagate` sends a damped contribution along
every edge. The solver tracks an estimate and its `residual`. The maximum residual bounds every node's
relative error.

Power iteration would need over a hundred passes on graphs with closed cycles. Instead, each iteration
propagates the residual for a few steps and takes the best linear combination of the results (restarted
GMRES), which roughly halves the passes. Only a small Gram matrix is collected to the driver.

The links are partitioned once and cached, so propagation shuffles only scores. To handle skew, the
links of a high-degree node are sharded up front and its score is replicated to each shard.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.operators.joins import skew_join
from changetide.workspace import cached, materialize, materialize_measuring

_PUSHES_PER_CYCLE = 8


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    links_per_shard: int = 100_000,
) -> DataFrame:
    """Compute the `score` of each `node` to a relative `tolerance`, given distinct `source` to `target` edges."""
    out_degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.expr("count(*) AS degree")
    )
    node_cols = {
        "id": F.monotonically_increasing_id(),
        "shards": F.expr(f"coalesce(degree, 0) div {links_per_shard} + 1"),
    }
    indexed_nodes = materialize(
        nodes.join(out_degrees, "node", "left").withColumns(node_cols)
    )
    state = indexed_nodes.selectExpr("id", "shards", "0D AS mass", "1D AS residual")
    max_residual = 1.0
    with cached(
        materialize(_build_weighted_links(indexed_nodes, edges, damping)).repartition(
            "id", "shard"
        )
    ) as links:
        # Populate the cache first: Spark only uses its partitioning once it is materialized.
        links.count()
        while max_residual > tolerance:
            state, max_residual = _run_iteration(state, links, tolerance / 10)
    total_mass = state.agg(F.sum("mass")).scalar()
    return indexed_nodes.join(state, "id").select(
        *nodes.columns, (F.col("mass") / total_mass).alias("score")
    )


def _build_weighted_links(
    indexed_nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build weighted edges between node IDs, plus a null-weight self-loop for every node."""
    source_nodes = indexed_nodes.selectExpr(
        "node AS source", "id", "degree", "shards AS own_shards"
    )
    target_nodes = indexed_nodes.selectExpr(
        "node AS target", "id AS receiver", "shards"
    )
    links = skew_join(
        skew_join(edges, source_nodes, ["source"]), target_nodes, ["target"]
    ).selectExpr(
        "id",
        "pmod(xxhash64(receiver), own_shards) AS shard",
        "receiver",
        "shards",
        f"{damping!r}D / degree AS weight",
    )
    return links.union(
        indexed_nodes.selectExpr("id", "0L", "id", "shards", "double(NULL)")
    )


def _run_iteration(
    state: DataFrame, links: DataFrame, residual_threshold: float
) -> tuple[DataFrame, float]:
    """Run one GMRES cycle and return the updated state and its maximum absolute residual."""
    step_pairs = combinations_with_replacement(range(_PUSHES_PER_CYCLE + 1), 2)
    propagated_df, metrics = materialize_measuring(
        _propagate_residuals(state, links, residual_threshold),
        unmixed=f"coalesce(sum(abs(idle + r{_PUSHES_PER_CYCLE})), 0)",
        **{f"{i},{j}": f"coalesce(sum(r{i} * r{j}), 0)" for i, j in step_pairs},
    )
    # Use the least-squares weights unless they do worse than power iteration, which is guaranteed to converge.
    for weights in (_solve_residual_weights(metrics), [1.0] * _PUSHES_PER_CYCLE):
        state = _update_estimate(propagated_df, weights)
        norms = (
            state.selectExpr(
                "sum(abs(residual)) AS total", "max(abs(residual)) AS largest"
            )
            .fillna(0)
            .first()
        )
        if norms.total <= metrics["unmixed"]:
            break
    return state, norms.largest


def _propagate_residuals(
    state: DataFrame, links: DataFrame, residual_threshold: float
) -> DataFrame:
    """Return each node's mass, its residual split into `idle` and `r0`, and `r0` after each step (r1, r2, ...).

    Residuals within `residual_threshold` of zero are not propagated, so later iterations process only
    the unconverged parts of the graph. Self-loops preserve each node's own columns between steps.
    """
    is_active = F.abs("residual") > residual_threshold
    active_df = state.filter(is_active).selectExpr("id", "shards", "residual AS r0")
    for step in range(_PUSHES_PER_CYCLE):
        self_loop_exprs = [
            f"sum(if(weight IS NULL, r{i}, NULL)) AS r{i}" for i in range(step + 1)
        ]
        agg_exprs = [
            "max(shards) AS shards",
            *self_loop_exprs,
            f"sum(weight * r{step}) AS r{step + 1}",
        ]
        replicated_df = active_df.selectExpr(
            "* EXCEPT (shards)", "explode(sequence(0, shards - 1)) AS shard"
        )
        contributions = links.join(replicated_df.hint("shuffle_hash"), ["id", "shard"])
        active_df = contributions.groupBy(F.expr("receiver AS id")).agg(
            *map(F.expr, agg_exprs)
        )
    base_df = state.select(
        "id", "shards", "mass", F.when(~is_active, F.col("residual")).alias("idle")
    )
    combined_df = base_df.unionByName(active_df, allowMissingColumns=True)
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined_df.columns[2:]
    ]
    return combined_df.groupBy("id", "shards").agg(*sum_exprs)


def _solve_residual_weights(inner_products: dict[str, float]) -> list[float]:
    """Solve for the least-squares weights of the propagated residuals that minimize the remaining residual."""
    size = _PUSHES_PER_CYCLE + 1
    gram = np.array(
        [
            [inner_products[f"{min(i, j)},{max(i, j)}"] for j in range(size)]
            for i in range(size)
        ]
    )
    diff_matrix = np.eye(size, size - 1) - np.eye(size, size - 1, k=-1)
    normal_matrix = diff_matrix.T @ gram @ diff_matrix
    scale = 1 / np.sqrt(np.where(np.diag(normal_matrix) > 0, np.diag(normal_matrix), 1))
    weights = np.linalg.lstsq(
        normal_matrix * np.outer(scale, scale),
        scale * (diff_matrix.T @ gram[0]),
        rcond=1e-14,
    )[0]
    return (weights * scale).tolist()


def _update_estimate(state: DataFrame, weights: list[float]) -> DataFrame:
    mass_delta = " + ".join(
        f"{weight!r}D * r{step}" for step, weight in enumerate(weights)
    )
    residual_delta = " + ".join(
        f"{weight!r}D * (r{step} - r{step + 1})" for step, weight in enumerate(weights)
    )
    return state.selectExpr(
        "id",
        "shards",
        f"mass + {mass_delta} AS mass",
        f"idle + r0 - ({residual_delta}) AS residual",
    )
