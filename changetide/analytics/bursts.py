"""Alert rate limiting without a sequential scan of each account's events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.functions.times import MICROS_PER_SECOND
from changetide.operators.chains import resolve_chain_ends
from changetide.operators.ordered import with_running_aggregates
from changetide.workspace import materialize


def throttle_events(
    events: DataFrame, keys: Sequence[str], time_col: str, cooldown_seconds: int
) -> DataFrame:
    """Keep the first event per key, then each event at least `cooldown_seconds` after the last one kept.

    Timestamps must be unique within a key. To avoid sequential processing, each event is linked to the
    latest event at least one cooldown earlier. Its chain length is the maximum number of events that can
    be kept before it, so the n-th event kept is the earliest whose chain has n - 1 links.
    """
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    nodes = materialize(events.withColumn("node", F.unix_micros(time_col)))
    if nodes.isEmpty():
        return nodes.drop("node")
    timeline = nodes.selectExpr(
        *keys,
        "node",
        f"stack(2, node, false, node, node - {cooldown_micros}, true, NULL) AS (at, asks, seen)",
    )
    links = with_running_aggregates(
        timeline,
        keys,
        ["at", "asks"],
        F.expr(f"at div {cooldown_micros}"),
        link=(F.max, "seen"),
    )
    retained_nodes = (
        resolve_chain_ends(links.filter("asks"), keys)
        .groupBy(*keys, "steps")
        .agg(F.min("node").alias("node"))
    )
    return nodes.join(retained_nodes, [*keys, "node"], "left_semi").select(
        *events.columns
    )
