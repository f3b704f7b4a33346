"""Registry of plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changetide.plans import (
    activity,
    archive,
    counts,
    feed,
    live,
    log,
    models,
    pages,
    payloads,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: member
    for module in (feed, counts, payloads, archive, log, live, activity, pages, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(plan_name: str) -> str | None:
    """Return the DuckDB query equivalent to a plan, or None if it has none."""
    return getattr(
        inspect.getmodule(PLANS[plan_name]), f"{plan_name.upper()}_SQL", None
    )
