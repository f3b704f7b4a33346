"""Time-based train/test splitting and the result type shared by all models."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetide.functions.times import DAY, MICROS_PER_SECOND, timestamp_literal
from changetide.operators.counts import time_span

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's output and evaluation metrics. A metric is `None` if it cannot be computed from the data."""

    model: str
    rows: DataFrame
    quality: dict[str, float | None]

    def reported(self) -> DataFrame:
        """Log the evaluation metrics and return the output rows."""
        _log.info(
            "%s: %s",
            self.model,
            ", ".join(f"{name}={value}" for name, value in self.quality.items()),
        )
        return self.rows


def last_day_start(changes: DataFrame) -> int | None:
    """Return the start of the latest UTC arrival date, in epoch microseconds."""
    _, max_micros = time_span(changes, "arrival_ts")
    return (
        None
        if max_micros is None
        else max_micros - max_micros % (DAY * MICROS_PER_SECOND)
    )


def in_last_week(changes: DataFrame) -> Column:
    """Return the holdout predicate: rows that arrived on the table's last UTC date or the six preceding days."""
    return F.col("arrival_ts") >= timestamp_literal(last_day_start(changes), -6 * DAY)
