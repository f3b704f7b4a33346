"""Epoch-aligned time buckets that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400
MICROS_PER_SECOND = 1_000_000

_SECONDS_PER_UNIT = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY}


def to_seconds(duration: int | str) -> int:
    """Convert a duration, given in seconds or as a string like "5 minutes", to whole seconds."""
    if isinstance(duration, int):
        return duration
    amount, _, unit = duration.partition(" ")
    if not amount.isdigit() or unit.removesuffix("s") not in _SECONDS_PER_UNIT:
        raise ValueError(f"expected a duration such as '10 seconds', got {duration!r}")
    return int(amount) * _SECONDS_PER_UNIT[unit.removesuffix("s")]


def _bucket_sql(column: str, seconds: int) -> str:
    return f"((unix_seconds(`{column}`) - pmod(unix_seconds(`{column}`), {seconds})) div {seconds})"


def bucket_number(column: str, seconds: int) -> Column:
    """Return a timestamp's bucket index: the number of whole `seconds`-long intervals since the epoch."""
    return F.expr(_bucket_sql(column, seconds))


def floor_time(column: str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its `seconds`-long bucket."""
    return F.expr(f"timestamp_seconds({_bucket_sql(column, seconds)} * {seconds})")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int({_bucket_sql(column, DAY)}))")


def utc_hour(column: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.expr(f"int(pmod({_bucket_sql(column, HOUR)}, 24))")


def timestamp_literal(epoch_micros: int | None, offset_seconds: int = 0) -> Column:
    """Build a timestamp literal. `None` yields null, so comparisons against it match no rows."""
    micros = (
        None
        if epoch_micros is None
        else epoch_micros + offset_seconds * MICROS_PER_SECOND
    )
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
