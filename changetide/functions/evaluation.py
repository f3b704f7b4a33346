"""Helpers to avoid repeated evaluation of expensive Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so predicate pushdown cannot duplicate its evaluation."""
    return F.explode_outer(F.array(expr))
