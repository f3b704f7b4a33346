"""Mergeable sketches for approximate aggregation over large datasets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a non-null column, hashing values first so empty strings are not skipped."""
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_LG_CONFIG_K)
