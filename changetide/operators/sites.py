"""Enrichment from the sites lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changetide.operators.joins import skew_join

UNKNOWN = "unknown"


def with_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the `family` and `lang` of each row's wiki, defaulting to 'unknown' for unmatched wikis or nulls."""
    enriched_df = skew_join(
        df, sites.select("wiki", "family", "lang"), ["wiki"], "left"
    )
    return enriched_df.fillna(UNKNOWN, ["family", "lang"])
