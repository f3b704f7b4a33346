"""A star schema for reporting, with one fact row per change and user, page and site dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changetide.operators.joins import skew_join
from changetide.operators.ordered import with_row_number
from changetide.operators.sites import with_site
from changetide.schemas import PAGE_KEYS, TABLES
from changetide.sinks.tables import append_batch, read_batches
from changetide.workspace import exists

# Columns that uniquely identify a member of each dimension.
_DIMENSION_NATURAL_KEYS = {"user": ["user"], "page": list(PAGE_KEYS), "site": ["wiki"]}
_TABLE_SCHEMAS = {
    "user": "user_key bigint, user string",
    "page": "page_key bigint, wiki string, title string",
    "site": "site_key bigint, wiki string, family string",
    "fact": (
        "arrival_ts timestamp, event_id string, type string, run int, user_key bigint, page_key bigint, site_key bigint"
    ),
}


class Warehouse:
    """Manage the `user`, `page`, `site` and `fact` tables in `folder`. Loads must not run concurrently.

    Dimension members get a stable surrogate key when first seen. All null users map to a single member.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def load(self, changes: DataFrame, sites: DataFrame, run: int) -> None:
        """Append typed changes to the fact table and insert any new dimension members.

        Loading is idempotent: retrying a `run` only completes its unfinished writes.
        """
        if exists(self.spark, f"{self.folder}/fact/batch-{run}"):
            return
        append_batch(
            changes.filter("wiki IS NULL OR title IS NULL"),
            f"{self.folder}/set_aside",
            run,
        )
        valid_changes = changes.dropna(subset=PAGE_KEYS).withColumns(
            {"event_id": F.col("meta.id"), "run": F.lit(run)}
        )
        facts = valid_changes
        for dimension, key_columns in _DIMENSION_NATURAL_KEYS.items():
            # Struct equality treats null fields as equal, which makes the join key null-safe.
            natural_key = F.struct(*key_columns).alias("member")
            new_members = (
                valid_changes.select(*key_columns).distinct().select("*", natural_key)
            )
            new_members = new_members.join(
                self.table(dimension).select(natural_key), "member", "left_anti"
            )
            self._add_members(
                dimension,
                with_site(new_members, sites) if dimension == "site" else new_members,
                run,
            )
            key_lookup = self.table(dimension).select(natural_key, f"{dimension}_key")
            facts = skew_join(
                facts.withColumn("member", natural_key), key_lookup, ["member"]
            )
        self._append("fact", facts, run)

    def table(self, name: str) -> DataFrame:
        """Read the fact table or a dimension table by name."""
        return read_batches(
            self.spark,
            f"{self.folder}/{name}",
            StructType.fromDDL(_TABLE_SCHEMAS[name]),
        )

    def set_aside(self) -> DataFrame:
        """Read the changes quarantined for having a null `wiki` or `title`."""
        return read_batches(
            self.spark, f"{self.folder}/set_aside", TABLES["change_history"]
        )

    def read(self) -> DataFrame:
        """Return the fact table joined to its dimensions."""
        facts = skew_join(
            self.table("fact"), self.table("site").drop("wiki"), ["site_key"]
        )
        facts = skew_join(
            skew_join(facts, self.table("user"), ["user_key"]),
            self.table("page"),
            ["page_key"],
        )
        dimension_columns = [
            "user_key",
            "user",
            "page_key",
            *PAGE_KEYS,
            "site_key",
            "family",
        ]
        return facts.select("arrival_ts", "event_id", "type", "run", *dimension_columns)

    def _add_members(self, dimension: str, new_members: DataFrame, run: int) -> None:
        (max_key,) = (
            self.table(dimension)
            .selectExpr(f"zeroifnull(max({dimension}_key))")
            .first()
        )
        numbered = with_row_number(
            new_members, [], _DIMENSION_NATURAL_KEYS[dimension], "number"
        )
        self._append(
            dimension,
            numbered.withColumn(f"{dimension}_key", F.col("number") + max_key),
            run,
        )

    def _append(self, name: str, df: DataFrame, run: int) -> None:
        append_batch(
            df.select(*StructType.fromDDL(_TABLE_SCHEMAS[name]).names),
            f"{self.folder}/{name}",
            run,
        )
