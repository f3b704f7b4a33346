"""Activity metrics per wiki, day and site family. Distinct user counts avoid collecting users into sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changetide.functions.sketches import distinct_sketch
from changetide.functions.times import utc_date
from changetide.operators.changes import human_changes, parse_payload_fields
from changetide.operators.sites import with_site
from changetide.schemas import POSITION_KEYS

_LOG_FIELDS = "type string, user string, log_type string, log_action string, log_params map<string, string>"


def daily_activity(changes: DataFrame) -> DataFrame:
    """Aggregate change counts, distinct human editors, and bytes added and removed per UTC day and wiki."""
    return (
        changes.filter("wiki IS NOT NULL")
        .withColumn("growth", F.expr("length.new - coalesce(length.old, 0)"))
        .groupBy(utc_date("arrival_ts").alias("day"), "wiki")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr("count_if(type = 'edit') AS edits"),
            F.expr("count_if(type = 'new') AS new_pages"),
            F.expr("count_if(bot) AS bot_changes"),
            F.expr("count_if(minor) AS minor_changes"),
            F.expr("count(DISTINCT if(NOT bot, user, NULL)) AS editors"),
            F.expr("sum(greatest(growth, 0)) AS bytes_added"),
            F.expr("sum(greatest(-growth, 0)) AS bytes_removed"),
        )
    )


def site_rollup(changes: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up change and distinct user counts by wiki, language and family, with a grand total.

    Changes are pre-aggregated by wiki and user to reduce the input to the join and the four-level rollup.
    """
    user_counts = (
        changes.filter("wiki IS NOT NULL")
        .groupBy("wiki", "user")
        .agg(F.expr("count(*) AS changes"), F.expr("count_if(bot) AS bot_changes"))
    )
    return (
        with_site(user_counts, sites)
        .rollup("family", "lang", "wiki")
        .agg(
            F.expr(
                "array('wiki', 'lang', 'family', 'all')[bit_count(grouping_id())] AS level"
            ),
            F.expr("sum(changes) AS changes"),
            F.expr("sum(bot_changes) AS bot_changes"),
            F.expr("count(DISTINCT user) AS users"),
        )
        .select("level", "family", "lang", "wiki", "changes", "bot_changes", "users")
    )


def daily_editor_sketches(changes: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of human `editors` per wiki and UTC day."""
    editors = human_changes(changes).dropna(subset=["wiki", "user"])
    return editors.groupBy("wiki", utc_date("arrival_ts").alias("day")).agg(
        distinct_sketch("user").alias("editors")
    )


def active_editors(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct editors for each sketch's day and for the trailing `window_days` days, inclusive."""
    return (
        sketches.withColumn("age", F.expr(f"explode(sequence(0, {window_days - 1}))"))
        .groupBy("wiki", F.expr("date_add(day, age) AS day"))
        .agg(
            F.expr(
                "max(if(age = 0, hll_sketch_estimate(editors), NULL)) AS daily_editors"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(editors)) AS weekly_editors"),
        )
        .filter("daily_editors IS NOT NULL")
    )


def count_log_actions(archive: DataFrame) -> DataFrame:
    """Count deduplicated log events by type and action, using raw fields omitted from the declared schema."""
    return (
        parse_payload_fields(archive, schema=StructType.fromDDL(_LOG_FIELDS))
        .filter("type = 'log' AND log_type IS NOT NULL AND log_action IS NOT NULL")
        .selectExpr(
            *POSITION_KEYS,
            "log_type",
            "log_action",
            "user",
            "size(log_params) > 0 AS has_params",
        )
        .distinct()
        .groupBy("log_type", "log_action")
        .agg(
            F.expr("count(*) AS actions"),
            F.expr("count(DISTINCT user) AS users"),
            F.expr("count_if(has_params) AS with_params"),
        )
    )
