"""Validation rules that label why a log record is rejected or excluded from the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.functions.json_text import is_single_json_value, payload_text
from changetide.operators.changes import EXCLUDED_TYPES, parse_payload_fields


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Parse the schema fields and add `reason`: the first validation rule the record fails, or null if valid."""
    payload = payload_text()
    parse_error = (
        F.when(~payload.rlike(r"[^ \t\r\n]"), "blank")
        .when(~is_single_json_value(payload), "malformed")
        .otherwise("not_object")
    )
    reason = (
        F.when(F.expr("value IS NULL"), "null_value")
        .when(F.expr("NOT is_valid_utf8(string(value))"), "bad_utf8")
        .when(~F.col("readable"), parse_error)
        .when(F.col("mistyped"), "wrong_type")
        .when(F.expr("bot IS NULL OR type IS NULL"), "missing_field")
    )
    return parse_payload_fields(records).withColumn("reason", reason)


def with_count_outcome(records: DataFrame) -> DataFrame:
    """Add `outcome`: the first reason the record is excluded from the counts, or 'counted'."""
    outcome = (
        F.when(F.expr("value IS NULL"), "null_value")
        .when(~F.col("readable"), "unreadable")
        .when(F.expr("bot IS NULL"), "no_bot_flag")
        .when(F.col("bot"), "bot")
        .when(F.expr("type IS NULL"), "no_type")
        .when(F.col("type").isin(*EXCLUDED_TYPES), "excluded_type")
        .otherwise("counted")
    )
    return parse_payload_fields(records, "bot", "type").withColumn("outcome", outcome)
