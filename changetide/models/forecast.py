"""Forecast each wiki's hourly volume one week ahead as level * hour-of-day factor * day-of-week factor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetide.functions.times import DAY, HOUR, MICROS_PER_SECOND, bucket_number
from changetide.models.holdout import EvaluationResult
from changetide.operators.counts import time_span
from changetide.workspace import materialize, materialize_measuring

_HOURS_PER_WEEK = 7 * 24
# A wiki's own seasonality outweighs the global prior once a factor's expected change count exceeds this value.
_PRIOR_CHANGES = 200


def forecast_traffic(changes: DataFrame) -> EvaluationResult:
    """Forecast the seven full days before the history's last date, training on the preceding hours.

    The level and seasonal factors use medians across weeks, making them robust to a single replay or outage.
    The metrics are the squared errors of the forecast and of two baselines: seasonal naive (the previous
    week) and the per-wiki mean. After the initial aggregation, all steps run on one row per wiki and hour.
    """
    min_micros, max_micros = (
        micros or 0 for micros in time_span(changes, "arrival_ts")
    )
    test_start = max_micros // (DAY * MICROS_PER_SECOND) * 24 - _HOURS_PER_WEEK
    training_hours = test_start - min_micros // (HOUR * MICROS_PER_SECOND)

    bucketed = changes.select(
        "wiki", (bucket_number("arrival_ts", HOUR) - test_start).alias("hour")
    )
    hourly_counts = _fill_missing_hours(
        materialize(
            bucketed.filter(f"hour < {_HOURS_PER_WEEK}").groupBy("wiki", "hour").count()
        )
    )
    hour_profile, weekday_profile = (
        _fit_seasonal_profile(hourly_counts.filter("trains"), season_col)
        for season_col in ("time_of_day", "weekday")
    )
    wiki_window = Window.partitionBy("wiki")
    forecasts = (
        hourly_counts.groupBy("wiki", "weekday", "time_of_day")
        .agg(
            F.expr("sum(if(hour >= 0, count, 0)) AS actual"),
            F.expr(
                f"sum(if(hour BETWEEN -{_HOURS_PER_WEEK} AND -1, count, 0)) AS week_before"
            ),
            F.expr("sum(if(hour < 0, count, 0)) AS seen"),
        )
        .join(
            hour_profile.selectExpr("wiki", "time_of_day", "factor AS hour_factor"),
            ["wiki", "time_of_day"],
        )
        .join(weekday_profile, ["wiki", "weekday"], "left")
        .withColumns(
            {
                "all_seen": F.sum("seen").over(wiki_window),
                "level": F.max("level").over(wiki_window),
            }
        )
        .withColumn("forecast", F.expr("level * hour_factor * coalesce(factor, 1)"))
    )
    forecasts, metrics = materialize_measuring(
        forecasts,
        squared_error="sum(pow(forecast - actual, 2))",
        squared_error_of_week_before="sum(pow(week_before - actual, 2))",
        squared_error_of_mean=f"sum(pow(all_seen / {training_hours} - actual, 2))",
    )
    hour_start = f"timestamp_seconds((24 * weekday + time_of_day + {test_start}) * {HOUR}) AS hour_start"
    return EvaluationResult(
        "traffic forecast",
        forecasts.selectExpr("wiki", hour_start, "actual", "forecast"),
        metrics,
    )


def _fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Zero-fill the hourly `count` over the training days and test week for each wiki seen in training.

    Training days, flagged by `trains`, are the earlier days on which the feed delivered any data, so
    full-day outages do not bias the levels downward.
    """
    training_days = (
        counts.filter("hour < 0")
        .agg(F.expr("collect_set(floor(hour / 24))"))
        .first()[0]
    )
    days = F.lit(sorted([*training_days, *range(7)]))
    return (
        counts.filter("hour < 0 AND wiki IS NOT NULL")
        .select("wiki")
        .distinct()
        .withColumn("day", F.explode(days))
        .selectExpr(
            "wiki", "explode(sequence(24L * day, 24L * day + 23)) AS hour", "day"
        )
        .join(counts, ["wiki", "hour"], "left")
        .fillna(0, "count")
        .selectExpr(
            "*",
            "day < 0 AS trains",
            "pmod(day, 7) AS weekday",
            "pmod(hour, 24) AS time_of_day",
        )
    )


def _fit_seasonal_profile(train_df: DataFrame, season_col: str) -> DataFrame:
    """Estimate each wiki's hourly `level` and a seasonal `factor` for each value of `season_col`.

    Per-wiki factors are shrunk toward the global factor, which is in turn shrunk toward 1.
    """
    factor = F.lit(1.0)
    for window in (
        Window.partitionBy(season_col),
        Window.partitionBy(season_col, "wiki"),
    ):
        observed, expected = (
            F.expr(f"sum({rate_col} * hours)").over(window)
            for rate_col in ("rate", "level")
        )
        factor = (observed + factor * _PRIOR_CHANGES) / (expected + _PRIOR_CHANGES)
    return (
        train_df.groupBy("wiki", season_col, F.expr("floor(day / 7)"))
        .agg(F.expr("avg(count) AS rate"), F.expr("count(*) AS hours"))
        .groupBy("wiki", season_col)
        .agg(
            F.expr("percentile(rate, 0.5, hours) AS rate"),
            F.expr("sum(hours) AS hours"),
        )
        .withColumn("level", F.avg("rate").over(Window.partitionBy("wiki")))
        .select("wiki", season_col, "level", factor.alias("factor"))
    )
