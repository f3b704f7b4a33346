"""Plans that train models on the change history. Each logs its evaluation metrics and returns the model output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.models.clusters import cluster_editors
from changetide.models.edit_scores import score_bots, score_revert_risk
from changetide.models.forecast import forecast_traffic
from changetide.models.recommendations import recommend_pages
from changetide.models.topics import summary_topics
from changetide.sources.tables import read_table


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's edits for bot likelihood, to detect unflagged bots."""
    return score_bots(read_table(spark, data_dir, "change_history")).reported()


def revert_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's edits for revert risk, so patrollers can review the riskiest first."""
    return score_revert_risk(read_table(spark, data_dir, "change_history")).reported()


def editor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editors into six clusters by their editing patterns."""
    return cluster_editors(read_table(spark, data_dir, "change_history")).reported()


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each wiki's hourly volume one week ahead, and return it alongside the actuals."""
    return forecast_traffic(read_table(spark, data_dir, "change_history")).reported()


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten articles for each editor to work on next."""
    return recommend_pages(read_table(spark, data_dir, "change_history")).reported()


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from edit summaries and return each wiki's topic distribution."""
    return summary_topics(read_table(spark, data_dir, "change_history")).reported()
