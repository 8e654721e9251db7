"""Queries for team form and streaks."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import form
from touchline.sources.tables import read_team_games


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results and its league rank based on them."""
    return form.recent_form(read_team_games(spark, data_dir))


def unbeaten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current unbeaten streaks per season."""
    return form.unbeaten_runs(read_team_games(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points, form and unbeaten streak before each game."""
    return form.rolling_form(read_team_games(spark, data_dir))


def record_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time longest winning, unbeaten, winless, losing and clean-sheet streaks."""
    return form.longest_streaks(read_team_games(spark, data_dir))
