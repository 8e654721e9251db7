"""Queries for current and point-in-time league standings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.audits import apply_deductions
from touchline.operators import progress, standings
from touchline.sources.tables import read_matches, read_table, read_team_games
from touchline.storage.scratch import new_scratch_path


def build_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each league's basic table, ranked with and without goals scored as a tiebreaker."""
    return standings.league_table(read_team_games(spark, data_dir))


def build_points_deductions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each league's official table as of 10 February 2023, applying awarded results and points deductions."""
    deductions, aliases = (
        read_table(spark, data_dir, name)
        for name in ("points_deductions", "team_aliases")
    )
    folder = new_scratch_path(spark, "deductions")
    return apply_deductions(
        read_matches(spark, data_dir), deductions, aliases, date(2023, 2, 10), folder
    ).rows


def compute_team_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win rate, clean sheets and per-game rates as unformatted values."""
    return standings.team_rates(read_team_games(spark, data_dir))


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's maximum points, expected points and resulting position after 38 games."""
    return standings.projected_table(read_team_games(spark, data_dir))


def compute_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's change in position over its league's latest matchday."""
    return standings.position_movement(read_team_games(spark, data_dir))


def build_home_away_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate home and away standings for each league."""
    return standings.venue_tables(read_team_games(spark, data_dir))


def build_matchday_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each league's standings after every matchday, for use in position charts."""
    return progress.matchday_tables(read_team_games(spark, data_dir))


def compute_position_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variation in each team's position and the matchday from which it stopped changing."""
    return progress.position_stability(
        progress.matchday_tables(read_team_games(spark, data_dir))
    )


def build_month_end_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each league's standings as of the last day of each month."""
    return progress.month_end_tables(read_team_games(spark, data_dir))


def backtest_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error between expected and final points in completed seasons, by number of games played."""
    return progress.projection_errors(read_matches(spark, data_dir))
