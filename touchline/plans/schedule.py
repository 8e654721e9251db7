"""Queries for upcoming fixtures and schedule analysis."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models.seasons import simulate_seasons
from touchline.operators import schedule
from touchline.sources.tables import read_matches, read_team_games


def next_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's next scheduled match."""
    return schedule.next_fixtures(read_matches(spark, data_dir))


def title_race_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's best and worst possible final position and its title status (won, lost or open)."""
    return schedule.title_race(read_matches(spark, data_dir))


def season_outcome_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's final points and title, top-four and bottom-three probabilities from 2,000 simulations."""
    return simulate_seasons(read_matches(spark, data_dir))


def remaining_schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean opponent strength over all remaining fixtures and over the next five."""
    return schedule.schedule_strength(read_matches(spark, data_dir))


def fixture_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' form and head-to-head record for every scheduled match."""
    return schedule.fixture_previews(read_matches(spark, data_dir))


def rest_and_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rest hours before each game and its game count in the preceding 14 days."""
    return schedule.rest_and_congestion(read_team_games(spark, data_dir))
