"""Queries that aggregate across all seasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import history, neighbours, sketches
from touchline.sinks.tables import write_and_read_table
from touchline.sources.tables import (
    read_games,
    read_listing,
    read_matches,
    read_team_games,
)
from touchline.storage.scratch import new_scratch_path


def all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all-time standings per competition, with titles and best finishes."""
    return history.all_time_table(read_matches(spark, data_dir))


def division_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotions and relegations, with each team's points per game before and after."""
    return history.division_moves(read_team_games(spark, data_dir))


def points_needed_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical points per game for each final position, by league size."""
    return history.points_by_position(read_matches(spark, data_dir))


def home_advantage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home advantage and goals per game for each league, competition and season, and overall."""
    return history.home_advantage(read_listing(spark, data_dir))


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each final score per competition."""
    return history.scoreline_distribution(read_listing(spark, data_dir))


def biggest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition's all-time top ten wins by goal margin."""
    return history.biggest_wins(read_games(spark, data_dir))


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct teams and pairings, per season and overall, from stored per-season sketches."""
    season_sketches = sketches.season_sketches(read_listing(spark, data_dir))
    return sketches.estimate_distinct_counts(
        write_and_read_table(season_sketches, new_scratch_path(spark, "sketches"))
    )


def similar_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each team in the latest season, find the five earlier team seasons with the most similar record."""
    latest_season = read_listing(spark, data_dir).agg(F.max("season")).first()[0]
    return neighbours.similar_team_seasons(
        read_team_games(spark, data_dir), latest_season
    )
