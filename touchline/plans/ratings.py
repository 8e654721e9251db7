"""Queries for team ratings and forecasting models trained on match results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.models.final_points import forecast_final_points
from touchline.models.goals import forecast_goals
from touchline.models.outcome import train_and_evaluate
from touchline.operators import elo, graphs, ratings
from touchline.sources.tables import read_games, read_matches, read_team_games
from touchline.storage.scratch import new_scratch_path


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's final and peak Elo rating per competition."""
    return elo.elo_ratings(read_games(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's results per season, adjusted for opponent strength."""
    return ratings.opponent_adjusted_ratings(read_team_games(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each team across all divisions and seasons, giving more weight to wins over highly ranked teams."""
    return ratings.win_graph_rank(read_team_games(spark, data_dir))


def connected_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the match graph. Ratings are comparable only within a component."""
    return graphs.team_components(read_team_games(spark, data_dir))


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win, draw and loss probabilities for games from August 2022 onward, training on earlier games."""
    return train_and_evaluate(
        read_team_games(spark, data_dir),
        date(2022, 8, 1),
        new_scratch_path(spark, "model"),
    ).rows


def fixture_goal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both teams' goals for all fixtures and for games from 2023 onward, training on earlier games."""
    return forecast_goals(
        read_matches(spark, data_dir),
        date(2023, 1, 1),
        new_scratch_path(spark, "strengths"),
    ).rows


def final_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast final points after ten games for seasons from 2021 onward, training on earlier seasons."""
    return forecast_final_points(
        read_matches(spark, data_dir), 2021, new_scratch_path(spark, "model")
    ).rows
