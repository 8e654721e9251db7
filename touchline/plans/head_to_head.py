"""Queries for head-to-head records between teams."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import graphs, head_to_head
from touchline.sources.tables import (
    read_games,
    read_matches,
    read_table,
    read_team_games,
)


def head_to_head_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points and first scorelines against every opponent it has played in a season."""
    return head_to_head.head_to_head_matrix(read_team_games(spark, data_dir))


def head_to_head_tiebreak_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each league's standings, breaking ties on points by head-to-head record."""
    return head_to_head.tiebreak_table(read_team_games(spark, data_dir))


def all_time_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record of every pair of teams that have played each other."""
    return head_to_head.rivalries(read_games(spark, data_dir))


def missing_return_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team pairs not listed exactly once at each venue, which remaining-points calculations assume."""
    return head_to_head.unbalanced_pairs(read_matches(spark, data_dir))


def focus_team_win_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path in the win graph from the focus team to every other team in its league."""
    return graphs.shortest_win_paths(
        read_team_games(spark, data_dir), read_table(spark, data_dir, "focus_teams")
    )
