"""Queries that select, filter, reshape and count match rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import archive, matches
from touchline.operators.groups import first_row_per_group
from touchline.operators.names import team_appearances, with_focus_flag, with_logo_url
from touchline.operators.standings import exclude_latest_matchday
from touchline.rules import LEAGUE_KEY, TEAM_KEY
from touchline.sources.tables import (
    read_games,
    read_listing,
    read_matches,
    read_table,
    read_team_games,
)

MATCH = [
    *LEAGUE_KEY,
    "match_id",
    "kickoff",
    "status",
    "matchday",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
]


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the flat columns needed to build standings from the match listing."""
    return read_listing(spark, data_dir).select(MATCH)


def drop_rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop match statistics from the sheet rows and rename the remaining columns to match the listing."""
    return archive.to_listing_columns(read_table(spark, data_dir, "sheet_rows"))


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to finished and scheduled matches, excluding those that are live, postponed or called off."""
    return (
        read_listing(spark, data_dir)
        .filter(matches.is_finished() | matches.is_scheduled())
        .select(MATCH)
    )


def filter_competition_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter matches to a single league: competition ``OPEN``, season 2022."""
    return matches.filter_league(read_listing(spark, data_dir), "OPEN", 2022).select(
        MATCH
    )


def filter_as_of_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the games that count towards each league's standings as of matchday 3."""
    return (
        read_games(spark, data_dir).filter(matches.is_up_to_matchday(3)).select(MATCH)
    )


def filter_before_latest_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude each league's highest-numbered matchday, leaving the games used for the previous standings."""
    return exclude_latest_matchday(read_games(spark, data_dir)).select(MATCH)


def filter_team_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the home games of each competition's focus team."""
    team_games = with_focus_flag(
        read_team_games(spark, data_dir),
        read_table(spark, data_dir, "focus_teams"),
        "team",
    )
    home_games = team_games.filter(F.col("team_is_focus") & (F.col("venue") == "H"))
    return home_games.select(
        *TEAM_KEY, "match_id", "opponent", "goals_for", "goals_against"
    )


def unpivot_team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into two rows, one for the home team and one for the away team."""
    return matches.explode_sides(read_matches(spark, data_dir)).select(
        "match_id", "venue", "team"
    )


def derive_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the opponent for each team in each match."""
    return matches.explode_sides(read_matches(spark, data_dir)).select(
        "match_id", "venue", "team", "opponent"
    )


def derive_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive goals scored and conceded for each team in each match."""
    return matches.team_rows(read_listing(spark, data_dir)).select(
        "match_id", "venue", "goals_for", "goals_against"
    )


def lookup_logo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each team's logo URL, which is null if the team has no logo."""
    teams = team_appearances(read_matches(spark, data_dir)).select("team")
    return with_logo_url(teams, read_table(spark, data_dir, "team_logos"))


def season_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of archive sheet paths for each division and season from 1993 to 2022."""
    return archive.build_manifest(read_table(spark, data_dir, "division_names"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct teams that have played a home game in each league."""
    return read_games(spark, data_dir).select(*LEAGUE_KEY, "home_team").distinct()


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate catalogue entries on country and competition name, keeping the first row by ``entry_id``."""
    entries = read_table(spark, data_dir, "catalogue_entries")
    return first_row_per_group(
        entries, ["country_name", "competition_name"], ["entry_id"]
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed matches in each league."""
    return (
        read_listing(spark, data_dir)
        .groupBy(LEAGUE_KEY)
        .agg(F.count("*").alias("row_count"))
    )
