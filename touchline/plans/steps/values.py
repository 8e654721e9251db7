"""Queries for inspecting individual column transformations alongside their inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import dates, display, results
from touchline.operators import matches, names, standings
from touchline.rules import LEAGUE_KEY, TEAM_KEY
from touchline.sources.sheets import parse_sheet_lines
from touchline.sources.tables import (
    read_listing,
    read_matches,
    read_table,
    read_team_games,
)

PER_GAME_RATES = ["goals_for_pg", "goals_against_pg", "goal_diff_pg", "points_pg"]


def _read_finished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing(spark, data_dir).filter(matches.is_finished())


def parse_utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's raw kickoff value and the parsed timestamp without time zone."""
    records = read_table(spark, data_dir, "league_matches")
    return records.select(
        "match_id", "utc_date", dates.parse_timestamp_ntz("utc_date").alias("kickoff")
    )


def parse_dayfirst_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's raw date string and the parsed date, which is null if parsing fails."""
    raw_dates = read_table(spark, data_dir, "sheet_rows").select(
        F.col("match_date").alias("written")
    )
    return raw_dates.withColumn("match_date", dates.parse_day_first_date("written"))


def season_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's listed season and the season derived from its kickoff time."""
    listing = read_listing(spark, data_dir)
    return listing.select(
        "match_id", "season", dates.season_start_year("kickoff").alias("season_by_date")
    )


def run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the run date and minute-precision timestamp under which each response is stored."""
    return read_table(spark, data_dir, "match_payloads").select(
        "payload_id",
        dates.format_run_date("fetched_at").alias("run_date"),
        dates.format_run_timestamp("fetched_at").alias("run_stamp"),
    )


def season_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listed league's season code, which the archive uses as a folder name."""
    leagues = read_listing(spark, data_dir).select(LEAGUE_KEY).distinct()
    return leagues.withColumn("season_code", dates.season_code("season"))


def canonical_team_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's home and away teams with aliases resolved to canonical names."""
    return read_matches(spark, data_dir).select("match_id", "home_team", "away_team")


def division_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet's division codes to names, falling back to the code if no name is found."""
    codes = (
        parse_sheet_lines(read_table(spark, data_dir, "sheet_files"))
        .select("file_path", "division")
        .distinct()
    )
    division_names = read_table(spark, data_dir, "division_names")
    return names.with_division_names(
        codes.withColumn("code", F.col("division")), division_names
    )


def scoreline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format two scorelines per team and finished match: home goals first, and the team's goals first."""
    return matches.team_rows(_read_finished_matches(spark, data_dir)).select(
        "match_id",
        "venue",
        results.scoreline("home_goals", "away_goals").alias("score"),
        results.scoreline("goals_for", "goals_against").alias("own_score"),
    )


def result_from_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each team's result in each finished match from the score."""
    return matches.team_rows(_read_finished_matches(spark, data_dir)).select(
        "match_id", "venue", "result"
    )


def result_from_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each team's result in each finished match from the winner reported by the provider."""
    return matches.team_rows(
        _read_finished_matches(spark, data_dir), trust_winner=True
    ).select("match_id", "venue", "result")


def points_from_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the points each team earned in each finished match."""
    return matches.team_rows(_read_finished_matches(spark, data_dir)).select(
        "match_id", "venue", "result", "points"
    )


def format_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each team's rates and expected points for display on the dashboard."""
    table = standings.with_projection(
        standings.with_rates(
            standings.aggregate_totals(read_team_games(spark, data_dir))
        )
    )
    return table.select(
        *TEAM_KEY,
        display.percent("win_rate").alias("win_pct"),
        *(display.format_fixed_point(name, 2).alias(name) for name in PER_GAME_RATES),
        display.format_fixed_point("expected_points", 0).alias("expected_points"),
    )


def round_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each team's rates to the precision of the as-of-matchday standings, keeping them numeric."""
    return standings.team_rates(read_team_games(spark, data_dir)).select(
        *TEAM_KEY,
        display.round_half_even(F.col("win_rate") * 100, 1).alias("win_pct"),
        *(display.round_half_even(name, 2).alias(name) for name in PER_GAME_RATES),
    )


def fixture_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label with the opponent and venue for both teams in each fixture."""
    upcoming = matches.explode_sides(matches.fixtures(read_matches(spark, data_dir)))
    return upcoming.select(
        "match_id", "team", display.fixture_label("opponent", "venue").alias("label")
    )


def logo_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the HTML image tag for each team logo."""
    return read_table(spark, data_dir, "team_logos").select(
        "team", display.logo_tag("logo_url").alias("logo")
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the match listing as strings for display, replacing missing values with a dash."""
    columns = ("matchday", "home_team", "away_team", "home_goals", "away_goals")
    return read_listing(spark, data_dir).select(
        "match_id", *(display.format_or_placeholder(c).alias(c) for c in columns)
    )
