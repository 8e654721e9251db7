"""Queries for individual, unformatted metrics from the dashboard and the as-of-matchday standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import dashboard, form, standings
from touchline.operators.head_to_head import focus_records
from touchline.operators.schedule import next_fixtures
from touchline.operators.standings import BY_GOAL_DIFF, BY_GOALS_SCORED, TOTAL_COLUMNS
from touchline.rules import TEAM_KEY
from touchline.sources.tables import read_matches, read_table, read_team_games

FOCUS_POINTS_COLUMNS = ["points_taken", "share_taken", "points_remaining"]
FOCUS_SCORE_COLUMNS = ["focus_home_score", "focus_away_score"]


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.aggregate_totals(read_team_games(spark, data_dir))


def _focus_records(
    spark: SparkSession, data_dir: str, *, focus_goals_first: bool = False
) -> DataFrame:
    focus_teams = read_table(spark, data_dir, "focus_teams")
    return focus_records(
        read_team_games(spark, data_dir),
        focus_teams,
        focus_goals_first=focus_goals_first,
    )


def standings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, results, goals and points per team."""
    return _totals(spark, data_dir).select(*TEAM_KEY, *TOTAL_COLUMNS)


def clean_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games in which each team conceded no goals."""
    return _totals(spark, data_dir).select(*TEAM_KEY, "clean_sheets")


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's wins as a fraction of games played."""
    return standings.with_rates(_totals(spark, data_dir)).select(*TEAM_KEY, "win_rate")


def per_game_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's goals for, goals against, goal difference and points per game."""
    rates = standings.with_rates(_totals(spark, data_dir))
    return rates.select(
        *TEAM_KEY, "goals_for_pg", "goals_against_pg", "goal_diff_pg", "points_pg"
    )


def venue_points_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points per home game and per away game."""
    return standings.team_rates(read_team_games(spark, data_dir)).select(
        *TEAM_KEY, "home_points_pg", "away_points_pg"
    )


def max_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's final points, assuming it wins all remaining games."""
    return standings.with_projection(_totals(spark, data_dir)).select(
        *TEAM_KEY, "max_points"
    )


def expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's final points from its current points per game."""
    return standings.with_projection(_totals(spark, data_dir)).select(
        *TEAM_KEY, "expected_points"
    )


def table_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by points, then goal difference."""
    return standings.with_positions(
        _totals(spark, data_dir).select(*TEAM_KEY, *BY_GOAL_DIFF), position=BY_GOAL_DIFF
    )


def table_position_goals_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by points, then goal difference, then goals scored."""
    totals = _totals(spark, data_dir).select(*TEAM_KEY, *BY_GOALS_SCORED)
    return standings.with_positions(totals, position=BY_GOALS_SCORED)


def previous_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's points and goal difference, excluding its league's highest-numbered matchday."""
    previous_games = standings.exclude_latest_matchday(read_team_games(spark, data_dir))
    return standings.aggregate_totals(previous_games).select(*TEAM_KEY, *BY_GOAL_DIFF)


def join_previous_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's position to the previous standings, with nulls for teams that had no earlier games."""
    position_changes = standings.position_movement(read_team_games(spark, data_dir))
    return position_changes.select(
        *TEAM_KEY,
        "position",
        "previous_points",
        "previous_goal_diff",
        "previous_position"
    )


def position_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an arrow indicating whether each team moved up, moved down or kept its position."""
    return standings.position_movement(read_team_games(spark, data_dir)).select(
        *TEAM_KEY, "position_change"
    )


def form_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results, oldest first."""
    return form.aggregate_form(read_team_games(spark, data_dir)).select(
        *TEAM_KEY, "form"
    )


def form_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results, newest first."""
    return form.aggregate_form(read_team_games(spark, data_dir)).select(
        *TEAM_KEY, "form_latest_first"
    )


def form_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results, one per column."""
    return form.aggregate_form(read_team_games(spark, data_dir)).select(
        *TEAM_KEY, *form.form_slot_columns()
    )


def form_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points from its last five games as a fraction of the maximum 15."""
    return form.aggregate_form(read_team_games(spark, data_dir)).select(
        *TEAM_KEY, "form_rate"
    )


def longest_unbeaten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest unbeaten streak."""
    return form.unbeaten_runs(read_team_games(spark, data_dir)).select(
        *TEAM_KEY, "longest_unbeaten"
    )


def games_since_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's games since its last loss."""
    return form.unbeaten_runs(read_team_games(spark, data_dir)).select(
        *TEAM_KEY, "games_since_loss"
    )


def join_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each team's points to its longest and current unbeaten streaks."""
    streaks = form.unbeaten_runs(read_team_games(spark, data_dir)).drop("played")
    return (
        _totals(spark, data_dir)
        .select(*TEAM_KEY, "points")
        .join(streaks, TEAM_KEY, "left")
    )


def join_next_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each team's points to its next opponent, which is null once its season is over."""
    upcoming = next_fixtures(read_matches(spark, data_dir)).select(
        *TEAM_KEY, F.col("label").alias("next_opponent")
    )
    return (
        _totals(spark, data_dir)
        .select(*TEAM_KEY, "points")
        .join(upcoming, TEAM_KEY, "left")
    )


def head_to_head_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus team's points won, share of points and points remaining against each team it has played."""
    return (
        _focus_records(spark, data_dir)
        .filter(F.col("meetings") > 0)
        .select(*TEAM_KEY, *FOCUS_POINTS_COLUMNS)
    )


def head_to_head_points_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus team's points against every team, defaulting to 0 won and 6 remaining if they have not met."""
    return _focus_records(spark, data_dir).select(*TEAM_KEY, *FOCUS_POINTS_COLUMNS)


def join_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each team's points to the focus team's points against it, with nulls if they have not met."""
    return (
        _totals(spark, data_dir)
        .select(*TEAM_KEY, "points")
        .join(head_to_head_points(spark, data_dir), TEAM_KEY, "left")
    )


def head_to_head_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus team's first home and away scores against each team, with home goals first."""
    return _focus_records(spark, data_dir).select(*TEAM_KEY, *FOCUS_SCORE_COLUMNS)


def head_to_head_scores_focus_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus team's first home and away scores against each team, with the focus team's goals first."""
    return _focus_records(spark, data_dir, focus_goals_first=True).select(
        *TEAM_KEY, *FOCUS_SCORE_COLUMNS
    )


def team_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every team's totals as of matchday 1, zero-filled for teams that have not played yet."""
    table = dashboard.standings_as_of(
        read_matches(spark, data_dir), read_table(spark, data_dir, "focus_teams"), [1]
    )
    return table.select(*TEAM_KEY, *TOTAL_COLUMNS)


def standings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings as of matchday 19, the midpoint of a 38-game season."""
    table = dashboard.standings_as_of(
        read_matches(spark, data_dir), read_table(spark, data_dir, "focus_teams"), [19]
    )
    return table.drop("cut")
