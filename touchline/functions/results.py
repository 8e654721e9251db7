"""Column expressions that derive scorelines, results and points from goals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import ColumnOrName, to_column
from touchline.rules import STANDARD_RULES, Rules


def _compare_goals(
    left: ColumnOrName,
    right: ColumnOrName,
    if_greater: str,
    if_equal: str,
    if_less: str,
) -> Column:
    left, right = to_column(left), to_column(right)
    return (
        F.when(left > right, if_greater)
        .when(left == right, if_equal)
        .when(left < right, if_less)
    )


def scoreline(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Format two goal counts as a scoreline such as ``2-1``; null if either is null."""
    return F.concat(
        to_column(left).cast("string"), F.lit("-"), to_column(right).cast("string")
    )


def result_from_goals(goals_for: ColumnOrName, goals_against: ColumnOrName) -> Column:
    """Return a team's result as ``W``, ``D`` or ``L``; null if either goal count is null."""
    return _compare_goals(goals_for, goals_against, "W", "D", "L")


def outcome_from_goals(home_goals: ColumnOrName, away_goals: ColumnOrName) -> Column:
    """Return the outcome code used by result sheets: ``H``, ``D`` or ``A``."""
    return _compare_goals(home_goals, away_goals, "H", "D", "A")


def winner_from_goals(home_goals: ColumnOrName, away_goals: ColumnOrName) -> Column:
    """Return the winner code used by the match provider: ``HOME_TEAM``, ``DRAW`` or ``AWAY_TEAM``."""
    return _compare_goals(home_goals, away_goals, "HOME_TEAM", "DRAW", "AWAY_TEAM")


def result_from_winner(winner: ColumnOrName, venue: ColumnOrName) -> Column:
    """Derive a team's result from the provider's winner code. A match with no winning team counts as a draw."""
    winning_venue = F.when(to_column(winner) == "HOME_TEAM", "H").when(
        to_column(winner) == "AWAY_TEAM", "A"
    )
    return (
        F.when(winning_venue == to_column(venue), "W")
        .when(winning_venue.isNotNull(), "L")
        .otherwise("D")
    )


def points_from_result(result: ColumnOrName, rules: Rules = STANDARD_RULES) -> Column:
    """Return the points awarded for a result; null if the result is null."""
    result = to_column(result)
    return (
        F.when(result == "W", rules.win_points)
        .when(result == "D", rules.draw_points)
        .when(result == "L", rules.loss_points)
    )
