"""Official standings, including awarded results and points deductions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.matches import team_games
from touchline.operators.standings import BY_GOAL_DIFF, total_measures, with_positions
from touchline.rules import STANDARD_RULES, TEAM_KEY, Rules

AWARDED = "AWARDED"


def filter_active_deductions(deductions: DataFrame, as_of: date) -> DataFrame:
    """Return the deductions in effect on ``as_of``, excluding those with a null effective date."""
    return deductions.filter(F.col("effective_date") <= as_of)


def standings_with_deductions(
    matches: DataFrame,
    deductions: DataFrame,
    as_of: date,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute league standings at the end of ``as_of``, ranked both with and without deductions.

    Deductions are not deduplicated, and a negative deduction restores points. Points may fall below zero.
    """
    official_rules = replace(
        rules, finished_statuses=(*rules.finished_statuses, AWARDED)
    )
    rows = team_games(
        matches.filter(F.col("kickoff").cast("date") <= as_of), official_rules
    )
    team_totals = rows.groupBy(TEAM_KEY).agg(
        *total_measures(), F.count_if(F.col("status") == AWARDED).alias("awarded")
    )
    deduction_totals = (
        filter_active_deductions(deductions, as_of)
        .groupBy(TEAM_KEY)
        .agg(F.sum("points").alias("taken"))
    )
    table = team_totals.join(deduction_totals, TEAM_KEY, "left").select(
        *TEAM_KEY,
        *(
            "played",
            "won",
            "drawn",
            "lost",
            "awarded",
            "goals_for",
            "goals_against",
            "goal_diff",
        ),
        F.col("points").alias("points_earned"),
        F.zeroifnull("taken").alias("points_deducted"),
        (F.col("points") - F.zeroifnull("taken")).alias("points"),
    )
    return with_positions(
        table, position=BY_GOAL_DIFF, position_earned=("points_earned", "goal_diff")
    )
