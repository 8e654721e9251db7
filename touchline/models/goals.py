"""Forecast expected goals from each team's attacking and defensive strength.

A team's expected goals are the product of the home or away average, its ``attack``, and the opponent's defensive
weakness, ``leakiness`` (Maher, 1982). Both strengths are 1 for an average team or a team with no history. They are
fitted iteratively by comparing goals scored and conceded with those expected from the opponents' current strengths.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.jobs.result import JobResult, log_job_result
from touchline.operators.matches import (
    has_final_score,
    has_two_teams,
    is_scheduled,
    own,
    team_rows,
)
from touchline.rules import STANDARD_RULES, Rules
from touchline.sinks.tables import write_and_read_table
from touchline.storage.scratch import materialize, new_scratch_path, scratch_scope

FIT_ITERATIONS = 2
STRENGTH_COLUMNS = ["attack", "leakiness"]


@dataclass(frozen=True)
class SmoothingParams:
    """Shrinkage and time decay parameters for team strengths.

    ``prior_goals`` is a pseudocount added to each team's actual and expected goals, both scored and conceded. A game's
    weight halves every ``half_life_days``. The defaults were selected by `tune_smoothing_params` on the last five
    months of 2022.
    """

    prior_goals: float = 15.0
    half_life_days: int = 1095


def _with_strengths(
    games: DataFrame, strengths: DataFrame, team_column: str
) -> DataFrame:
    prefixed_columns = [f"{team_column}_{name}" for name in STRENGTH_COLUMNS]
    # Use a shuffle hash join with teams as the build side, so games are streamed without being sorted or spilled.
    team_strengths = (
        strengths.select("team", *STRENGTH_COLUMNS)
        .toDF(team_column, *prefixed_columns)
        .hint("shuffle_hash")
    )
    return games.join(team_strengths, team_column, "left").fillna(1.0, prefixed_columns)


def fit_strengths(
    games: DataFrame,
    as_of: date,
    home_mean: float,
    away_mean: float,
    smoothing: SmoothingParams,
) -> DataFrame:
    """Fit each team's ``attack`` and ``leakiness``. Game weights decay exponentially with age at ``as_of``."""

    def smoothed_sum(goals: Column) -> Column:
        return (
            F.sum(F.pow(F.lit(0.5), F.col("age") / smoothing.half_life_days) * goals)
            + smoothing.prior_goals
        )

    def sum_expected_goals(
        opponent_attack: Column | float, opponent_leakiness: Column | float
    ) -> list[Column]:
        home, away = F.lit(home_mean), F.lit(away_mean)
        return [
            smoothed_sum(own(home, away) * opponent_leakiness).alias("expected_for"),
            smoothed_sum(own(away, home) * opponent_attack).alias("expected_against"),
        ]

    rows = team_rows(games).withColumn(
        "age", F.datediff(F.lit(as_of), F.col("kickoff").cast("date"))
    )
    actual_goals = [
        smoothed_sum(F.col(name)).alias(name) for name in ("goals_for", "goals_against")
    ]
    totals = materialize(
        rows.groupBy("team").agg(
            F.count("*").alias("games"), *actual_goals, *sum_expected_goals(1.0, 1.0)
        )
    )
    ratios = {
        "attack": F.col("goals_for") / F.col("expected_for"),
        "leakiness": F.col("goals_against") / F.col("expected_against"),
    }
    strengths = totals.withColumns(ratios)
    # Keep all iterations in one query plan so they reuse the same shuffle of the games.
    for _ in range(FIT_ITERATIONS):
        by_team = _with_strengths(rows, strengths, "opponent").groupBy("team")
        expected_goals = by_team.agg(
            *sum_expected_goals(F.col("opponent_attack"), F.col("opponent_leakiness"))
        )
        strengths = totals.drop("expected_for", "expected_against").join(
            expected_goals.hint("shuffle_hash"), "team"
        )
        strengths = strengths.withColumns(ratios)
    return strengths.select("team", "games", *STRENGTH_COLUMNS)


def forecast_goals(
    matches: DataFrame,
    holdout_start: date,
    strengths_path: str,
    rules: Rules = STANDARD_RULES,
    smoothing: SmoothingParams = SmoothingParams(),
) -> JobResult:
    """Fit strengths on games before ``holdout_start``, save them, and forecast held-out games and all fixtures.

    Reports the held-out mean squared error of the model and of a baseline that predicts the home and away averages.
    """
    valid_matches = matches.filter(
        has_two_teams() & (has_final_score(rules) | is_scheduled(rules))
    )
    match_columns = [
        "match_id",
        "kickoff",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
    ]
    games = materialize(
        valid_matches.select(*match_columns, has_final_score(rules).alias("played"))
    )
    is_training = F.col("played") & (F.col("kickoff").cast("date") < holdout_start)
    training_games = games.filter(is_training)
    # Smooth with one synthetic 1-1 draw so the averages are positive for any training data.
    means = [
        (F.zeroifnull(F.sum(goals)) + 1) / (F.count("*") + 1)
        for goals in ("home_goals", "away_goals")
    ]
    home_mean, away_mean = training_games.agg(*means).first()
    strengths = write_and_read_table(
        fit_strengths(training_games, holdout_start, home_mean, away_mean, smoothing),
        strengths_path,
    )

    games_to_forecast = _with_strengths(
        games.filter(~is_training), strengths, "home_team"
    )
    forecasts = _with_strengths(games_to_forecast, strengths, "away_team").withColumns(
        {
            "held_out": F.col("played"),
            "home_expected": home_mean
            * F.col("home_team_attack")
            * F.col("away_team_leakiness"),
            "away_expected": away_mean
            * F.col("away_team_attack")
            * F.col("home_team_leakiness"),
        }
    )
    output_columns = ["match_id", "held_out", "home_expected", "away_expected"]
    forecasts = materialize(
        forecasts.select(*output_columns, "home_goals", "away_goals")
    )

    def mean_squared_error(home: Column | float, away: Column | float) -> Column:
        return (
            F.avg(
                F.pow(F.col("home_goals") - home, 2)
                + F.pow(F.col("away_goals") - away, 2)
            )
            / 2
        )

    errors = forecasts.filter("held_out").agg(
        mean_squared_error(F.col("home_expected"), F.col("away_expected")).alias(
            "squared_error"
        ),
        mean_squared_error(home_mean, away_mean).alias("baseline_squared_error"),
    )
    return log_job_result(
        "goal forecast", forecasts.select(output_columns), **errors.first().asDict()
    )


def tune_smoothing_params(
    matches: DataFrame,
    validation_start: date,
    holdout_start: date,
    candidates: Iterable[SmoothingParams],
    rules: Rules = STANDARD_RULES,
) -> SmoothingParams:
    """Return the candidate with the lowest validation error. Games on or after ``holdout_start`` are excluded."""
    tuning_games = materialize(
        matches.filter(
            has_final_score(rules) & (F.col("kickoff").cast("date") < holdout_start)
        )
    )

    def evaluate_candidate(smoothing: SmoothingParams) -> float:
        with scratch_scope(matches.sparkSession):
            path = new_scratch_path(matches.sparkSession, "strengths")
            return (
                forecast_goals(
                    tuning_games, validation_start, path, rules, smoothing
                ).figures["squared_error"]
                or 0.0
            )

    return min(candidates, key=evaluate_candidate)
