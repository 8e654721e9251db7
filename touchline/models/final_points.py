"""Forecast a team's final points from its first ten games and its previous seasons.

The dashboard's projection assumes that a team keeps its early points rate. Most teams regress toward the mean, and
goal difference predicts the size of that shift better than points do. A linear regression captures both effects.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.jobs.result import JobResult, log_job_result
from touchline.operators.groups import GroupedRows
from touchline.operators.matches import filter_complete_leagues, team_games
from touchline.operators.standings import goal_margin
from touchline.rules import MATCH_ORDER, STANDARD_RULES, TEAM_KEY, Rules
from touchline.storage.scratch import materialize

EARLY_GAMES = 10
# Pseudocount of drawn games per team, which shrinks the average margin toward zero for teams with little history.
PRIOR_GAMES = 10
FEATURES = ["early_points", "early_goal_diff", "long_term_margin"]


def build_season_features(
    matches: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build one feature row per team and season, for teams with more than ten games in a complete league."""
    games = team_games(matches, rules).select(
        *TEAM_KEY, *MATCH_ORDER, "points", goal_margin().alias("margin")
    )
    is_early_game = F.col("game_no") <= EARLY_GAMES
    numbered_games = (
        GroupedRows.of(games, TEAM_KEY).numbered("game_no", MATCH_ORDER).rows
    )
    season_totals = materialize(
        numbered_games.groupBy(TEAM_KEY).agg(
            F.count("*").alias("played"),
            F.sum(F.when(is_early_game, F.col("points"))).alias("early_points"),
            F.sum("points").alias("final_points"),
            F.sum(F.when(is_early_game, F.col("margin"))).alias("early_goal_diff"),
            F.sum("margin").alias("goal_diff"),
        )
    )
    history_window = (
        Window.partitionBy("team")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_totals = season_totals.groupBy("team", "season").agg(
        *(
            F.zeroifnull(F.sum(F.sum(name)).over(history_window)).alias(f"past_{name}")
            for name in ("played", "goal_diff")
        )
    )
    examples = filter_complete_leagues(
        season_totals.filter(F.col("played") > EARLY_GAMES), matches, rules
    )
    smoothed_game_count = F.col("past_played") + EARLY_GAMES + PRIOR_GAMES
    return examples.join(past_totals, ["team", "season"]).withColumn(
        "long_term_margin",
        (F.col("past_goal_diff") + F.col("early_goal_diff")) / smoothed_game_count,
    )


def train(examples: DataFrame, rules: Rules = STANDARD_RULES) -> PipelineModel:
    """Fit a regression for points per game after the first ten games, weighted by the number of remaining games."""
    remaining_games = F.col("played") - EARLY_GAMES
    labelled = examples.select(
        *FEATURES,
        ((F.col("final_points") - F.col("early_points")) / remaining_games).alias(
            "label"
        ),
        remaining_games.alias("weight"),
    )
    # Add a synthetic average team, weighted as one game, so the fit is defined even with no seasons to train on.
    average_rate = (rules.win_points + rules.draw_points + rules.loss_points) / 3
    prior_row = [average_rate * EARLY_GAMES, 0, 0, average_rate, 1]
    labelled = labelled.union(
        examples.sparkSession.range(1, numPartitions=1).select(*map(F.lit, prior_row))
    )
    regression = LinearRegression(weightCol="weight", regParam=0.001, solver="normal")
    return Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    ).fit(labelled)


def predict(
    model: PipelineModel, examples: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute ``predicted_points`` for `build_season_features` rows, clamped to what the remaining games allow."""
    points_per_game = F.least(
        F.greatest("prediction", F.lit(rules.loss_points)), F.lit(rules.win_points)
    )
    predicted_points = F.col("early_points") + points_per_game * (
        F.col("played") - EARLY_GAMES
    )
    return model.transform(examples).select(
        *TEAM_KEY,
        "played",
        "early_points",
        "final_points",
        predicted_points.alias("predicted_points"),
    )


def forecast_final_points(
    matches: DataFrame,
    holdout_start: int,
    model_path: str,
    rules: Rules = STANDARD_RULES,
) -> JobResult:
    """Train on the seasons before ``holdout_start``, save and reload the model, and predict the remaining seasons.

    Reports the mean absolute error of the model and of a baseline that extrapolates the early points rate.
    """
    examples = materialize(build_season_features(matches, rules))
    is_held_out = F.col("season") >= holdout_start
    train(examples.filter(~is_held_out), rules).save(model_path)
    predictions = predict(
        PipelineModel.load(model_path), examples.filter(is_held_out), rules
    )
    baseline_points = F.col("early_points") * F.col("played") / EARLY_GAMES
    errors = predictions.agg(
        F.avg(F.abs(F.col("predicted_points") - F.col("final_points"))).alias(
            "absolute_error"
        ),
        F.avg(F.abs(baseline_points - F.col("final_points"))).alias(
            "baseline_absolute_error"
        ),
    )
    return log_job_result("final points model", predictions, **errors.first().asDict())
