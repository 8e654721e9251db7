"""Predict home win, draw and away win probabilities from both teams' results before kickoff."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import outcome_from_goals
from touchline.jobs.result import JobResult, count_rows_by, log_job_result
from touchline.operators.groups import GroupedRows, latest, total
from touchline.operators.matches import own
from touchline.operators.standings import goal_margin
from touchline.rules import MATCH_ORDER
from touchline.storage.scratch import materialize

OUTCOMES = ["H", "D", "A"]
PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]
FEATURES = ["home_strength", "away_strength"]
# A prior of this many drawn games shrinks the strength of teams with little history towards zero.
PRIOR_GAMES = 15
# Goal margins are clipped to this value, as larger wins say no more about a team's strength.
MAX_GOAL_MARGIN = 4
MIN_PROBABILITY = 1e-6


def build_game_features(team_games: DataFrame) -> DataFrame:
    """Return each game's outcome and both teams' strength (smoothed mean goal margin of strictly earlier games)."""
    margin = F.least(
        F.greatest(goal_margin(), F.lit(-MAX_GOAL_MARGIN)), F.lit(MAX_GOAL_MARGIN)
    )
    outcome = outcome_from_goals(
        own("goals_for", "goals_against"), own("goals_against", "goals_for")
    )
    rows = team_games.select(
        "team", *MATCH_ORDER, "venue", margin.alias("margin"), outcome.alias("outcome")
    )
    strength = F.col("margins_before") / (F.col("games_before") + PRIOR_GAMES)
    # To avoid leakage between games with the same kickoff, they all use the strength computed for the first one.
    history = (
        GroupedRows.of(rows, ["team"])
        .before(
            MATCH_ORDER,
            games_before=total(F.lit(1)),
            margins_before=total("margin"),
            previous=latest("kickoff"),
        )
        .through(
            MATCH_ORDER,
            strength=latest(F.when(F.col("previous") < F.col("kickoff"), strength)),
        )
    )
    venue_strengths = [
        F.zeroifnull(F.max(F.when(F.col("venue") == venue, F.col("strength"))))
        for venue in "HA"
    ]
    return history.rows.groupBy(*MATCH_ORDER, "outcome").agg(
        *(
            column.alias(name)
            for column, name in zip(venue_strengths, FEATURES, strict=True)
        )
    )


def _add_smoothing_examples(examples: DataFrame) -> DataFrame:
    """Add one synthetic game between average teams per outcome, so that no outcome has zero probability."""
    synthetic = examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(OUTCOMES)).alias("outcome"),
        *(F.lit(0.0).alias(name) for name in FEATURES)
    )
    return examples.select(synthetic.columns).unionByName(synthetic)


def train(examples: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression to the output of `build_game_features`."""
    labelled = _add_smoothing_examples(examples).withColumn(
        "label", F.array_position(F.lit(OUTCOMES), F.col("outcome")) - 1
    )
    regression = LogisticRegression(family="multinomial", regParam=0.005, tol=1e-4)
    return Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    ).fit(labelled)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict outcome probabilities for the output of `build_game_features`, smoothed to never be exactly 0 or 1."""
    raw_probabilities = vector_to_array("probability")
    scale = 1 - len(OUTCOMES) * MIN_PROBABILITY
    probabilities = [
        (raw_probabilities[i] * scale + MIN_PROBABILITY).alias(name)
        for i, name in enumerate(PROBABILITY_COLUMNS)
    ]
    return model.transform(features).select("match_id", "outcome", *probabilities)


def train_and_evaluate(
    team_games: DataFrame, holdout_start: date, model_path: str
) -> JobResult:
    """Train on games before ``holdout_start``, save the model, then reload it to predict the holdout set.

    Reports the mean log loss of the model and of a baseline that always predicts the training class frequencies.
    """
    features = materialize(build_game_features(team_games))
    is_holdout = F.col("kickoff").cast("date") >= holdout_start
    train(features.filter(~is_holdout)).save(model_path)
    predictions = materialize(
        predict(PipelineModel.load(model_path), features.filter(is_holdout))
    )

    class_counts = count_rows_by(
        _add_smoothing_examples(features.filter(~is_holdout)), "outcome"
    )
    class_priors = F.lit(
        [class_counts[outcome] / sum(class_counts.values()) for outcome in OUTCOMES]
    )
    outcome_index = F.array_position(F.lit(OUTCOMES), F.col("outcome")).cast("int")
    losses = predictions.agg(
        F.avg(-F.log(F.element_at(F.array(*PROBABILITY_COLUMNS), outcome_index))).alias(
            "log_loss"
        ),
        F.avg(-F.log(F.element_at(class_priors, outcome_index))).alias(
            "baseline_log_loss"
        ),
    )
    return log_job_result("outcome model", predictions, **losses.first().asDict())
