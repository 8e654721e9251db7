"""Tests that models beat their baselines on holdout data, avoid data leakage, and handle small datasets."""

from datetime import date

import numpy as np
import pytest

from tests.building import (
    keyed,
    matches,
    make_match_record,
    make_team_results,
    table,
    values,
)
from tests.comparing import select
from touchline.models import final_points, goals, outcome, styles
from touchline.operators.match_stats import STYLE_RATES, style_profiles
from touchline.operators.matches import team_games
from touchline.sources.tables import read_matches, read_table, read_team_games

PROFILE_SCHEMA = "team string, shots_pg double, fouls_pg double, corners_pg double"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "learned")


def test_outcome_model_beats_class_prior_baseline(spark, medium_data, output):
    outcomes_sql = "SELECT match_id, kickoff >= '2022-08-01', 1 - sign(home_goals - away_goals) FROM games"
    game_rows = select(medium_data, outcomes_sql)
    holdout_labels = {
        match_id: label for match_id, is_holdout, label in game_rows if is_holdout
    }
    class_priors = np.bincount(
        [label for _, is_holdout, label in game_rows if not is_holdout]
    ) / (len(game_rows) - len(holdout_labels))
    result = outcome.train_and_evaluate(
        read_team_games(spark, medium_data), date(2022, 8, 1), output
    )

    rows = values(result.rows)
    assert [row[:2] for row in rows] == sorted(
        (match_id, "HDA"[label]) for match_id, label in holdout_labels.items()
    )
    probabilities = np.array([row[2:] for row in rows])
    labels = [holdout_labels[row[0]] for row in rows]
    assert probabilities.min() > 0
    assert probabilities.sum(axis=1) == pytest.approx(1)
    loss = -np.log(probabilities[range(len(rows)), labels]).mean()
    baseline_loss = -np.log(class_priors[labels]).mean()
    assert loss < 0.98 * baseline_loss
    assert result.figures == pytest.approx(
        {"log_loss": loss, "baseline_log_loss": baseline_loss}, rel=1e-3
    )


def test_outcome_features_exclude_current_and_simultaneous_games(spark, either_plan):
    def collect_features(score):
        simultaneous_matches = [
            make_match_record(2, "Ash", "Cedar", score, day=5),
            make_match_record(3, "Birch", "Ash", score, day=5),
        ]
        games_df = team_games(
            matches(
                spark,
                make_match_record(1, "Ash", "Birch", "2-0"),
                *simultaneous_matches,
            )
        )
        return values(
            outcome.build_game_features(games_df), "match_id", *outcome.FEATURES
        )

    assert (
        collect_features("9-0")
        == collect_features("0-9")
        == [(1, 0, 0), (2, 0.125, 0), (3, -0.125, 0.125)]
    )


def test_goal_forecast_beats_mean_baseline(spark, medium_data, output):
    game_rows = select(
        medium_data,
        "SELECT match_id, kickoff >= '2023-01-01', home_goals, away_goals FROM games",
    )
    scheduled_ids = {
        match_id
        for (match_id,) in select(medium_data, "SELECT match_id FROM team_fixtures")
    }
    holdout_scores = {
        match_id: score for match_id, is_holdout, *score in game_rows if is_holdout
    }
    result = goals.forecast_goals(
        read_matches(spark, medium_data), date(2023, 1, 1), output
    )

    forecasts = keyed(result.rows, "match_id")
    assert {key: row.held_out for key, row in forecasts.items()} == {
        n: n in holdout_scores for n in {*holdout_scores, *scheduled_ids}
    }
    assert all(
        0 < expected_goals < 10
        for row in forecasts.values()
        for expected_goals in row[2:]
    )
    scores = np.array(list(holdout_scores.values()))
    mse = np.mean(
        (scores - [forecasts[match_id][2:] for match_id in holdout_scores]) ** 2
    )
    baseline_mse = np.mean(
        (
            scores
            - np.mean(
                [score for _, is_holdout, *score in game_rows if not is_holdout], axis=0
            )
        )
        ** 2
    )
    assert mse < 0.96 * baseline_mse
    assert result.figures == pytest.approx(
        {"squared_error": mse, "baseline_squared_error": baseline_mse}, rel=1e-3
    )
    assert spark.read.parquet(output).columns == [
        "team",
        "games",
        "attack",
        "leakiness",
    ]


def test_goal_forecasts_do_not_depend_on_holdout_results(spark, tmp_path):
    def collect_forecasts(score):
        post_cutoff_matches = [
            make_match_record(40, "Ash", "Birch", score),
            make_match_record(41, "Ash", "New"),
        ]
        matches_df = matches(
            spark, make_match_record(1, "Ash", "Birch", "3-0"), *post_cutoff_matches
        )
        return values(
            goals.forecast_goals(
                matches_df, date(2022, 9, 1), str(tmp_path / score)
            ).rows
        )

    assert collect_forecasts("9-0") == collect_forecasts("0-9")


def test_final_points_model_beats_linear_extrapolation(spark, medium_data, output):
    holdout_sql = """
        SELECT competition, season, team, count(*), sum(points) FILTER (game_no <= 10)::INT, sum(points)::INT
        FROM team_games ANTI JOIN running_leagues USING (competition, season)
        WHERE season >= 2021 GROUP BY ALL HAVING count(*) > 10
    """
    result = final_points.forecast_final_points(
        read_matches(spark, medium_data), 2021, output
    )
    rows = values(result.rows)
    assert [row[:6] for row in rows] == sorted(select(medium_data, holdout_sql))
    games_played, early_points, actual, predicted = np.array(
        [row[3:] for row in rows]
    ).T
    assert np.all(
        (early_points <= predicted)
        & (predicted <= early_points + 3 * (games_played - 10))
    )
    mae = np.abs(predicted - actual).mean()
    baseline_mae = np.abs(early_points * games_played / 10 - actual).mean()
    assert mae < 0.9 * baseline_mae
    assert result.figures == pytest.approx(
        {"absolute_error": mae, "baseline_absolute_error": baseline_mae}
    )


def test_season_features_exclude_results_after_tenth_game_in_any_competition(spark):
    def collect_features(later_results, cup_score):
        cup_match = make_match_record(99, "Ash", "Birch", cup_score, competition="CUP")
        matches_df = matches(
            spark, *make_team_results("Ash", "WD" * 5 + later_results), cup_match
        )
        return values(
            final_points.build_season_features(matches_df), *final_points.FEATURES
        )

    assert (
        collect_features("WWW", "9-0")
        == collect_features("LLL", "0-9")
        == [(20, 5, 0.25)]
    )


def test_models_predict_with_empty_training_set(spark, tmp_path):
    matches_df = matches(spark, *make_team_results("Ash", "W" * 12))
    cutoff_date = date(2000, 1, 1)
    outcomes_df = outcome.train_and_evaluate(
        team_games(matches_df), cutoff_date, str(tmp_path / "outcome")
    ).rows
    assert values(outcomes_df, "p_home") == [(pytest.approx(1 / 3),)] * 12
    assert (
        values(
            goals.forecast_goals(matches_df, cutoff_date, str(tmp_path / "goals")).rows,
            "home_expected",
        )
        == [(1,)] * 12
    )
    points_df = final_points.forecast_final_points(
        matches_df, 2000, str(tmp_path / "points")
    ).rows
    assert 30 < points_df.first().predicted_points < 36


def test_style_clusters_are_compact_and_rows_are_near_assigned_centroid(
    spark, medium_data, output
):
    profiles_sql = """
        SELECT division, season, team, count(*), avg(counts[1]), avg(counts[2]), avg(counts[3])
        FROM (
            SELECT division, season, unnest([home_team, away_team]) AS team,
                   unnest([[home_shots, home_fouls, home_corners], [away_shots, away_fouls, away_corners]]) AS counts
            FROM (SELECT DISTINCT * FROM sheet_rows)
        )
        WHERE division || team IS NOT NULL AND list_count(counts) = 3 GROUP BY ALL HAVING count(*) >= 5
    """
    result = styles.cluster_styles(
        style_profiles(read_table(spark, medium_data, "sheet_rows")), output
    )
    rows = values(result.rows)
    assert [row[:-1] for row in rows] == [
        pytest.approx(row) for row in sorted(select(medium_data, profiles_sql))
    ]

    rates = np.array([row[4:7] for row in rows])
    labels = np.array([row[-1] for row in rows])
    scaled = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    distances = np.array(
        [
            ((scaled - scaled[labels == style].mean(axis=0)) ** 2).sum(axis=1)
            for style in range(4)
        ]
    )
    assert distances[labels, range(len(rows))].sum() <= 0.45 * (scaled**2).sum()
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert values(spark.read.parquet(output), "style", "size", *STYLE_RATES) == [
        pytest.approx(
            (style, np.sum(labels == style), *rates[labels == style].mean(axis=0))
        )
        for style in range(4)
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_cluster_styles_handles_fewer_profiles_than_clusters(spark, output, count):
    profiles_df = table(
        spark,
        PROFILE_SCHEMA,
        [(f"Team {n}", float(n), 10.0, 5.0) for n in range(count)],
    )
    assert (
        list(styles.cluster_styles(profiles_df, output).figures["sizes"].values())
        == [1] * count
    )
