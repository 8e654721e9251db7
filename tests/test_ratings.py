"""Tests that ratings match in-memory reference implementations regardless of partitioning."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.building import keyed, matches, make_match_record
from tests.comparing import select
from touchline.operators import elo, ratings
from touchline.operators.matches import games, team_games
from touchline.plans import ratings as plans

GAMES_SQL = """
    SELECT competition, season, home_team, away_team, sign(home_goals - away_goals)
    FROM games ORDER BY kickoff, match_id
"""


def reference_elo_ratings(game_rows):
    histories = defaultdict(lambda: [1500.0])
    for competition, _, home, away, outcome in game_rows:
        home_history = histories[competition, home]
        away_history = histories[competition, away]
        delta = 20 * (
            (outcome + 1) / 2
            - 1 / (1 + 10 ** ((away_history[-1] - home_history[-1]) / 400))
        )
        home_history.append(home_history[-1] + delta)
        away_history.append(away_history[-1] - delta)
    return {
        key: pytest.approx((len(history) - 1, history[-1], max(history)), abs=1e-9)
        for key, history in histories.items()
    }


def reference_colley_ratings(game_rows):
    teams = sorted(
        {
            (competition, season, team)
            for competition, season, *pair, _ in game_rows
            for team in pair
        }
    )
    team_index = {team: i for i, team in enumerate(teams)}
    matrix = 2 * np.eye(len(teams))
    rhs = np.ones(len(teams))
    for competition, season, home, away, outcome in game_rows:
        pair = [
            team_index[competition, season, home],
            team_index[competition, season, away],
        ]
        matrix[np.ix_(pair, pair)] += [[1, -1], [-1, 1]]
        rhs[pair] += [outcome / 2, -outcome / 2]
    return pytest.approx(
        dict(zip(teams, np.linalg.solve(matrix, rhs), strict=True)), abs=1e-9
    )


def reference_rank_scores(game_rows):
    teams = sorted({team for _, _, *pair, _ in game_rows for team in pair})
    team_index = {team: i for i, team in enumerate(teams)}
    wins = np.zeros((len(teams), len(teams)))
    for _, _, home, away, outcome in game_rows:
        winner, loser = (home, away) if outcome > 0 else (away, home)
        wins[team_index[winner], team_index[loser]] += abs(outcome)
    wins[:, wins.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(teams)) - 0.85 * wins / wins.sum(axis=0), np.full(len(teams), 0.15)
    )
    return pytest.approx(dict(zip(teams, scores, strict=True)), abs=1e-9)


def collect_elo_ratings(df):
    return {
        key: (row.games, row.rating, row.peak_rating)
        for key, row in keyed(df, "competition", "team").items()
    }


def collect_colley_ratings(df):
    return {
        key: row.rating
        for key, row in keyed(df, "competition", "season", "team").items()
    }


def collect_rank_scores(df):
    return {team: row.score for team, row in keyed(df, "team").items()}


def make_matches_df(spark, game_rows):
    scores = {1: "1-0", 0: "0-0", -1: "0-1"}
    return matches(
        spark,
        *(
            make_match_record(
                n,
                home,
                away,
                scores[outcome],
                competition=competition,
                season=season,
                day=n // 3,
            )
            for n, (competition, season, home, away, outcome) in enumerate(game_rows)
        ),
    )


@pytest.fixture(scope="module")
def pools():
    """Return games in three connected components (one large, two small) plus a small league sharing team names."""
    rng = random.Random(7)
    component_specs = [
        ("OPEN", "ABCDE", 16),
        ("OPEN", "FG", 3),
        ("OPEN", "HIJ", 3),
        ("E0", "AF", 2),
    ]
    game_rows = [
        (competition, 2022, *rng.sample(teams, 2), rng.choice([1, 1, 0, -1]))
        for competition, teams, game_count in component_specs
        for _ in range(game_count)
    ]
    return rng.sample(game_rows, len(game_rows))


def test_elo_ratings_match_reference(spark, medium_data):
    assert collect_elo_ratings(
        plans.elo_ratings(spark, medium_data)
    ) == reference_elo_ratings(select(medium_data, GAMES_SQL))


def test_adjusted_ratings_match_reference(spark, medium_data):
    ratings_df = plans.opponent_adjusted_ratings(spark, medium_data)
    assert collect_colley_ratings(ratings_df) == reference_colley_ratings(
        select(medium_data, GAMES_SQL)
    )


def test_win_graph_rank_matches_reference(spark, medium_data):
    assert collect_rank_scores(
        plans.win_graph_rank(spark, medium_data)
    ) == reference_rank_scores(select(medium_data, GAMES_SQL))


def test_elo_is_exact_when_competition_is_split_by_component_and_time(
    spark, pools, limit_groups
):
    limit_groups(8)
    assert collect_elo_ratings(
        elo.elo_ratings(games(make_matches_df(spark, pools)))
    ) == reference_elo_ratings(pools)


def test_adjusted_ratings_are_exact_when_component_exceeds_group_size_limit(
    spark, pools, limit_groups
):
    limit_groups(8)
    assert collect_colley_ratings(
        ratings.opponent_adjusted_ratings(team_games(make_matches_df(spark, pools)))
    ) == reference_colley_ratings(pools)


def test_win_graph_rank_is_exact_when_component_exceeds_group_size_limit(
    spark, limit_groups
):
    limit_groups(4)
    results = [
        ("A", "B", 1),
        ("B", "C", 1),
        ("C", "B", 1),
        *[("A", "C", 1)] * 9,
        ("C", "D", 0),
        ("E", "F", 1),
    ]
    game_rows = [("E0", 2022, *result) for result in [*results, *[("A", "B", 1)] * 8]]
    assert collect_rank_scores(
        ratings.win_graph_rank(team_games(make_matches_df(spark, game_rows)))
    ) == reference_rank_scores(game_rows)
