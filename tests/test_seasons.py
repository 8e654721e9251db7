"""Tests that compare season simulations with exact probabilities from enumerating every outcome."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.building import keyed, matches, make_match_record, values
from touchline.models import seasons

GAMES = [
    ("A", "B", "3-0"),
    ("C", "D", "1-0"),
    ("E", "F", "1-1"),
    ("G", "H", "0-0"),
    ("A", "I", "0-1"),
]
FIXTURES = [("B", "C"), ("D", "A"), ("E", "G"), ("F", "J"), ("C", "E"), ("B", "C")]
# Each team's (points, games played, goal difference) after GAMES.
TEAM_TOTALS = {
    **{
        "A": (3, 2, 2),
        "B": (0, 1, -3),
        "C": (3, 1, 1),
        "D": (0, 1, -1),
        "I": (3, 1, 1),
        "J": (0, 0, 0),
    },
    **dict.fromkeys("EFGH", (1, 1, 0)),
}
MATCH_RECORDS = [
    *(make_match_record(n, *match) for n, match in enumerate(GAMES + FIXTURES)),
    make_match_record(20, "A", "A"),
    make_match_record(21, "A", "B", "1-0", season=2021),
    make_match_record(22, "X", "Y", competition="E1"),
]


def compute_exact_probabilities() -> dict[str, np.ndarray]:
    strength = {
        team: (points + 1) / (games + 1)
        for team, (points, games, _) in TEAM_TOTALS.items()
    }
    home_win_probs = [
        0.75 * strength[home] / (strength[home] + strength[away])
        for home, away in FIXTURES
    ]
    expected = defaultdict(float)
    for outcomes in product(
        *(
            [(3, 0, p_win), (1, 1, 0.25), (0, 3, 0.75 - p_win)]
            for p_win in home_win_probs
        )
    ):
        points = {team: totals[0] for team, totals in TEAM_TOTALS.items()}
        for (home, away), (home_points, away_points, _) in zip(
            FIXTURES, outcomes, strict=True
        ):
            points[home] += home_points
            points[away] += away_points
        for rank, team in enumerate(
            sorted(
                points, key=lambda team: (-points[team], -TEAM_TOTALS[team][2], team)
            )
        ):
            probability = math.prod(outcome[2] for outcome in outcomes)
            expected[team] += probability * np.array(
                [points[team], rank == 0, rank < 4, rank >= 7]
            )
    return expected


def test_simulation_converges_to_exact_probabilities(spark):
    teams = keyed(
        seasons.simulate_seasons(matches(spark, *MATCH_RECORDS), runs=40_000), "team"
    )
    assert teams.keys() == {*TEAM_TOTALS, "X", "Y"}
    for team, (mean_points, *probabilities) in compute_exact_probabilities().items():
        assert teams[team][3:5] == (
            TEAM_TOTALS[team][0],
            sum(team in fixture for fixture in FIXTURES),
        )
        assert teams[team].mean_points == pytest.approx(mean_points, abs=0.04)
        assert list(teams[team][6:]) == pytest.approx(probabilities, abs=0.01)
    assert (
        teams["X"].p_title + teams["Y"].p_title
        == teams["X"].p_top_four
        == teams["X"].p_bottom_three
        == 1
    )


def test_simulation_depends_on_seed_but_not_partitioning_or_row_order(
    spark, monkeypatch
):
    baseline = values(
        seasons.simulate_seasons(matches(spark, *MATCH_RECORDS), runs=100)
    )
    assert (
        values(
            seasons.simulate_seasons(matches(spark, *MATCH_RECORDS), runs=100, seed=1)
        )
        != baseline
    )
    monkeypatch.setattr(seasons, "CELLS_PER_TASK", 800)
    assert (
        values(
            seasons.simulate_seasons(matches(spark, *reversed(MATCH_RECORDS)), runs=100)
        )
        == baseline
    )
