"""Tests that team strength fitting matches a NumPy reference and shuffles the games only once."""

from datetime import timedelta

import numpy as np
import pytest

from tests.building import SEASON_START, keyed, matches, make_match_record
from touchline.models.goals import FIT_ITERATIONS, SmoothingParams, fit_strengths


def test_fit_iterations_reuse_one_shuffle_without_sorting(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    results = [(0, 1, 3, 0), (1, 2, 1, 1), (2, 0, 2, 4), (0, 1, 0, 1)]
    games_df = matches(
        spark,
        *(
            make_match_record(day, str(h), str(a), f"{x}-{y}")
            for day, (h, a, x, y) in enumerate(results)
        ),
    )
    strengths_df = fit_strengths(
        games_df,
        SEASON_START.date() + timedelta(days=4),
        1.5,
        1.1,
        SmoothingParams(2.0, 3),
    )
    strengths_by_team = keyed(strengths_df, "team")

    weighted_goals, weighted_means = np.zeros((2, 3, 3))
    for day, (home, away, *score) in enumerate(results):
        weight = 0.5 ** ((4 - day) / 3)
        weighted_goals[[home, away], [away, home]] += weight * np.array(score)
        weighted_means[[home, away], [away, home]] += weight * np.array([1.5, 1.1])
    attack = defensive_weakness = np.ones(3)
    for _ in range(FIT_ITERATIONS + 1):
        attack, defensive_weakness = (weighted_goals.sum(1) + 2) / (
            weighted_means @ defensive_weakness + 2
        ), (weighted_goals.sum(0) + 2) / (attack @ weighted_means + 2)
    assert [strengths_by_team[team].attack for team in "012"] == pytest.approx(attack)
    assert [strengths_by_team[team].leakiness for team in "012"] == pytest.approx(
        defensive_weakness
    )

    strengths_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    shuffles = [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning(opponent" in line
    ]
    assert sum("ReusedExchange" in line for line in shuffles) == FIT_ITERATIONS - 1
    assert "Sort" not in plan
