"""Tests that both similarity searches match a brute-force pairwise comparison."""

import random
from collections import defaultdict
from string import ascii_lowercase

import numpy as np
import pytest

from tests.building import keyed, table, values
from tests.comparing import select
from touchline.operators.neighbours import (
    find_distant_candidates,
    find_nearest_neighbours,
)
from touchline.plans.history import similar_team_seasons

LEAGUE_TEAM_SCHEMA = "competition string, season int, team string"
POINT_SCHEMA = "id int, x double, y double"


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def reference_closest_names(unknown_teams, known_teams):
    names = defaultdict(list)
    for competition, season, name in known_teams:
        names[competition, season].append(name)
    for competition, season, name in sorted(unknown_teams):
        normalized = name.strip(" ").lower()
        distance, closest = min(
            (edit_distance(normalized, n.strip(" ").lower()), n)
            for n in names[competition, season]
        )
        yield competition, season, name, *(
            (closest, distance) if distance <= 3 else (None, None)
        )


@pytest.mark.parametrize("point_count", [0, 2, 900])
def test_nearest_neighbours_handles_duplicates_clusters_and_outliers(
    spark, point_count
):
    rng = np.random.default_rng(5)
    cluster = rng.normal(0, 0.05, (400, 2))
    duplicates = np.zeros((300, 2))
    scattered = rng.uniform(-2, 2, (200, 2))
    points = np.vstack([cluster, duplicates, scattered])[:point_count]
    queries = np.vstack([rng.normal(0, 0.3, (40, 2)), [[0, 0], [0, 0], [4, -4]]])
    queries_df, points_df = (
        table(spark, POINT_SCHEMA, [(n, *xy) for n, xy in enumerate(coords)])
        for coords in (queries, points)
    )
    neighbours_df = find_nearest_neighbours(queries_df, points_df, ["x", "y"], 3)
    expected = [sorted(np.linalg.norm(points - query, axis=1))[:3] for query in queries]
    assert [
        distance for *_, distance in values(neighbours_df, "id", "place", "distance")
    ] == pytest.approx(np.ravel(expected))
    assert neighbours_df.select("id", "point.id").distinct().count() == np.size(
        expected
    )


def test_distant_queries_prune_most_points_of_dense_cluster(spark):
    points = np.random.default_rng(6).uniform(-1, 1, (10_000, 2))
    queries = [(0, 9.0, 9.0), (1, -30.0, 0.1)]
    points_df = table(spark, POINT_SCHEMA, [(n, *xy) for n, xy in enumerate(points)])
    candidates = find_distant_candidates(
        table(spark, POINT_SCHEMA, queries), points_df, ["x", "y"], 1 / 16, 3
    ).collect()
    assert len(candidates) < 0.02 * len(queries) * len(points)
    for _, x, y in queries:
        expected = np.sort(np.linalg.norm(points - (x, y), axis=1))[:3]
        assert sorted(row.distance for row in candidates if row.x == x)[
            :3
        ] == pytest.approx(expected)


def test_similar_team_seasons_matches_brute_force(spark, medium_data):
    query = """
        SELECT competition, season, team, win_rate, drawn / played, goals_for_pg, goals_against_pg
        FROM standings WHERE played >= 10
    """
    profiles = {row[:3]: np.array(row[3:]) for row in select(medium_data, query)}
    past_rates = np.array(
        [rates for (_, season, _), rates in profiles.items() if season < 2022]
    )
    current_profiles = {key: rates for key, rates in profiles.items() if key[1] == 2022}
    actual = keyed(
        similar_team_seasons(spark, medium_data),
        "competition",
        "season",
        "team",
        "place",
    )
    assert len(actual) == 5 * len(current_profiles) > 0
    for key, rates in current_profiles.items():
        rows = [actual[*key, rank] for rank in range(1, 6)]
        neighbours = {
            (row.past_competition, row.past_season, row.past_team): row.distance
            for row in rows
        }
        assert list(neighbours.values()) == pytest.approx(
            np.sort(np.linalg.norm(past_rates - rates, axis=1))[:5]
        )
        assert neighbours == pytest.approx(
            {
                past_key: np.linalg.norm(profiles[past_key] - rates)
                for past_key in neighbours
            }
        )


def test_distant_candidates_plan_does_not_accumulate_windows_across_levels(
    spark, capsys
):
    points_df = table(spark, POINT_SCHEMA, [(n, n / 8, 0.0) for n in range(9)])
    candidates_df = find_distant_candidates(
        table(spark, POINT_SCHEMA, [(0, 5.0, 0.0)]), points_df, ["x", "y"], 1 / 8, 2
    )
    candidates_df.explain()
    assert capsys.readouterr().out.count("Window [") <= 2
    assert values(candidates_df, "distance") == [(4.0,), (4.125,)]
