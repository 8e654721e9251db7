"""Tests for the league dashboard and as-of standings, using a hand-checkable four-team league and edge cases."""

import pytest

from tests.building import (
    keyed,
    matches,
    make_match_record,
    make_team_results,
    table,
    values,
)
from touchline import Rules
from touchline.operators.dashboard import league_dashboard, standings_as_of
from touchline.operators.names import with_canonical_names

# Match 3 belongs to the second matchday but is played after the fifth.
FOUR_TEAM_MATCHES = [
    make_match_record(1, "Ash", "Birch", "0-0", matchday=1, day=0),
    make_match_record(2, "Cedar", "Dale", "2-2", matchday=1, day=0),
    make_match_record(3, "Birch", "Cedar", "0-1", matchday=2, day=32),
    make_match_record(4, "Dale", "Ash", "1-0", matchday=2, day=7),
    make_match_record(5, "Ash", "Cedar", "10-0", matchday=3, day=14),
    make_match_record(6, "Birch", "Dale", "1-0", matchday=3, day=14),
    make_match_record(7, "Birch", "Ash", "1-1", matchday=4, day=21),
    make_match_record(8, "Dale", "Cedar", "3-2", matchday=4, day=21),
    make_match_record(9, "Cedar", "Birch", "0-1", matchday=5, day=28),
    make_match_record(10, "Ash", "Dale", "1-1", matchday=5, day=28),
    make_match_record(11, "Cedar", "Ash", matchday=6, day=35),
    make_match_record(12, "Dale", "Birch", matchday=6, day=35),
]


@pytest.fixture
def cedar(spark):
    return table(spark, "focus_teams", [("E0", "Cedar")])


@pytest.fixture
def dashboard(spark, cedar):
    logos_df = table(
        spark, "team_logos", [("Ash", "https://logos.example/ash.svg?a=1&b=2")]
    )

    def build_rows_by_team(records, **rules):
        return keyed(
            league_dashboard(matches(spark, *records), logos_df, cedar, Rules(**rules)),
            "team",
        )

    return build_rows_by_team


def format_team_rows(teams, *columns):
    sorted_rows = sorted(teams.values(), key=lambda row: row.position)
    return [" | ".join(str(row[name]) for name in columns) for row in sorted_rows]


def test_four_team_dashboard(dashboard, either_plan):
    teams = dashboard(FOUR_TEAM_MATCHES, season_games=6)
    assert format_team_rows(
        teams,
        "position",
        "team",
        "position_change",
        "won",
        "drawn",
        "lost",
        "goal_diff",
        "points",
    ) == [
        "1 | Birch | ▲ | 2 | 2 | 1 | 1 | 8",
        "2 | Dale | ▼ | 2 | 2 | 1 | 1 | 8",
        "3 | Ash | ▼ | 1 | 3 | 1 | 9 | 6",
        "4 | Cedar | = | 1 | 1 | 3 | -11 | 4",
    ]
    assert format_team_rows(
        teams,
        "f5",
        "f4",
        "f3",
        "f2",
        "f1",
        "form_pct",
        "longest_unbeaten",
        "games_since_loss",
    ) == [
        "D | W | D | W | L | 53% | 4 | 0",
        "D | W | L | W | D | 53% | 2 | 2",
        "D | L | W | D | D | 40% | 3 | 3",
        "D | L | L | L | W | 27% | 1 | 1",
    ]
    assert format_team_rows(
        teams,
        "focus_home_score",
        "focus_away_score",
        "points_taken",
        "points_remaining",
        "pct_taken",
    ) == [
        "0-1 | 0-1 | 3 | 0 | 50%",
        "2-2 | 3-2 | 1 | 0 | 17%",
        "- | 10-0 | 0 | 3 | 0%",
        "- | - | - | - | -",
    ]
    assert format_team_rows(
        teams,
        "home_points_pg",
        "away_points_pg",
        "max_points",
        "expected_points",
        "next_opponent",
    ) == [
        "1.33 | 2.00 | 11 | 10 | Dale (A)",
        "3.00 | 0.67 | 11 | 10 | Birch (H)",
        "1.67 | 0.50 | 9 | 7 | Cedar (A)",
        "0.50 | 1.00 | 7 | 5 | Ash (H)",
    ]
    assert (
        teams["Ash"].logo
        == '<img src="https://logos.example/ash.svg?a=1&b=2" height="30" alt="logo">'
    )
    assert teams["Birch"].logo == "-"


def test_first_matchday_has_no_position_changes_and_blank_unplayed_venue(dashboard):
    teams = dashboard([make_match_record(1, "Birch", "Ash", "1-0")])
    assert format_team_rows(
        teams,
        "team",
        "position_change",
        "home_points_pg",
        "away_points_pg",
        "next_opponent",
    ) == [
        "Birch | = | 3.00 | - | -",
        "Ash | = | - | 0.00 | -",
    ]


def test_form_and_streaks_with_short_histories(dashboard):
    teams = dashboard(
        [
            *make_team_results("Ash", "WD"),
            *make_team_results("Birch", "LLL", 10),
            *make_team_results("Dale", "WWDLW", 20),
        ]
    )
    ash = teams["Ash"]
    assert (ash.f5, ash.f4, ash.f3, ash.f2, ash.f1, ash.form_pct) == (
        "W",
        "W",
        "W",
        "W",
        "D",
        "27%",
    )
    streaks = [
        (teams[name].longest_unbeaten, teams[name].games_since_loss)
        for name in ("Ash", "Birch", "Dale")
    ]
    assert streaks == [(2, 2), (0, 0), (3, 1)]


def test_midseason_rates_and_projections(dashboard):
    results_by_team = {
        "Ash": "W" * 13 + "DL" + "WDWWL",
        "Birch": "W" * 9 + "D" * 6 + "L" + "DDWDD",
        "Dale": "WWWDDD" + "L" * 10 + "LLWLL",
    }
    teams = dashboard(
        [
            game
            for n, name in enumerate(results_by_team)
            for game in make_team_results(name, results_by_team[name], 30 * n)
        ]
    )
    columns = (
        "played",
        "points",
        "win_pct",
        "form_pct",
        "points_pg",
        "max_points",
        "expected_points",
    )
    assert format_team_rows(
        {name: teams[name] for name in results_by_team}, *columns
    ) == [
        "20 | 50 | 80% | 67% | 2.50 | 104 | 95",
        "21 | 40 | 48% | 47% | 1.90 | 91 | 72",
        "21 | 15 | 19% | 20% | 0.71 | 66 | 27",
    ]


def test_match_with_unparseable_kickoff_sorts_last(dashboard):
    undated = [
        make_match_record(1, "Ash", "Birch", "0-1", utc_date="TBC"),
        make_match_record(3, "Ash", "Dale", utc_date="TBC"),
    ]
    ash = dashboard(
        [
            *undated,
            make_match_record(2, "Ash", "Birch", "1-0"),
            make_match_record(4, "Elm", "Ash"),
        ]
    )["Ash"]
    assert (ash.f2, ash.f1, ash.next_opponent) == ("W", "L", "Elm (A)")


def test_invalid_matches_are_excluded(dashboard):
    teams = dashboard(
        [
            make_match_record(1, "Ash", "Birch", "1-0", winner="AWAY_TEAM"),
            make_match_record(2, "Ash", "Birch", status="FINISHED"),
            make_match_record(3, "Ash", "Ash", "1-0"),
            make_match_record(4, "Ash", None, "1-0"),
            make_match_record(5, "Ash", "Birch", "3-0", status="AWARDED"),
            make_match_record(6, "Ash", "Birch", status="POSTPONED"),
            make_match_record(7, "Ash", "Birch", "1-0", away_team=None),
        ]
    )
    assert format_team_rows(teams, "team", "played", "points", "next_opponent") == [
        "Ash | 1 | 3 | -",
        "Birch | 1 | 0 | -",
    ]


def test_custom_rules_change_points_form_and_projection(dashboard):
    ash = dashboard(
        make_team_results("Ash", "LWWD"), win_points=2, form_games=3, season_games=3
    )["Ash"]
    assert (ash.points, ash.f3, ash.form_pct, ash.max_points, ash.expected_points) == (
        5,
        "W",
        "83%",
        3,
        "4",
    )
    assert "f4" not in ash.asDict()


def test_four_team_standings_as_of_matchday_three(spark, cedar, either_plan):
    teams = keyed(
        standings_as_of(matches(spark, *FOUR_TEAM_MATCHES), cedar, [3]), "team"
    )
    assert format_team_rows(
        teams,
        "team",
        "points",
        "form",
        "focus_away_score",
        "remaining_points",
        "pct_taken",
        "win_pct",
    ) == [
        "Ash | 4 | WLD | 0-10 | 3 | 0.0 | 33.3",
        "Dale | 4 | LWD |  | 3 | 33.0 | 33.3",
        "Birch | 4 | LWD | 1-0 | 3 | 100.0 | 33.3",
        "Cedar | 4 | WLD |  | 6 | None | 33.3",
    ]


def test_standings_as_of_uses_winner_field_and_includes_teams_without_games(
    spark, cedar
):
    matches_df = matches(
        spark,
        make_match_record(1, "Ash", "Birch", "1-0", winner=None),
        make_match_record(2, "Ash", "Dale", "1-0", winner="AWAY_TEAM", matchday=2),
        make_match_record(3, "Ash", "Elm", "1-0", matchday=None),
    )
    standings_df = standings_as_of(matches_df, cedar, [1, None]).filter(
        "team <> 'Birch'"
    )
    assert values(standings_df, "cut", "team", "played", "form", "points_pg") == [
        ("latest", "Ash", 2, "LD", 0.5),
        ("latest", "Dale", 1, "W", 3.0),
        ("latest", "Elm", 0, "", None),
        ("matchday_1", "Ash", 1, "D", 1.0),
        ("matchday_1", "Dale", 0, "", None),
        ("matchday_1", "Elm", 0, "", None),
    ]


def test_aliases_require_exact_match_and_are_not_chained(spark):
    aliases_df = table(
        spark, "team_aliases", [("Ash FC", "Ash Town"), ("Ash Town", "Ash")]
    )
    matches_df = matches(
        spark,
        make_match_record(1, "Ash FC", "Ash FC "),
        make_match_record(2, None, "Ash Town"),
    )
    canonical_df = with_canonical_names(matches_df, aliases_df)
    assert values(canonical_df, "home_team", "away_team") == [
        ("Ash Town", "Ash FC "),
        (None, "Ash"),
    ]
