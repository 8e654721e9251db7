"""Tests for time-ordered team operators, covering ties, gaps and boundary conditions."""

import pytest

from tests.building import keyed, matches, make_match_record, make_team_results, values
from touchline.operators import (
    form,
    head_to_head,
    history,
    progress,
    schedule,
    standings,
)
from touchline.operators.matches import team_games

pytestmark = pytest.mark.usefixtures("either_plan")


def test_previous_position_is_null_when_team_first_plays_on_latest_matchday(spark):
    games_df = team_games(
        matches(
            spark,
            make_match_record(1, "Ash", "Birch", "1-0", matchday=None),
            make_match_record(2, "Cedar", "Ash", "5-0", matchday=2),
        )
    )
    assert values(
        standings.position_movement(games_df),
        "team",
        "position",
        "previous_position",
        "position_change",
    ) == [
        ("Ash", 2, 1, "▼"),
        ("Birch", 3, 2, "▼"),
        ("Cedar", 1, None, "="),
    ]


def test_rolling_form_uses_only_earlier_games(spark):
    form_df = form.rolling_form(
        team_games(matches(spark, *make_team_results("Ash", "WLDWWWD")))
    ).filter("team = 'Ash'")
    assert values(
        form_df,
        "game_no",
        "points_before",
        "form_before",
        "form_points_before",
        "unbeaten_before",
    ) == [
        (1, 0, "", 0, 0),
        (2, 3, "W", 3, 1),
        (3, 3, "WL", 3, 0),
        (4, 4, "WLD", 4, 1),
        (5, 7, "WLDW", 7, 2),
        (6, 10, "WLDWW", 10, 3),
        (7, 13, "LDWWW", 10, 4),
    ]


def test_longest_streaks_breaks_ties_by_earliest_start(spark):
    streaks_df = form.longest_streaks(
        team_games(matches(spark, *make_team_results("Ash", "WWLDWW")))
    ).filter("team = 'Ash'")
    assert values(streaks_df.drop("team")) == [
        ("clean_sheet", 2, 1, 2, False),
        ("losing", 1, 3, 3, False),
        ("unbeaten", 3, 4, 6, True),
        ("winless", 2, 3, 4, False),
        ("winning", 2, 1, 2, False),
    ]


def test_fixture_previews_use_only_games_with_strictly_earlier_kickoff(spark):
    matches_df = matches(
        spark,
        make_match_record(1, "Ash", "Birch", "2-0", competition="CUP", season=2021),
        make_match_record(2, "Ash", "Birch"),
        make_match_record(3, "Cedar", "Ash", "1-1"),
        make_match_record(4, "Ash", "Birch", "0-1", day=9),
        make_match_record(5, "Birch", "Ash", "7-0", day=9, status="SCHEDULED"),
        make_match_record(6, "Dale", "Birch", day=10),
    )
    assert values(schedule.fixture_previews(matches_df)) == [
        (2, "Ash", "Birch", "W", "L", 1, 1, 0, 1),
        (5, "Birch", "Ash", "L", "WD", 1, 0, 1, 1),
        (6, "Dale", "Birch", "", "LW", 0, 0, 0, None),
    ]


def test_congestion_includes_exactly_fourteen_days_and_excludes_the_same_kickoff(spark):
    days = [0, 0, 14, 14, 14.02, 40]
    matches_df = matches(
        spark,
        *(
            make_match_record(n, "Ash", f"Team {n % 5}", "1-0", day=day)
            for n, day in enumerate(days)
        ),
    )
    rest_df = schedule.rest_and_congestion(team_games(matches_df)).filter(
        "team = 'Ash'"
    )
    assert values(
        rest_df, "match_id", "rest_hours", "opponent_rest_hours", "games_prior_14_days"
    ) == [
        (0, None, None, 0),
        (1, 0, None, 0),
        (2, 336, None, 2),
        (3, 0, None, 2),
        (4, 0, None, 2),
        (5, 623, 960, 0),
    ]


def test_title_race_is_open_while_rival_can_tie_on_points(spark):
    played = [
        make_match_record(1, "Ash", "Birch", "1-0"),
        make_match_record(2, "Ash", "Cedar", "1-0"),
        make_match_record(3, "Birch", "Cedar", "1-0"),
    ]
    completed_season = [
        {**match, "match_id": match["match_id"] + 10, "season": 2021}
        for match in played
    ]
    matches_df = matches(
        spark,
        *played,
        *completed_season,
        make_match_record(4, "Birch", "Dale", status="POSTPONED"),
    )
    assert values(
        schedule.title_race(matches_df),
        "season",
        "team",
        "best_place",
        "worst_place",
        "title",
    ) == [
        (2021, "Ash", 1, 1, "won"),
        (2021, "Birch", 2, 2, "lost"),
        (2021, "Cedar", 3, 3, "lost"),
        (2022, "Ash", 1, 2, "open"),
        (2022, "Birch", 1, 3, "open"),
        (2022, "Cedar", 3, 4, "lost"),
        (2022, "Dale", 2, 4, "lost"),
    ]


def test_opponents_without_games_count_towards_next_five_but_not_strength(spark):
    upcoming = [
        make_match_record(n, "Ash", name)
        for n, name in enumerate(["Cedar", "New", "New", "New", "New", "Birch"], 2)
    ]
    ash_row = keyed(
        schedule.schedule_strength(
            matches(spark, make_match_record(1, "Birch", "Cedar", "1-0"), *upcoming)
        ),
        "team",
    )["Ash"]
    assert (
        ash_row.fixtures,
        ash_row.opponent_strength,
        ash_row.next_five_strength,
    ) == (6, 1.5, 0.0)


def test_head_to_head_tiebreak_takes_precedence_over_goal_difference(spark):
    games_df = team_games(
        matches(
            spark,
            make_match_record(1, "Ash", "Cedar", "9-0"),
            make_match_record(2, "Birch", "Ash", "1-0"),
        )
    )
    assert values(
        head_to_head.tiebreak_table(games_df),
        "position",
        "team",
        "level_teams",
        "mini_points",
    ) == [
        (1, "Birch", 2, 3),
        (2, "Ash", 2, 0),
        (3, "Cedar", 1, 0),
    ]


def test_matchday_tables_forward_fill_totals_when_team_does_not_play(spark):
    matches_df = matches(
        spark,
        make_match_record(1, "Birch", "Ash", "1-0", matchday=1),
        make_match_record(2, "Cedar", "Ash", "2-0", matchday=4),
        make_match_record(3, "Cedar", "Ash", "0-0", matchday=4),
        make_match_record(4, "Ash", "Birch", "9-0", matchday=None),
        make_match_record(5, "Birch", "Ash", "0-0", matchday=5),
    )
    standings_df = progress.matchday_tables(team_games(matches_df))
    assert values(
        standings_df.filter("team <> 'Ash'"),
        "team",
        "matchday",
        "played",
        "points",
        "position",
    ) == [
        ("Birch", 1, 1, 3, 1),
        ("Birch", 4, 1, 3, 2),
        ("Birch", 5, 2, 4, 2),
        ("Cedar", 1, 0, 0, 2),
        ("Cedar", 4, 2, 4, 1),
        ("Cedar", 5, 2, 4, 1),
    ]
    stability_df = progress.position_stability(standings_df)
    assert values(
        stability_df,
        "team",
        "tables_on_top",
        "changes",
        "longest_hold",
        "settled_matchday",
    ) == [
        ("Ash", 0, 0, 3, 1),
        ("Birch", 1, 1, 2, 4),
        ("Cedar", 2, 1, 2, 4),
    ]


def test_backtest_skips_unfinished_seasons(spark):
    unfinished_season = [
        make_match_record(20, "Birch", "Cedar", "1-0", season=2023),
        make_match_record(21, "Birch", "Cedar", "1-0", season=2023),
    ]
    matches_df = matches(
        spark,
        *make_team_results("Ash", "WLL"),
        *unfinished_season,
        make_match_record(22, None, None, season=2023),
    )
    assert values(progress.projection_errors(matches_df)) == [
        (3, 1, 1, 6.0, 6.0, 0),
        (3, 2, 1, 1.5, 1.5, 1),
    ]


def test_division_moves_require_games_in_consecutive_seasons(spark):
    leagues = [("E1", 2018), ("E0", 2019), ("OPEN", 2020), ("E2", 2022)]
    matches_df = matches(
        spark,
        *(
            make_match_record(s, "Ash", f"Team {s}", "1-0", competition=c, season=s)
            for c, s in leagues
        ),
    )
    moves_df = history.division_moves(team_games(matches_df))
    assert values(moves_df, "season", "direction") == [
        (2019, "promoted"),
        (2020, "moved"),
    ]
