"""Tests for graph operators on games and aliases, including long chains and cycles."""

from tests.building import matches, make_match_record, table, values
from touchline.operators import graphs
from touchline.operators.matches import team_games


def test_long_game_chain_forms_one_connected_component(spark, either_plan):
    chain = [
        make_match_record(n, f"T{n:02}", f"T{n + 1:02}", "0-0", season=1993 + n % 30)
        for n in range(40)
    ]
    other_matches = [
        make_match_record(50, "Ash", "Birch", "1-0"),
        make_match_record(51, "Birch", "Ash", "1-0"),
        make_match_record(52, "Ash", "T00"),
    ]
    assert values(
        graphs.team_components(team_games(matches(spark, *chain, *other_matches)))
    ) == [
        ("Ash", "Ash", 2, 2),
        ("Birch", "Ash", 2, 2),
        *((f"T{n:02}", "T00", 41, 40) for n in range(41)),
    ]


def test_resolve_aliases_follows_long_chains_and_detects_cycles(spark):
    chain = [(f"N{n:02}", f"N{n + 1:02}") for n in range(37)]
    cycles = [
        ("a", "b"),
        ("b", "a"),
        ("c", "a"),
        ("d", "e"),
        ("e", "f"),
        ("f", "d"),
        ("s", "s"),
        ("t", "s"),
    ]
    assert values(
        graphs.resolve_aliases(table(spark, "team_aliases", chain + cycles))
    ) == [
        *((f"N{n:02}", "N37", 37 - n, False) for n in range(37)),
        *((name, None, None, True) for name in "abcdef"),
        ("s", "s", 0, False),
        ("t", "s", 1, False),
    ]


def test_win_paths_are_shortest_and_break_ties_by_name(spark, either_plan):
    wins = [
        ("Focus", "Zed"),
        ("Focus", "Ash"),
        ("Zed", "Birch"),
        ("Ash", "Birch"),
        ("Birch", "Focus"),
    ]
    wins += [("Birch", "Cedar"), ("Ash", "Zed"), ("Unbeaten", "Focus")]
    matches_df = matches(
        spark,
        *(
            make_match_record(n, winner, loser, "1-0")
            for n, (winner, loser) in enumerate(wins)
        ),
        make_match_record(20, "Focus", "Ash", "0-0", season=2021),
        make_match_record(21, "Ash", "Birch", "1-0", season=2020),
    )
    paths_df = graphs.shortest_win_paths(
        team_games(matches_df), table(spark, "focus_teams", [("E0", "Focus")])
    )
    assert values(paths_df.drop("competition")) == [
        (2021, "Ash", None, None),
        (2021, "Focus", 0, None),
        (2022, "Ash", 1, "Focus"),
        (2022, "Birch", 2, "Ash"),
        (2022, "Cedar", 3, "Birch"),
        (2022, "Focus", 0, None),
        (2022, "Unbeaten", None, None),
        (2022, "Zed", 1, "Focus"),
    ]
