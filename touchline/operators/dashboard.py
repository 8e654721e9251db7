"""Build two wide tables: the display dashboard and the standings as of a matchday.

Each shuffles the team rows once, by team, and computes all its measures in a single aggregation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.display import (
    format_fixed_point,
    round_half_even,
    format_or_placeholder,
    percent,
)
from touchline.operators import form, standings
from touchline.operators.groups import GroupedRows, build_nested_groups, running_count
from touchline.operators.head_to_head import focus_measures
from touchline.operators.matches import is_up_to_matchday, games, team_games, team_rows
from touchline.operators.names import with_focus_flag, with_logo
from touchline.operators.schedule import next_fixtures
from touchline.rules import LEAGUE_KEY, MATCH_ORDER, STANDARD_RULES, TEAM_KEY, Rules

GAME_FACT_COLUMNS = ["goals_for", "goals_against", "result", "points"]


def _group_by_team(
    df: DataFrame, focus_teams: DataFrame
) -> tuple[GroupedRows, Callable[..., GroupedRows]]:
    facts = df.select(
        *TEAM_KEY, *MATCH_ORDER, "matchday", "venue", "opponent", *GAME_FACT_COLUMNS
    )
    teams, group_by_league = build_nested_groups(facts, TEAM_KEY, LEAGUE_KEY)
    return (
        teams.transform(
            lambda team_facts: with_focus_flag(team_facts, focus_teams, "opponent")
        ),
        group_by_league,
    )


def dashboard_measures(
    matches: DataFrame, focus_teams: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the unformatted dashboard measures, with one row per league and team that has played."""
    teams, group_by_league = _group_by_team(team_games(matches, rules), focus_teams)
    history = standings.with_last_matchday(form.with_recency(teams))
    table = history.rows.groupBy(TEAM_KEY).agg(
        *standings.total_measures(),
        *standings.venue_measures(),
        *standings.last_matchday_measures(),
        *form.form_measures(rules),
        *form.unbeaten_measures(),
        *focus_measures(rules),
    )
    upcoming = next_fixtures(matches, rules).select(
        *TEAM_KEY, F.col("label").alias("next_opponent")
    )
    ranked = standings.with_movement(
        group_by_league(table.join(upcoming, TEAM_KEY, "left"))
    )
    return standings.with_projection(standings.with_rates(ranked), rules)


def _fill_placeholders(**values: Column) -> list[Column]:
    return [format_or_placeholder(value).alias(name) for name, value in values.items()]


def league_dashboard(
    matches: DataFrame,
    logos: DataFrame,
    focus_teams: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Format `dashboard_measures` for display, adding logos and showing missing values as ``-``."""
    has_meetings = F.col("meetings") > 0
    return with_logo(dashboard_measures(matches, focus_teams, rules), logos).select(
        *LEAGUE_KEY,
        "position",
        "position_change",
        *_fill_placeholders(logo=F.col("logo")),
        "team",
        *standings.TOTAL_COLUMNS,
        *form.form_slot_columns(rules),
        "longest_unbeaten",
        "games_since_loss",
        *_fill_placeholders(
            win_pct=percent("win_rate"),
            form_pct=percent("form_rate"),
            points_pg=format_fixed_point("points_pg", 2),
            home_points_pg=format_fixed_point("home_points_pg", 2),
            away_points_pg=format_fixed_point("away_points_pg", 2),
            goal_diff_pg=format_fixed_point("goal_diff_pg", 2),
        ),
        "clean_sheets",
        *_fill_placeholders(
            focus_home_score=F.col("focus_home_score"),
            focus_away_score=F.col("focus_away_score"),
            points_taken=F.when(has_meetings, F.col("points_taken")),
            points_remaining=F.when(has_meetings, F.col("points_remaining")),
            pct_taken=percent("share_taken"),
        ),
        "max_points",
        *_fill_placeholders(
            expected_points=format_fixed_point("expected_points", 0),
            next_opponent=F.col("next_opponent"),
        ),
    )


def standings_as_of(
    matches: DataFrame,
    focus_teams: DataFrame,
    matchdays: Sequence[int | None],
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute league standings at each cutoff in ``matchdays`` (None for the latest), labelled by column ``cut``.

    Unlike the dashboard, results use the provider's reported winner, form is listed newest first, goals scored
    break ties, and a team that has not played by the cutoff is listed with zeros.
    """
    cutoffs = {
        "latest" if day is None else f"matchday_{day}": is_up_to_matchday(day)
        for day in matchdays
    }
    teams, group_by_league = _group_by_team(
        team_rows(games(matches, rules), rules, trust_winner=True), focus_teams
    )
    history = teams.through(
        form.newest_first(),
        **{label: running_count(condition) for label, condition in cutoffs.items()},
    )
    recency_structs = [
        F.struct(
            F.lit(label).alias("cut"), F.when(condition, F.col(label)).alias("recency")
        )
        for label, condition in cutoffs.items()
    ]
    # Null out games excluded by a cutoff instead of dropping them, so their teams stay in that cutoff's standings.
    rows = history.rows.select("*", F.inline(F.array(*recency_structs))).withColumns(
        {
            name: F.when(F.col("recency").isNotNull(), F.col(name))
            for name in (*GAME_FACT_COLUMNS, "opponent_is_focus")
        }
    )
    table = rows.groupBy(*TEAM_KEY, "cut").agg(
        *standings.total_measures(),
        *form.form_measures(rules),
        *focus_measures(rules, focus_goals_first=True),
    )
    ranked = standings.with_rank(
        group_by_league(table, "cut"), "position", standings.BY_GOALS_SCORED
    ).rows
    return standings.with_rates(ranked).select(
        *LEAGUE_KEY,
        "cut",
        "team",
        *standings.TOTAL_COLUMNS,
        F.col("form_latest_first").alias("form"),
        round_half_even(F.col("win_rate") * 100, 1).alias("win_pct"),
        *(
            round_half_even(name, 2).alias(name)
            for name in ("goals_for_pg", "goals_against_pg", "goal_diff_pg")
        ),
        "clean_sheets",
        round_half_even("points_pg", 2).alias("points_pg"),
        *(
            format_or_placeholder(name, "").alias(name)
            for name in ("focus_home_score", "focus_away_score")
        ),
        F.col("points_taken").alias("focus_points"),
        F.col("points_remaining").alias("remaining_points"),
        round_half_even(F.col("share_taken") * 100, 0).alias("pct_taken"),
        "position",
    )
