"""Head-to-head records. Team pairs are always derived from listed matches, never from a cross join of teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import sum_or_zero
from touchline.functions.results import points_from_result, scoreline
from touchline.operators.form import newest_first
from touchline.operators.groups import GroupedRows
from touchline.operators.matches import has_two_teams, with_pair_key
from touchline.operators.names import with_focus_flag
from touchline.operators.standings import (
    BY_GOALS_SCORED,
    aggregate_totals,
    with_positions,
)
from touchline.rules import LEAGUE_KEY, MATCH_ORDER, STANDARD_RULES, TEAM_KEY, Rules
from touchline.storage.scratch import materialize_if_needed
from touchline.storage.sizes import estimate_source_rows, compute_partition_count


def _points_measures(
    meetings: Column, points_taken: Column, rules: Rules
) -> list[Column]:
    return [
        meetings.alias("meetings"),
        points_taken.alias("points_taken"),
        F.try_divide(points_taken, meetings * rules.win_points).alias("share_taken"),
        ((rules.meetings - meetings) * rules.win_points).alias("points_remaining"),
    ]


def focus_measures(
    rules: Rules = STANDARD_RULES, *, focus_goals_first: bool = False
) -> list[Column]:
    """Return aggregates for the focus team's record against another team, computed from that team's rows.

    Requires ``opponent_is_focus`` and ``recency``. Points are the focus team's. The scores come from its first
    home and first away meeting, with home goals first unless ``focus_goals_first`` is set.
    """
    is_focus_game = F.col("opponent_is_focus")
    focus_points = points_from_result(F.translate("result", "WL", "LW"), rules)

    def get_first_score(venue: str, *goal_cols: str) -> Column:
        meeting_recency = F.when(
            is_focus_game & (F.col("venue") == venue), F.col("recency")
        )
        return scoreline(*(F.max_by(name, meeting_recency) for name in goal_cols))

    # Rows are from the other team's perspective: venue "A" is a home game for the focus team, which scored goals_against.
    focus_first_cols = ("goals_against", "goals_for")
    away_score_cols = (
        focus_first_cols if focus_goals_first else reversed(focus_first_cols)
    )
    return [
        *_points_measures(
            F.count_if(is_focus_game),
            sum_or_zero(F.when(is_focus_game, focus_points)),
            rules,
        ),
        get_first_score("A", *focus_first_cols).alias("focus_home_score"),
        get_first_score("H", *away_score_cols).alias("focus_away_score"),
    ]


def focus_records(
    team_games: DataFrame,
    focus_teams: DataFrame,
    rules: Rules = STANDARD_RULES,
    *,
    focus_goals_first: bool = False
) -> DataFrame:
    """Compute `focus_measures` for every team, including teams that have not played the focus team."""
    history = GroupedRows.of(team_games, TEAM_KEY).transform(
        lambda df: with_focus_flag(df, focus_teams, "opponent")
    )
    grouped_games = history.numbered("recency", newest_first()).rows.groupBy(TEAM_KEY)
    return grouped_games.agg(
        *focus_measures(rules, focus_goals_first=focus_goals_first)
    )


def head_to_head_matrix(
    team_games: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each team's record against every opponent it has played in a league. Scores list home goals first."""

    def get_first_score(venue: str, home_goals_col: str, away_goals_col: str) -> Column:
        first_meeting = F.min(
            F.when(
                F.col("venue") == venue,
                F.struct(*MATCH_ORDER, home_goals_col, away_goals_col),
            )
        )
        return scoreline(first_meeting[home_goals_col], first_meeting[away_goals_col])

    pair_key = [*TEAM_KEY, "opponent"]
    games_df = team_games.select(
        *pair_key, *MATCH_ORDER, "venue", "goals_for", "goals_against", "points"
    )
    # Finding first meetings requires a sort, and pairs have too few games to benefit from map-side aggregation.
    # Repartition first, scaling the partition count with the input, instead of sorting each input split.
    num_partitions = compute_partition_count(
        games_df.sparkSession, 2 * estimate_source_rows(games_df)
    )
    records_df = (
        games_df.repartition(num_partitions, *pair_key)
        .groupBy(*reversed(pair_key))
        .agg(
            *_points_measures(F.count("*"), F.sum("points"), rules),
            get_first_score("H", "goals_for", "goals_against").alias("home_score"),
            get_first_score("A", "goals_against", "goals_for").alias("away_score"),
        )
    )
    return records_df.select(*pair_key, *records_df.columns[len(pair_key) :])


def tiebreak_table(team_games: DataFrame) -> DataFrame:
    """Build league tables that use head-to-head results as the first tiebreaker for teams tied on points.

    The mini-league is not applied recursively; remaining ties fall back to overall goal difference and goals scored.
    """
    pairs_df = materialize_if_needed(
        aggregate_totals(team_games, [*TEAM_KEY, "opponent"]).select(
            *TEAM_KEY, "opponent", *BY_GOALS_SCORED
        )
    )
    opponent_points_df = pairs_df.groupBy(
        *LEAGUE_KEY, F.col("team").alias("opponent")
    ).agg(F.sum("points").alias("opponent_points"))
    grouped_pairs = GroupedRows.of(pairs_df, TEAM_KEY).transform(
        lambda df: df.join(opponent_points_df, [*LEAGUE_KEY, "opponent"])
    )
    is_tied = F.col("opponent_points") == F.col("own_points")
    standings_df = (
        grouped_pairs.overall(own_points=F.sum("points"))
        .rows.groupBy(TEAM_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in BY_GOALS_SCORED),
            sum_or_zero(F.when(is_tied, F.col("points"))).alias("mini_points"),
            sum_or_zero(F.when(is_tied, F.col("goal_diff"))).alias("mini_goal_diff"),
        )
    )
    ranked_df = with_positions(
        standings_df,
        position=("points", "mini_points", "mini_goal_diff", "goal_diff", "goals_for"),
    )
    tie_counts_df = (
        GroupedRows.of(materialize_if_needed(ranked_df), [*LEAGUE_KEY, "points"])
        .overall(level_teams=F.count("*"))
        .rows
    )
    return tie_counts_df.select(
        *TEAM_KEY,
        "points",
        "goal_diff",
        "level_teams",
        "mini_points",
        "mini_goal_diff",
        "position",
    )


def rivalries(games: DataFrame) -> DataFrame:
    """Aggregate the all-time record of each pair of teams that have met, across competitions and seasons."""
    a_is_home = F.col("home_team") == F.col("team_a")
    a_goals = F.when(a_is_home, F.col("home_goals")).otherwise(F.col("away_goals"))
    b_goals = F.when(a_is_home, F.col("away_goals")).otherwise(F.col("home_goals"))
    non_draw_result = F.when(
        a_goals != b_goals, F.struct(*MATCH_ORDER, (a_goals > b_goals).alias("a_won"))
    )
    a_won_last = F.max(non_draw_result)["a_won"]
    return (
        with_pair_key(games)
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(a_goals > b_goals).alias("a_wins"),
            F.count_if(a_goals == b_goals).alias("draws"),
            F.count_if(a_goals < b_goals).alias("b_wins"),
            F.sum(a_goals).alias("a_goals"),
            F.sum(b_goals).alias("b_goals"),
            F.min("kickoff").alias("first_kickoff"),
            F.max("kickoff").alias("last_kickoff"),
            F.when(a_won_last, F.col("team_a"))
            .when(~a_won_last, F.col("team_b"))
            .alias("last_winner"),
        )
    )


def unbalanced_pairs(matches: DataFrame) -> DataFrame:
    """Find team pairs in a league that do not have exactly one home fixture each, ignoring cancelled matches."""
    fixtures_df = with_pair_key(
        matches.filter(has_two_teams() & (F.col("status") != "CANCELLED"))
    )
    home_counts_df = fixtures_df.groupBy(*LEAGUE_KEY, "team_a", "team_b").agg(
        F.count_if(F.col("home_team") == F.col("team_a")).alias("a_hosts"),
        F.count_if(F.col("home_team") == F.col("team_b")).alias("b_hosts"),
    )
    verdict = F.when(F.least("a_hosts", "b_hosts") == 0, "no_return").otherwise(
        "extra_meetings"
    )
    return home_counts_df.filter(
        (F.col("a_hosts") != 1) | (F.col("b_hosts") != 1)
    ).withColumn("verdict", verdict)
