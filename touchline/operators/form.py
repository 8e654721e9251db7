"""Form and streak metrics, which depend on the order of a team's games.

Games are ordered by kickoff and then match id, regardless of matchday. Histories are never collected into
arrays: rows are numbered by `GroupedRows` and then reduced with standard aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import sum_or_zero
from touchline.operators.groups import GroupedRows, latest, tail, top_n_per_group, total
from touchline.operators.standings import goal_margin, with_positions
from touchline.rules import LEAGUE_KEY, MATCH_ORDER, STANDARD_RULES, TEAM_KEY, Rules


def newest_first() -> list[Column]:
    """Return the reverse of the match sort order, so matches with a null kickoff sort first."""
    return [F.desc_nulls_first(name) for name in MATCH_ORDER]


def _is_loss() -> Column:
    return F.col("result") == "L"


def with_recency(grouped_games: GroupedRows) -> GroupedRows:
    """Add ``recency`` (1 for a team's latest game) and ``next_loss`` (recency of its first loss at or after the row)."""
    numbered = grouped_games.numbered("recency", newest_first())
    return numbered.through(
        newest_first(), next_loss=latest(F.when(_is_loss(), F.col("recency")))
    )


def form_slot_columns(rules: Rules = STANDARD_RULES) -> list[str]:
    """Return the per-game result column names, from oldest (``f5``) to latest (``f1``)."""
    return [f"f{offset}" for offset in range(rules.form_games, 0, -1)]


def form_measures(rules: Rules = STANDARD_RULES) -> list[Column]:
    """Return aggregates for recent form: result strings in both orders, slot columns and points. Requires ``recency``.

    Slots before a team's first game are backfilled with that game's result. ``form_rate`` always divides by
    the maximum points for a full form window, even if the team has played fewer games.
    """
    recency = F.col("recency")
    # Aggregate results as ASCII codes, because a string buffer would prevent Spark from using hash aggregation.
    results = [
        F.char(F.max(F.when(recency == offset, F.ascii("result"))))
        for offset in range(rules.form_games, 0, -1)
    ]
    points = sum_or_zero(F.when(recency <= rules.form_games, F.col("points")))
    return [
        F.concat_ws("", *results).alias("form"),
        F.concat_ws("", *reversed(results)).alias("form_latest_first"),
        *(
            F.coalesce(*results[i:]).alias(name)
            for i, name in enumerate(form_slot_columns(rules))
        ),
        points.alias("form_points"),
        (points / (rules.form_games * rules.win_points)).alias("form_rate"),
    ]


def unbeaten_measures() -> list[Column]:
    """Return aggregates for the longest and current unbeaten streaks. Requires the columns from `with_recency`."""
    recency = F.col("recency")
    return [
        F.max(recency - F.zeroifnull("next_loss")).alias("longest_unbeaten"),
        F.coalesce(F.min(F.when(_is_loss(), recency)) - 1, F.max(recency)).alias(
            "games_since_loss"
        ),
    ]


def aggregate_form(team_games: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute `form_measures` and goal difference over each team's most recent games in a league."""
    games_df = team_games.select(
        *TEAM_KEY, *MATCH_ORDER, "result", "points", goal_margin().alias("margin")
    )
    recent_df = top_n_per_group(
        games_df, TEAM_KEY, newest_first(), rules.form_games, "recency"
    )
    return recent_df.groupBy(TEAM_KEY).agg(
        *form_measures(rules), F.sum("margin").alias("form_goal_diff")
    )


def recent_form(team_games: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each team's recent results and its league position based on those games only."""
    ranked_df = with_positions(
        aggregate_form(team_games, rules),
        form_position=("form_points", "form_goal_diff"),
    )
    return ranked_df.drop("form_goal_diff")


def unbeaten_runs(team_games: DataFrame) -> DataFrame:
    """Return each team's longest and current unbeaten streaks within a league."""
    history = with_recency(
        GroupedRows.of(team_games.select(*TEAM_KEY, *MATCH_ORDER, "result"), TEAM_KEY)
    )
    return history.rows.groupBy(TEAM_KEY).agg(
        F.count("*").alias("played"), *unbeaten_measures()
    )


def rolling_form(team_games: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute each team's points, form and unbeaten streak before each of its games in a league."""
    history = (
        GroupedRows.of(
            team_games.select(*TEAM_KEY, *MATCH_ORDER, "result", "points"), TEAM_KEY
        )
        .before(
            MATCH_ORDER,
            games_before=total(F.lit(1)),
            points_before=total("points"),
            form_before=tail("result", rules.form_games),
        )
        .before(
            MATCH_ORDER, last_loss=latest(F.when(_is_loss(), F.col("games_before") + 1))
        )
    )
    form = F.col("form_before")
    points_by_result = {
        "W": rules.win_points,
        "D": rules.draw_points,
        "L": rules.loss_points,
    }
    form_points = sum(
        (F.length(form) - F.length(F.replace(form, F.lit(result)))) * points
        for result, points in points_by_result.items()
    )
    return history.rows.select(
        "match_id",
        "team",
        *LEAGUE_KEY,
        (F.col("games_before") + 1).cast("int").alias("game_no"),
        "result",
        "points_before",
        "form_before",
        form_points.cast("bigint").alias("form_points_before"),
        (F.col("games_before") - F.zeroifnull("last_loss")).alias("unbeaten_before"),
    )


def longest_streaks(team_games: DataFrame) -> DataFrame:
    """Return each team's longest streak of each kind over its full history. Ties go to the earliest streak."""
    result = F.col("result")
    game_no = F.col("game_no")
    conditions = {
        "winning": result == "W",
        "unbeaten": result != "L",
        "winless": result != "W",
        "losing": result == "L",
        "clean_sheet": F.col("goals_against") == 0,
    }
    # Gaps and islands: a row's streak starts right after the last game that failed the streak's condition.
    breaks = {
        f"{kind}_break": latest(F.when(~condition, game_no))
        for kind, condition in conditions.items()
    }
    lengths = {kind: game_no - F.zeroifnull(f"{kind}_break") for kind in conditions}
    starts = {
        f"{kind}_start": latest(F.when(lengths[kind] == 1, F.col("match_id")))
        for kind in conditions
    }
    history = (
        GroupedRows.of(
            team_games.select("team", *MATCH_ORDER, "result", "goals_against"), ["team"]
        )
        .numbered("game_no", MATCH_ORDER)
        .through(MATCH_ORDER, **breaks)
        .through(MATCH_ORDER, **starts)
    )

    def build_streak_struct(kind: str) -> Column:
        longest = F.max(
            F.struct(
                lengths[kind].alias("games"),
                (-game_no).alias("earliness"),
                f"{kind}_start",
                "match_id",
            )
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            longest["games"].alias("games"),
            longest[f"{kind}_start"].alias("first_match_id"),
            longest["match_id"].alias("last_match_id"),
            (-longest["earliness"] == F.max(game_no)).alias("ongoing"),
        )

    streaks_df = history.rows.groupBy("team").agg(
        F.array(*map(build_streak_struct, conditions)).alias("records")
    )
    return streaks_df.select("team", F.inline("records")).filter(F.col("games") > 0)
