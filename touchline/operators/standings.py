"""League tables: totals, rates, projections and positions.

The ``*_measures`` functions return aggregate expressions over team rows. Callers that need several sets pass
them all to a single ``agg``, and Catalyst prunes any that are not selected downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import sum_or_zero
from touchline.functions.display import movement_arrow
from touchline.operators.groups import GroupedRows, build_nested_groups
from touchline.rules import LEAGUE_KEY, STANDARD_RULES, TEAM_KEY, Rules
from touchline.storage.scratch import materialize_if_needed

# Sort keys for the two ranking rules. All measures sort descending, and team name breaks any remaining ties.
BY_GOAL_DIFF = ("points", "goal_diff")
BY_GOALS_SCORED = ("points", "goal_diff", "goals_for")

RECORD_COLUMNS = ["played", "won", "drawn", "lost", "goals_for", "goals_against"]
TOTAL_COLUMNS = [*RECORD_COLUMNS, "goal_diff", "points"]


def goal_margin() -> Column:
    """Return goals for minus goals against for a team row."""
    return F.col("goals_for") - F.col("goals_against")


def total_measures() -> list[Column]:
    """Return aggregates for `TOTAL_COLUMNS` and ``clean_sheets``. Rows with null result and goals are ignored."""
    return [
        F.count("result").alias("played"),
        F.count_if(F.col("result") == "W").alias("won"),
        F.count_if(F.col("result") == "D").alias("drawn"),
        F.count_if(F.col("result") == "L").alias("lost"),
        sum_or_zero("goals_for").alias("goals_for"),
        sum_or_zero("goals_against").alias("goals_against"),
        (sum_or_zero("goals_for") - sum_or_zero("goals_against")).alias("goal_diff"),
        sum_or_zero("points").alias("points"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
    ]


def venue_measures() -> list[Column]:
    """Return aggregates for home and away points per game; null if there are no games at that venue."""
    return [
        F.avg(F.when(F.col("venue") == "H", F.col("points"))).alias("home_points_pg"),
        F.avg(F.when(F.col("venue") == "A", F.col("points"))).alias("away_points_pg"),
    ]


def aggregate_totals(
    team_games: DataFrame, keys: Sequence[str] = TEAM_KEY
) -> DataFrame:
    """Aggregate `total_measures` by ``keys``, which default to league and team."""
    return team_games.groupBy(*keys).agg(*total_measures())


def with_rates(table: DataFrame) -> DataFrame:
    """Add ``win_rate`` and the per-game (``_pg``) rates; null for a team that has not played."""
    rates = {
        f"{name}_pg": name
        for name in ("goals_for", "goals_against", "goal_diff", "points")
    }
    return table.withColumns(
        {
            rate: F.try_divide(numerator, "played")
            for rate, numerator in {"win_rate": "won", **rates}.items()
        }
    )


def with_projection(table: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add each team's maximum possible final points and its expected points at the current points per game.

    ``games_left`` is negative for a team that has played more than ``rules.season_games``.
    """
    games_left = rules.season_games - F.col("played")
    points = F.col("points")
    return table.withColumns(
        {
            "games_left": games_left,
            "max_points": games_left * rules.win_points + points,
            "expected_points": F.try_divide(points, "played") * games_left + points,
        }
    )


def with_rank(
    leagues: GroupedRows, rank_column: str, measures: Sequence[str]
) -> GroupedRows:
    """Add each team's league position, ranked by ``measures``, as ``rank_column``."""
    ranked = leagues.numbered(rank_column, [*map(F.desc_nulls_last, measures), "team"])
    return ranked.transform(
        lambda df: df.withColumn(rank_column, F.col(rank_column).cast("int"))
    )


def with_positions(
    table: DataFrame, keys: Sequence[str] = LEAGUE_KEY, **rankings: Sequence[str]
) -> DataFrame:
    """Add one position column per ranking, such as ``position=BY_GOAL_DIFF``. Positions are never tied."""
    leagues = GroupedRows.of(materialize_if_needed(table), keys)
    for rank_column, measures in rankings.items():
        leagues = with_rank(leagues, rank_column, measures)
    return leagues.rows


def league_table(team_games: DataFrame) -> DataFrame:
    """Build each league's standings, with positions under both ranking rules."""
    table = aggregate_totals(team_games).select(*TEAM_KEY, *TOTAL_COLUMNS)
    return with_positions(
        table, position=BY_GOAL_DIFF, position_by_goals=BY_GOALS_SCORED
    )


def team_rates(team_games: DataFrame) -> DataFrame:
    """Compute each team's clean sheets, win rate and per-game rates as unformatted numbers."""
    table = with_rates(
        team_games.groupBy(TEAM_KEY).agg(*total_measures(), *venue_measures())
    )
    rate_columns = [
        "goals_for_pg",
        "goals_against_pg",
        "goal_diff_pg",
        "points_pg",
        "home_points_pg",
        "away_points_pg",
    ]
    return table.select(*TEAM_KEY, "played", "clean_sheets", "win_rate", *rate_columns)


def projected_table(team_games: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Project final points and positions, assuming every team maintains its current points per game."""
    table = with_positions(
        with_rates(aggregate_totals(team_games)),
        projected_position=("points_pg", "goal_diff"),
    )
    return with_projection(table, rules).select(
        *TEAM_KEY,
        "played",
        "points",
        "games_left",
        "max_points",
        "expected_points",
        "projected_position",
    )


def venue_tables(team_games: DataFrame) -> DataFrame:
    """Build home and away standings per league. Totals are zero-filled for a team with no games at a venue."""
    zero_totals = F.struct(
        *(F.lit(0).cast("bigint").alias(name) for name in TOTAL_COLUMNS)
    )
    venue_totals = [
        F.coalesce(
            F.first(
                F.when(F.col("venue") == venue, F.struct(*TOTAL_COLUMNS)),
                ignorenulls=True,
            ),
            zero_totals,
        ).withField("venue", F.lit(venue))
        for venue in "HA"
    ]
    teams = (
        aggregate_totals(team_games, [*TEAM_KEY, "venue"])
        .groupBy(TEAM_KEY)
        .agg(F.array(*venue_totals).alias("venues"))
    )
    table = with_positions(
        teams.select(*TEAM_KEY, F.inline("venues")),
        [*LEAGUE_KEY, "venue"],
        position=BY_GOALS_SCORED,
    )
    return table.select(*TEAM_KEY, "venue", *RECORD_COLUMNS, "points", "position")


def with_last_matchday(teams: GroupedRows) -> GroupedRows:
    """Add ``last_matchday``, the team's highest matchday played, to team rows grouped by team."""
    return teams.overall(last_matchday=F.max("matchday"))


def last_matchday_measures() -> list[Column]:
    """Return aggregates over each team's own highest matchday. Requires `with_last_matchday`."""
    is_last_matchday = F.col("matchday") == F.col("last_matchday")
    return [
        F.max("matchday").alias("last_matchday"),
        F.count_if(is_last_matchday).alias("last_played"),
        sum_or_zero(F.when(is_last_matchday, F.col("points"))).alias("last_points"),
        sum_or_zero(F.when(is_last_matchday, goal_margin())).alias("last_goal_diff"),
    ]


def _with_previous_totals(table: DataFrame) -> DataFrame:
    played_latest_matchday = F.col("last_matchday") == F.col("latest_matchday")

    def get_previous_total(name: str) -> Column:
        return F.col(name) - F.when(
            played_latest_matchday, F.col(f"last_{name}")
        ).otherwise(0)

    return table.withColumns(
        {
            f"previous_{name}": F.when(
                get_previous_total("played") > 0, get_previous_total(name)
            )
            for name in BY_GOAL_DIFF
        }
    )


def with_movement(leagues: GroupedRows) -> DataFrame:
    """Rank each league with and without its highest matchday, and add an arrow showing the position change.

    Previous totals are derived by subtracting `last_matchday_measures`, so games are aggregated only once.
    A team with no games outside that matchday has a null previous position.
    """
    leagues = leagues.overall(latest_matchday=F.max("last_matchday"))
    leagues = with_rank(
        leagues.transform(_with_previous_totals), "position", BY_GOAL_DIFF
    )
    leagues = with_rank(
        leagues, "previous_position", ("previous_points", "previous_goal_diff")
    )
    previous_position = F.when(
        F.col("previous_points").isNotNull(), F.col("previous_position")
    )
    return leagues.rows.withColumns(
        {
            "previous_position": previous_position,
            "position_change": movement_arrow("position", previous_position),
        }
    )


def position_movement(team_games: DataFrame) -> DataFrame:
    """Compute each team's position change resulting from its league's highest matchday."""
    teams, group_by_league = build_nested_groups(team_games, TEAM_KEY, LEAGUE_KEY)
    games = with_last_matchday(teams).rows
    table = with_movement(
        group_by_league(
            games.groupBy(TEAM_KEY).agg(*total_measures(), *last_matchday_measures())
        )
    )
    previous_columns = ["previous_points", "previous_goal_diff", "previous_position"]
    return table.select(
        *TEAM_KEY, "latest_matchday", "position", *previous_columns, "position_change"
    )


def exclude_latest_matchday(games: DataFrame) -> DataFrame:
    """Drop the games on each league's highest matchday. Games with a null matchday are kept."""
    latest_matchdays = games.groupBy(LEAGUE_KEY).agg(
        F.max("matchday").alias("matchday")
    )
    return games.join(latest_matchdays, [*LEAGUE_KEY, "matchday"], "left_anti")
