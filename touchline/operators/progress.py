"""Track standings over a season, by matchday and by calendar month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.groups import GroupedRows, latest, total
from touchline.operators.matches import filter_complete_leagues, team_games
from touchline.operators.standings import (
    BY_GOAL_DIFF,
    BY_GOALS_SCORED,
    goal_margin,
    aggregate_totals,
    with_positions,
)
from touchline.rules import LEAGUE_KEY, MATCH_ORDER, STANDARD_RULES, TEAM_KEY, Rules
from touchline.storage.scratch import materialize_if_needed


def matchday_tables(team_games: DataFrame) -> DataFrame:
    """Compute the standings of all teams in a league after each matchday that has games.

    A game counts from its assigned matchday, regardless of when it was played. Games with a null matchday never count.
    """
    metric_cols = ["played", "goals_for", "goal_diff", "points"]
    df = team_games.withColumns({"played": F.lit(1), "goal_diff": goal_margin()})
    df = materialize_if_needed(
        df.select(*TEAM_KEY, "matchday", "match_id", *metric_cols)
    )
    with_matchday = df.dropna(subset="matchday")
    # Add one placeholder per output row. It sorts after the team's games on that matchday to get the running totals.
    placeholders = (
        df.select(TEAM_KEY)
        .distinct()
        .join(with_matchday.select(*LEAGUE_KEY, "matchday").distinct(), LEAGUE_KEY)
    )
    running_totals = GroupedRows.of(
        with_matchday.unionByName(placeholders, allowMissingColumns=True), TEAM_KEY
    ).through(
        ["matchday", F.asc_nulls_last("match_id")],
        **{name: total(name) for name in metric_cols},
    )
    standings = running_totals.rows.filter(F.col("match_id").isNull()).select(
        *LEAGUE_KEY, "matchday", "team", *metric_cols
    )
    return with_positions(
        standings, [*LEAGUE_KEY, "matchday"], position=BY_GOALS_SCORED
    )


def position_stability(standings: DataFrame) -> DataFrame:
    """Compute each team's position stability metrics from the output of `matchday_tables`."""
    position = F.col("position")
    snapshot_no = F.col("tables_before") + 1
    is_new_position = ~position.eqNullSafe(F.col("previous_position"))
    history = (
        GroupedRows.of(
            materialize_if_needed(standings.select(*TEAM_KEY, "matchday", "position")),
            TEAM_KEY,
        )
        .before(
            ["matchday"],
            tables_before=total(F.lit(1)),
            previous_position=latest(position),
        )
        .through(["matchday"], held_since=latest(F.when(is_new_position, snapshot_no)))
    )
    return history.rows.groupBy(TEAM_KEY).agg(
        F.max_by(position, "matchday").alias("last_position"),
        F.min(position).alias("best_position"),
        F.max(position).alias("worst_position"),
        F.count_if(position == 1).alias("tables_on_top"),
        (F.count_if(is_new_position) - 1).alias("changes"),
        F.max(snapshot_no - F.col("held_since") + 1).alias("longest_hold"),
        F.max(F.when(is_new_position, F.col("matchday"))).alias("settled_matchday"),
    )


def month_end_tables(team_games: DataFrame) -> DataFrame:
    """Compute month-end standings for every month from a league's first game to its last."""
    metric_cols = ["played", "goal_diff", "points"]
    with_month = team_games.withColumn(
        "month", F.trunc(F.col("kickoff").cast("date"), "month")
    )
    monthly = materialize_if_needed(
        aggregate_totals(with_month, [*TEAM_KEY, "month"]).select(
            *TEAM_KEY, "month", *metric_cols
        )
    )
    monthly = (
        GroupedRows.of(monthly, LEAGUE_KEY).overall(final_month=F.max("month")).rows
    )

    # Each team has at most one row per month, so the number of months bounds the window partition size.
    team_window = Window.partitionBy(TEAM_KEY).orderBy("month")
    valid_until = F.coalesce(
        F.add_months(F.lead("month").over(team_window), -1), "final_month"
    )
    running_totals = monthly.select(
        *TEAM_KEY,
        "month",
        F.col("points").alias("month_points"),
        F.months_between(valid_until, "month").cast("int").alias("idle_months"),
        *(F.sum(name).over(team_window).alias(name) for name in metric_cols),
    )
    standings = running_totals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "idle_months"))
    ).select(
        *LEAGUE_KEY,
        F.last_day(F.add_months("month", "later")).alias("month_end"),
        "team",
        *metric_cols,
        F.when(F.col("later") == 0, F.col("month_points"))
        .otherwise(0)
        .alias("month_points"),
    )
    return with_positions(standings, [*LEAGUE_KEY, "month_end"], position=BY_GOAL_DIFF)


def projection_errors(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Measure the points-per-game projection error in completed leagues, by season length and games played."""
    game_points = team_games(
        filter_complete_leagues(matches, matches, rules), rules
    ).select(*TEAM_KEY, *MATCH_ORDER, "points")
    history = (
        GroupedRows.of(game_points, TEAM_KEY)
        .through(
            MATCH_ORDER, after_games=total(F.lit(1)), points_so_far=total("points")
        )
        .overall(season_games=F.count("*"), final_points=F.sum("points"))
    )
    season_length = F.col("season_games")
    played = F.col("after_games")
    error = (
        F.abs(F.col("points_so_far") * season_length - F.col("final_points") * played)
        / played
    )
    errors = history.rows.filter(played < season_length).select(
        season_length.cast("int"), played.cast("int"), error.alias("error")
    )
    return errors.groupBy("season_games", "after_games").agg(
        F.count("*").alias("team_seasons"),
        F.avg("error").alias("mean_abs_error"),
        F.sqrt(F.avg(F.pow("error", 2))).alias("root_mean_sq_error"),
        F.count_if(F.col("error") <= 3).alias("within_three"),
    )
