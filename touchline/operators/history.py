"""Multi-season aggregations: all-time tables, promotions, scoring and records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.results import points_from_result, result_from_goals, scoreline
from touchline.operators.groups import GroupedRows, first_row_per_group, top_n_per_group
from touchline.operators.matches import (
    has_final_score,
    filter_complete_leagues,
    running_leagues,
    team_games,
)
from touchline.operators.standings import (
    BY_GOAL_DIFF,
    aggregate_totals,
    with_positions,
    with_rates,
)
from touchline.rules import LEAGUE_KEY, MATCH_ORDER, STANDARD_RULES, TEAM_KEY, Rules
from touchline.storage.scratch import materialize_if_needed

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def all_time_table(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Aggregate each competition's standings across seasons. Titles and best positions use complete seasons only."""
    in_progress_df = running_leagues(matches, rules).withColumn("running", F.lit(True))
    season_totals_df = aggregate_totals(team_games(matches, rules)).join(
        in_progress_df, LEAGUE_KEY, "left"
    )
    final_position = F.when(F.col("running").isNull(), F.col("position"))
    standings_df = (
        with_positions(season_totals_df, position=BY_GOAL_DIFF)
        .groupBy("competition", "team")
        .agg(
            F.count("*").alias("seasons"),
            *(
                F.sum(name).alias(name)
                for name in ("played", "won", "drawn", "lost", "goal_diff", "points")
            ),
            F.count_if(final_position == 1).alias("titles"),
            F.min(final_position).alias("best_position"),
        )
    )
    return with_positions(standings_df, ["competition"], all_time_position=BY_GOAL_DIFF)


def _division_tier(competition_col: str) -> Column:
    """Extract the tier from a competition code's trailing digit (0 is the top tier), or null if there is none."""
    return F.regexp_extract(competition_col, r"([0-9])\z", 1).try_cast("int")


def division_moves(team_games: DataFrame) -> DataFrame:
    """Find teams that changed division since the previous season, with their points per game in both seasons.

    A team's division is the competition in which it has the most games that season.
    """
    season_stats_df = with_rates(aggregate_totals(team_games)).select(
        *TEAM_KEY, "played", "points_pg"
    )
    divisions_df = first_row_per_group(
        season_stats_df, ["team", "season"], [F.desc("played"), "competition"]
    )
    # Each team has one row per season here, so window partitions are bounded by the number of seasons.
    previous_season = F.lag(F.struct(*LEAGUE_KEY, "points_pg")).over(
        Window.partitionBy("team").orderBy("season")
    )
    moves_df = divisions_df.withColumn("before", previous_season).filter(
        (F.col("before.season") == F.col("season") - 1)
        & (F.col("before.competition") != F.col("competition"))
    )
    tiers_gained = _division_tier("before.competition") - _division_tier("competition")
    return moves_df.select(
        "team",
        "season",
        F.col("before.competition").alias("from_competition"),
        F.col("competition").alias("to_competition"),
        F.when(tiers_gained > 0, "promoted")
        .when(tiers_gained < 0, "relegated")
        .otherwise("moved")
        .alias("direction"),
        F.col("before.points_pg").alias("points_pg_before"),
        F.col("points_pg").alias("points_pg_after"),
    )


def points_by_position(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute the distribution of points per game by league size and final position."""
    final_totals_df = filter_complete_leagues(
        aggregate_totals(team_games(matches, rules)), matches, rules
    )
    ranked_df = with_positions(
        final_totals_df.select(*TEAM_KEY, "played", *BY_GOAL_DIFF),
        position=BY_GOAL_DIFF,
    )
    standings_df = (
        GroupedRows.of(materialize_if_needed(ranked_df), LEAGUE_KEY)
        .overall(league_size=F.count("*"))
        .rows
    )
    points_per_game = F.col("points") / F.col("played")
    # An exact percentile keeps one counter per distinct value, which is cheap as points per game has low cardinality.
    quartiles = F.percentile(points_per_game, list(QUARTILES.values()))
    return standings_df.groupBy(
        F.col("league_size").cast("int").alias("league_size"), "position"
    ).agg(
        F.count("*").alias("leagues"),
        F.min(points_per_game).alias("lowest"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max(points_per_game).alias("highest"),
    )


def home_advantage(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Aggregate outcomes, goals and the home share of points at league, competition, season and overall level."""
    home_goals = F.col("home_goals")
    away_goals = F.col("away_goals")
    count_cols = ["games", "home_wins", "draws", "away_wins"]
    league_totals_df = (
        matches.filter(has_final_score(rules))
        .groupBy(LEAGUE_KEY)
        .agg(
            F.count("*").alias("games"),
            F.count_if(home_goals > away_goals).alias("home_wins"),
            F.count_if(home_goals == away_goals).alias("draws"),
            F.count_if(home_goals < away_goals).alias("away_wins"),
            F.sum(home_goals + away_goals).alias("goals"),
            F.sum(
                points_from_result(result_from_goals(home_goals, away_goals), rules)
            ).alias("home_points"),
            F.sum(
                points_from_result(result_from_goals(away_goals, home_goals), rules)
            ).alias("away_points"),
        )
    )
    cube_df = league_totals_df.cube(*LEAGUE_KEY).agg(
        F.get(
            F.lit(["league", "competition", "season", "all"]),
            F.grouping_id().cast("int"),
        ).alias("level"),
        *(F.sum(name).alias(name) for name in count_cols),
        (F.sum("goals") / F.sum("games")).alias("goals_pg"),
        F.try_divide(
            F.sum("home_points"), F.sum("home_points") + F.sum("away_points")
        ).alias("home_points_share"),
    )
    return cube_df.select(
        "level", *LEAGUE_KEY, *count_cols, "goals_pg", "home_points_share"
    )


def scoreline_distribution(
    matches: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count each final score per competition and rank the scores by descending frequency."""
    grouped_scores = matches.filter(has_final_score(rules)).groupBy(
        "competition", "home_goals", "away_goals"
    )
    # Window partitions stay small: each competition has one row per distinct score, regardless of its game count.
    competition_window = Window.partitionBy("competition")
    frequency_window = competition_window.orderBy(
        F.desc("games"), "home_goals", "away_goals"
    )
    return grouped_scores.agg(F.count("*").alias("games")).select(
        "competition",
        scoreline("home_goals", "away_goals").alias("score"),
        "games",
        (F.col("games") / F.sum("games").over(competition_window)).alias("share"),
        F.row_number().over(frequency_window).alias("frequency_rank"),
    )


def biggest_wins(games: DataFrame, n: int = 10) -> DataFrame:
    """Return each competition's top ``n`` wins by margin. Ties go to the higher-scoring, then the earlier match."""
    home_won = F.col("home_goals") > F.col("away_goals")
    wins_df = games.withColumn(
        "margin", F.abs(F.col("home_goals") - F.col("away_goals"))
    ).filter(F.col("margin") > 0)
    order = [
        F.desc("margin"),
        F.greatest("home_goals", "away_goals").desc(),
        *MATCH_ORDER,
    ]
    return top_n_per_group(wins_df, ["competition"], order, n, "place").select(
        "competition",
        "place",
        "match_id",
        "season",
        F.when(home_won, F.col("home_team"))
        .otherwise(F.col("away_team"))
        .alias("winner"),
        F.when(home_won, F.col("away_team"))
        .otherwise(F.col("home_team"))
        .alias("loser"),
        scoreline("home_goals", "away_goals").alias("score"),
        "margin",
    )
