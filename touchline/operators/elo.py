"""Compute Elo ratings over each competition's full history.

Each game depends on the ratings from earlier games, so games are processed in order. That dependency only holds
between games connected by shared teams, so a competition too large for one task is split into connected components.
A component that is still too large is split chronologically into two halves, which are processed recursively.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.graphs import split_components_by_size
from touchline.operators.groups import GroupedRows
from touchline.operators.tasks import map_groups
from touchline.rules import MATCH_ORDER
from touchline.storage.scratch import materialize, materialize_distinct_keys

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
ELO_SCALE = 400.0

COMPONENT_KEY = ["competition", "part"]
RATING_KEY = ["competition", "team"]


def _compute_elo_in_task(games: pa.Table) -> dict[str, pa.Array]:
    ordered = games.sort_by([(name, "ascending") for name in MATCH_ORDER])
    columns = (
        ordered[name].to_pylist()
        for name in ("team", "opponent", "score", "team_start", "opponent_start")
    )
    game_counts, ratings, peak_ratings = {}, {}, {}
    for home, away, score, home_start, away_start in zip(*columns, strict=True):
        home_rating = ratings.get(home, home_start)
        away_rating = ratings.get(away, away_start)
        delta = K_FACTOR * (
            score - 1 / (1 + 10 ** ((away_rating - home_rating) / ELO_SCALE))
        )
        for team, new_rating in (
            (home, home_rating + delta),
            (away, away_rating - delta),
        ):
            game_counts[team] = game_counts.get(team, 0) + 1
            ratings[team] = new_rating
            peak_ratings[team] = max(peak_ratings.get(team, INITIAL_RATING), new_rating)
    return {
        "team": pa.array(ratings.keys(), pa.string()),
        "games": pa.array(game_counts.values(), pa.int64()),
        "rating": pa.array(ratings.values(), pa.float64()),
        "peak_rating": pa.array(peak_ratings.values(), pa.float64()),
    }


def _update_ratings(ratings: DataFrame | None, games: DataFrame) -> DataFrame:
    """Update the ratings with additional games. Each connected component of ``games`` must fit in one task."""
    for side in ("team", "opponent"):
        start_col = f"{side}_start"
        if ratings is None:
            games = games.withColumn(start_col, F.lit(INITIAL_RATING))
        else:
            prior_ratings = ratings.select(
                "competition",
                F.col("team").alias(side),
                F.col("rating").alias(start_col),
            )
            games = games.join(prior_ratings, ["competition", side], "left").fillna(
                {start_col: INITIAL_RATING}
            )
    updated = map_groups(
        games,
        COMPONENT_KEY,
        _compute_elo_in_task,
        "team string, games bigint, rating double, peak_rating double",
    )
    if ratings is None:
        return updated.drop("part")
    return (
        ratings.unionByName(updated, allowMissingColumns=True)
        .groupBy(RATING_KEY)
        .agg(
            F.sum("games").alias("games"),
            F.max_by("rating", F.col("part").isNotNull()).alias("rating"),
            F.max("peak_rating").alias("peak_rating"),
        )
    )


def _compute_ratings(games: DataFrame, ratings: DataFrame | None) -> DataFrame:
    task_sized, oversized = split_components_by_size(games, ["competition"])
    ratings = _update_ratings(ratings, task_sized)
    if oversized is not None:
        numbered = (
            GroupedRows(COMPONENT_KEY, hot=oversized)
            .overall(size=F.count("*"))
            .numbered("no", MATCH_ORDER)
        )
        halves = materialize(
            numbered.rows.select(
                *games.columns, (F.col("no") * 2 > F.col("size")).alias("later")
            )
        )
        # Recurse only with the ratings of teams in oversized components; union the others back in afterwards.
        teams = materialize_distinct_keys(
            halves.withColumn("team", F.explode(F.array("team", "opponent"))),
            RATING_KEY,
        )
        ratings = materialize(ratings)
        affected_ratings = ratings.join(teams, RATING_KEY, "left_semi")
        for is_later in (False, True):
            affected_ratings = _compute_ratings(
                halves.filter(F.col("later") == is_later).drop("later"),
                materialize(affected_ratings),
            )
        ratings = ratings.join(teams, RATING_KEY, "left_anti").unionByName(
            affected_ratings
        )
    return ratings


def elo_ratings(games: DataFrame) -> DataFrame:
    """Return each team's final and peak rating in each competition. Ratings carry over between seasons."""
    home_score = (F.signum(F.col("home_goals") - F.col("away_goals")) + 1) / 2
    edges = games.select(
        "competition",
        *MATCH_ORDER,
        F.col("home_team").alias("team"),
        F.col("away_team").alias("opponent"),
        home_score.alias("score"),
    )
    return _compute_ratings(edges, None)
