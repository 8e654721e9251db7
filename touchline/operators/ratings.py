"""Team ratings computed by solving a linear system with one equation per team.

Teams in different connected components of the game graph do not affect each other, so each component is independent.
Components that fit in a single task are solved there with NumPy. Larger ones run the same iterative algorithm on
DataFrames, with one join and one aggregation per iteration.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.graphs import split_components_by_size
from touchline.operators.standings import aggregate_totals
from touchline.operators.tasks import map_groups, encode_edges
from touchline.rules import LEAGUE_KEY, TEAM_KEY
from touchline.storage.scratch import make_iteration_checkpointer, materialize

TOLERANCE = 1e-12
DAMPING_FACTOR = 0.85
RECORD_COLUMNS = ["played", "won", "lost"]
RATING_SCHEMA = "team string, played bigint, won bigint, lost bigint, rating double"


def _sum_records_in_task(
    pairs: pa.Table, team_indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        name: np.bincount(team_indices, pairs[name].to_numpy()).astype(np.int64)
        for name in RECORD_COLUMNS
    }


def _aggregate_records(pairs: DataFrame, keys: list[str]) -> DataFrame:
    return pairs.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in RECORD_COLUMNS)
    )


def _with_opponent_sum(
    teams: DataFrame,
    pairs: DataFrame,
    group_keys: list[str],
    weight_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``opponent_sum``: the sum of ``value_col`` over a team's opponents, weighted by each pair's ``weight_col``."""
    opponent_values = teams.select(
        *group_keys, F.col("team").alias("opponent"), value_col
    )
    weighted = pairs.filter(F.col(weight_col) > 0).join(
        opponent_values, [*group_keys, "opponent"]
    )
    sums = weighted.groupBy(*group_keys, "team").agg(
        F.sum(F.col(weight_col) * F.col(value_col)).alias("opponent_sum")
    )
    return teams.join(sums, [*group_keys, "team"], "left").fillna({"opponent_sum": 0.0})


def _colley_in_task(pairs: pa.Table) -> dict[str, pa.Array | np.ndarray]:
    """Solve one component's Colley system with the conjugate gradient method, starting from uniform ratings."""
    team_names, team_indices, opponent_indices = encode_edges(pairs, "team", "opponent")
    totals = _sum_records_in_task(pairs, team_indices)
    games_per_pair = pairs["played"].to_numpy()
    rating = np.full(len(team_names), 0.5)
    direction = residual = (totals["won"] - totals["lost"]) / 2
    while np.abs(residual).max() > TOLERANCE:
        matvec = (2 + totals["played"]) * direction - np.bincount(
            team_indices, games_per_pair * direction[opponent_indices]
        )
        sq_norm = np.sum(residual * residual)
        step_size = sq_norm / np.sum(direction * matvec)
        rating = rating + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + np.sum(residual * residual) / sq_norm * direction
    return {"team": team_names, **totals, "rating": rating}


def _colley_by_joins(pairs: DataFrame) -> DataFrame:
    """Solve all oversized components as one block-diagonal system with the conjugate gradient method."""
    checkpoint = make_iteration_checkpointer(pairs.sparkSession)
    rating = F.col("rating")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = (2 + F.col("played")) * direction - F.col("opponent_sum")
    initial_state = {
        "rating": F.lit(0.5),
        "residual": (F.col("won") - F.col("lost")) / 2,
        "direction": F.lit(0.0),
    }
    teams = checkpoint(_aggregate_records(pairs, TEAM_KEY).withColumns(initial_state))
    sq_norm = 1.0
    while True:
        prev_sq_norm = sq_norm
        sq_norm, max_residual = teams.agg(
            F.sum(residual * residual), F.max(F.abs(residual))
        ).first()
        if max_residual <= TOLERANCE:
            return teams.select(*TEAM_KEY, *RECORD_COLUMNS, "rating")
        with_direction = teams.withColumn(
            "direction", residual + sq_norm / prev_sq_norm * direction
        )
        teams = checkpoint(
            _with_opponent_sum(with_direction, pairs, LEAGUE_KEY, "played", "direction")
        )
        step_size = sq_norm / teams.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "rating": rating + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        teams = teams.withColumns(updates).drop("opponent_sum")


def opponent_adjusted_ratings(team_games: DataFrame) -> DataFrame:
    """Compute Colley ratings per league: win rates adjusted for strength of schedule. Ratings average 0.5.

    Each team's equation is (2 + played) * rating - sum(opponent ratings, one per game) = 1 + (won - lost) / 2.
    """
    pairs = aggregate_totals(team_games, [*TEAM_KEY, "opponent"]).select(
        *TEAM_KEY, "opponent", *RECORD_COLUMNS
    )
    small, oversized = split_components_by_size(pairs, LEAGUE_KEY)
    ratings = map_groups(
        small, [*LEAGUE_KEY, "part"], _colley_in_task, RATING_SCHEMA
    ).drop("part")
    return (
        ratings
        if oversized is None
        else ratings.unionByName(_colley_by_joins(oversized))
    )


def _pagerank_in_task(pairs: pa.Table) -> dict[str, pa.Array | np.ndarray]:
    """Compute unnormalized PageRank: start at 1 and propagate damped deltas from losers to winners until convergence."""
    team_names, team_indices, opponent_indices = encode_edges(pairs, "team", "opponent")
    totals = _sum_records_in_task(pairs, team_indices)
    edge_weights = (
        DAMPING_FACTOR
        * pairs["won"].to_numpy()
        / np.maximum(totals["lost"], 1)[opponent_indices]
    )
    rating = delta = np.ones(len(team_names))
    while (delta / rating).max() > TOLERANCE:
        delta = np.bincount(team_indices, edge_weights * delta[opponent_indices])
        rating = rating + delta
    return {"team": team_names, **totals, "rating": rating}


def _pagerank_by_joins(pairs: DataFrame) -> DataFrame:
    """Compute unnormalized PageRank for components too large for one task. Each stops iterating once it converges."""
    checkpoint = make_iteration_checkpointer(pairs.sparkSession)
    teams = checkpoint(
        _aggregate_records(pairs, ["part", "team"]).withColumns(
            {"rating": F.lit(1.0), "received": F.lit(1.0)}
        )
    )
    converged = []
    num_active = teams.select("part").distinct().count()
    while num_active:
        contributions = teams.withColumn(
            "per_loss", F.try_divide(DAMPING_FACTOR * F.col("received"), "lost")
        )
        teams = checkpoint(
            _with_opponent_sum(contributions, pairs, [], "won", "per_loss").select(
                "part",
                "team",
                *RECORD_COLUMNS,
                (F.col("rating") + F.col("opponent_sum")).alias("rating"),
                F.col("opponent_sum").alias("received"),
            )
        )
        active_components = (
            teams.filter(F.col("received") / F.col("rating") > TOLERANCE)
            .select("part")
            .distinct()
        )
        if (num_remaining := active_components.count()) < num_active:
            active_components, num_active = (
                materialize(active_components),
                num_remaining,
            )
            converged.append(
                materialize(teams.join(active_components, "part", "left_anti"))
            )
            teams, pairs = (
                materialize(df.join(active_components, "part", "left_semi"))
                for df in (teams, pairs)
            )
    return reduce(DataFrame.unionByName, converged).drop("part", "received")


def win_graph_rank(team_games: DataFrame) -> DataFrame:
    """Compute PageRank over the win graph, with edges from losers to winners. Scores average 1.

    The scores of unbeaten teams (dangling nodes) are redistributed uniformly. This scales all scores by the same
    factor, so each component is solved without redistribution and the scores are then normalized by their mean.
    """
    pairs = aggregate_totals(team_games, ["team", "opponent"]).select(
        "team", "opponent", *RECORD_COLUMNS
    )
    small, oversized = split_components_by_size(pairs, [])
    ratings = map_groups(small, ["part"], _pagerank_in_task, RATING_SCHEMA).drop("part")
    ratings = materialize(
        ratings
        if oversized is None
        else ratings.unionByName(_pagerank_by_joins(oversized))
    )
    return ratings.select(
        "team",
        F.col("won").alias("wins"),
        F.col("lost").alias("losses"),
        (F.col("rating") / ratings.agg(F.avg("rating")).scalar()).alias("score"),
    )
