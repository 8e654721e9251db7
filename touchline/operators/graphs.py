"""Graph operators: connected components of teams, shortest win paths and alias resolution.

*Links* are edges with ``team`` and ``opponent`` columns. A *scope* is a list of columns, such as the league key,
that partitions the edges into independent graphs. Iterative jobs run to convergence and checkpoint each iteration.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.groups import GroupedRows, split_by_group_size
from touchline.operators.names import with_focus_flag
from touchline.operators.tasks import map_groups
from touchline.rules import LEAGUE_KEY, TEAM_KEY
from touchline.storage.scratch import (
    make_iteration_checkpointer,
    materialize,
    materialize_if_needed,
    materialize_distinct_keys,
)
from touchline.storage.sizes import get_skew_threshold, get_max_task_rows


def split_components_by_size(
    links: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Label edges with a ``part`` so that each team belongs to exactly one part within its scope.

    Returns the edges of parts that fit in one task and the edges of oversized parts (None if there are none).
    A scope that fits in one task is a single part; connected components are computed only for larger scopes.
    """
    spark = links.sparkSession
    if scope:
        small_df, large_df = split_by_group_size(
            materialize_if_needed(links), scope, get_skew_threshold(spark)
        )
    else:
        small_df = links.limit(0)
        large_df = materialize(links)
    small_df = small_df.withColumn("part", F.lit(""))
    if large_df is None:
        return small_df, None
    reversed_df = large_df.withColumns(
        {"team": F.col("opponent"), "opponent": F.col("team")}
    )
    labelled_df = large_df.join(
        connected_components(
            large_df.unionByName(reversed_df), "team", "opponent", scope
        ),
        [*scope, "team"],
    )
    single_task_df, oversized_df = split_by_group_size(
        labelled_df, [*scope, "part"], get_max_task_rows(spark)
    )
    return small_df.unionByName(single_task_df), oversized_df


def team_components(team_games: DataFrame) -> DataFrame:
    """Assign each team to its connected component in the game graph, named after its alphabetically first team."""
    links = materialize(
        team_games.groupBy("team", "opponent").agg(
            F.count_if(F.col("venue") == "H").alias("hosted")
        )
    )
    components_df = connected_components(links, "team", "opponent")
    teams_df = (
        links.groupBy("team")
        .agg(F.sum("hosted").alias("hosted"))
        .join(components_df, "team")
    )
    groups = GroupedRows.of(teams_df, ["part"]).overall(
        group_name=F.min("team"), group_teams=F.count("*"), group_games=F.sum("hosted")
    )
    return groups.rows.select("team", "group_name", "group_teams", "group_games")


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its final team name, or flag it as leading into a cycle.

    Uses pointer jumping, which doubles the distance covered in each iteration. If an iteration resolves no
    additional aliases, all remaining ones lead into cycles.
    """
    checkpoint = make_iteration_checkpointer(aliases.sparkSession)
    is_self_reference = F.col("alias_name") == F.col("team")
    paths_df = aliases.select(
        "alias_name",
        "team",
        (~is_self_reference).cast("bigint").alias("hops"),
        is_self_reference.alias("ended"),
    )
    previous_count = None
    while (unresolved_count := paths_df.filter(~F.col("ended")).count()) not in (
        0,
        previous_count,
    ):
        next_hop_df = paths_df.toDF("team", "next_team", "next_hops", "next_ended")
        extended_df = (
            paths_df.filter(~F.col("ended"))
            .join(next_hop_df, "team", "left")
            .select(
                "alias_name",
                F.coalesce("next_team", "team").alias("team"),
                (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
                F.coalesce("next_ended", F.lit(True)).alias("ended"),
            )
        )
        paths_df = checkpoint(paths_df.filter("ended").unionByName(extended_df))
        previous_count = unresolved_count

    is_resolved = F.col("ended")
    return paths_df.select(
        "alias_name",
        F.when(is_resolved, F.col("team")).alias("final_team"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("in_loop"),
    )


def _bfs_in_task(links: pa.Table) -> dict[str, pa.Array]:
    """Run an in-memory breadth-first search from the focus team over one league's win graph."""
    adjacency = defaultdict(list)
    for team, opponent, has_won in zip(
        *(links[name].to_pylist() for name in ("team", "opponent", "beat")), strict=True
    ):
        adjacency[team].extend([opponent] if has_won else [])
    frontier = links["team"].filter(links["team_is_focus"]).unique().to_pylist()
    visited = {frontier[0]: (0, None)}
    for depth in count(1):
        discovered = {
            loser: (depth, winner)
            for winner in sorted(frontier, reverse=True)
            for loser in adjacency.get(winner, ())
            if loser not in visited
        }
        if not discovered:
            break
        visited |= discovered
        frontier = discovered
    distances, predecessors = zip(
        *(visited.get(team, (None, None)) for team in adjacency), strict=True
    )
    return {
        "team": pa.array(adjacency.keys(), pa.string()),
        "chain_length": pa.array(distances, pa.int32()),
        "beaten_by": pa.array(predecessors, pa.string()),
    }


def _bfs_by_joins(links: DataFrame) -> DataFrame:
    """Run a distributed breadth-first search, joining level by level, for leagues too large for one task."""
    checkpoint = make_iteration_checkpointer(links.sparkSession)
    wins_df = links.filter("beat").select(*TEAM_KEY, "opponent")
    initial_distance = F.when(F.col("team_is_focus"), 0).alias("chain_length")
    teams_df = checkpoint(
        links.select(
            *TEAM_KEY, initial_distance, F.lit(None).cast("string").alias("beaten_by")
        ).distinct()
    )
    for depth in count(1):
        frontier_df = teams_df.filter(F.col("chain_length") == depth - 1)
        if frontier_df.isEmpty():
            break
        beaten_df = (
            wins_df.join(frontier_df, TEAM_KEY, "left_semi")
            .groupBy(*LEAGUE_KEY, "opponent")
            .agg(F.min("team").alias("winner"))
        )
        is_newly_visited = F.col("chain_length").isNull() & F.col("winner").isNotNull()
        teams_df = checkpoint(
            teams_df.join(
                beaten_df.withColumnRenamed("opponent", "team"), TEAM_KEY, "left"
            ).select(
                *TEAM_KEY,
                F.when(is_newly_visited, depth)
                .otherwise(F.col("chain_length"))
                .alias("chain_length"),
                F.when(is_newly_visited, F.col("winner"))
                .otherwise(F.col("beaten_by"))
                .alias("beaten_by"),
            )
        )
    return teams_df


def shortest_win_paths(team_games: DataFrame, focus_teams: DataFrame) -> DataFrame:
    """Find the shortest path of wins from the focus team to each team, in every league where the focus team plays.

    ``beaten_by`` is the team's predecessor on that path. Ties go to the alphabetically first predecessor.
    """
    pairs_df = team_games.groupBy(*TEAM_KEY, "opponent").agg(
        F.bool_or(F.col("result") == "W").alias("beat")
    )
    links = materialize(with_focus_flag(pairs_df, focus_teams, "team"))
    focus_leagues_df = materialize_distinct_keys(
        links.filter("team_is_focus"), LEAGUE_KEY
    )
    links = links.join(focus_leagues_df, LEAGUE_KEY, "left_semi")
    single_task_df, oversized_df = split_by_group_size(
        links, LEAGUE_KEY, get_skew_threshold(links.sparkSession)
    )
    paths_df = map_groups(
        single_task_df,
        LEAGUE_KEY,
        _bfs_in_task,
        "team string, chain_length int, beaten_by string",
    )
    return (
        paths_df
        if oversized_df is None
        else paths_df.unionByName(_bfs_by_joins(oversized_df))
    )
