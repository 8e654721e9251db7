"""Monte Carlo simulation of unfinished seasons to estimate title, top-four and bottom-three probabilities.

A fixture's outcome in a run is derived from a hash of the seed, the fixture and the run. Both teams therefore get
the same outcome even in different tasks, so a league of any size can be split into independently simulated blocks.
Only a block's top and bottom few teams can finish at the top or bottom of the league, so only they are ranked further.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import sum_or_zero
from touchline.operators.groups import GroupedRows, top_n_per_group
from touchline.operators.matches import fixtures, explode_sides, team_games
from touchline.operators.standings import goal_margin
from touchline.operators.tasks import SPLITMIX_GAMMA, map_groups, mix64
from touchline.rules import LEAGUE_KEY, STANDARD_RULES, TEAM_KEY, Rules
from touchline.storage.scratch import materialize, materialize_distinct_keys

DRAW_PROBABILITY = 0.25
TOP_PLACES, BOTTOM_PLACES = 4, 3
# Approximate size of a task's points matrix (teams x runs), and of each batch of sampled outcomes.
CELLS_PER_TASK = 1_000_000
SIMULATION_METRICS = ["total_points", "titles", "top", "bottom"]
SIMULATION_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("place", "run", "standing", *SIMULATION_METRICS)
)


def _simulate_final_points(
    rows: pa.Table, teams: np.ndarray, runs: int, rules: Rules
) -> np.ndarray:
    """Return each team's final points in each run. ``teams`` holds the team index of each row."""
    points = np.repeat(
        rows["points"].to_numpy()[np.unique(teams, return_index=True)[1], None],
        runs,
        axis=1,
    )
    # The unit interval is split into home win, draw and away win, so the away team uses 1 - sample.
    fixture_seeds = rows["lot"].fill_null(0).to_numpy().view(np.uint64)
    is_away = rows["venue"].to_numpy() == "A"
    win_probabilities = rows["win_chance"].to_numpy()
    offsets = np.arange(runs, dtype=np.uint64) * SPLITMIX_GAMMA
    fixture_indices = np.flatnonzero(~np.isnan(win_probabilities))
    for batch in np.array_split(
        fixture_indices, len(fixture_indices) * runs // CELLS_PER_TASK + 1
    ):
        samples = (mix64(fixture_seeds[batch, None] + offsets) >> 11) / 2.0**53
        excess = (
            np.where(is_away[batch, None], 1 - samples, samples)
            - win_probabilities[batch, None]
        )
        earned = np.select(
            [excess < 0, excess < DRAW_PROBABILITY],
            [rules.win_points, rules.draw_points],
            rules.loss_points,
        )
        np.add.at(points, teams[batch], earned)
    return points


def _simulate_block(rows: pa.Table, runs: int, rules: Rules) -> dict[str, np.ndarray]:
    """Simulate a block and return one summary row of `SIMULATION_METRICS` per team, with ``run`` set to -1.

    A block that covers only part of its league aggregates only points, and also emits a row for each of its top
    and bottom teams in each run.
    """
    tiebreak_ranks, teams = np.unique(rows["place"].to_numpy(), return_inverse=True)
    points = _simulate_final_points(rows, teams, runs, rules)
    sort_keys = (points << 32) - tiebreak_ranks[:, None]
    ranking = np.argsort(-sort_keys, axis=0)
    is_full_league = len(tiebreak_ranks) == rows["teams"][0].as_py()
    zones = ranking[:1], ranking[:TOP_PLACES], ranking[-BOTTOM_PLACES:]
    metrics = [
        points.sum(axis=1),
        *(
            np.bincount(zone.ravel(), minlength=len(tiebreak_ranks)) * is_full_league
            for zone in zones
        ),
    ]

    candidates = (
        ranking[:0]
        if is_full_league
        else np.delete(ranking, np.s_[TOP_PLACES:-BOTTOM_PLACES], axis=0)
    )
    team = candidates.ravel()
    run = np.tile(np.arange(runs), len(candidates))
    return {
        "place": np.concatenate([tiebreak_ranks, tiebreak_ranks[team]]),
        "run": np.pad(run, (len(tiebreak_ranks), 0), constant_values=-1),
        "standing": np.pad(sort_keys[team, run], (len(tiebreak_ranks), 0)),
        **{
            name: np.pad(metric, (0, len(team)))
            for name, metric in zip(SIMULATION_METRICS, metrics, strict=True)
        },
    }


def _teams_with_tiebreak_rank(
    matches: DataFrame, upcoming: DataFrame, rules: Rules
) -> DataFrame:
    """Return the teams of leagues with remaining fixtures, with a ``place`` rank that breaks ties on points."""
    played = team_games(matches, rules).join(
        materialize_distinct_keys(upcoming, LEAGUE_KEY), LEAGUE_KEY, "left_semi"
    )
    rows = played.select(*TEAM_KEY, "points", goal_margin().alias("margin"))
    teams = rows.unionByName(
        upcoming.select(TEAM_KEY), allowMissingColumns=True
    ).groupBy(TEAM_KEY)
    teams = teams.agg(
        sum_or_zero("points").alias("points"),
        sum_or_zero("margin").alias("goal_diff"),
        F.count_if(F.isnull("points")).alias("fixtures"),
        ((sum_or_zero("points") + 1) / (F.count("points") + 1)).alias("strength"),
    )
    leagues = GroupedRows.of(materialize(teams), LEAGUE_KEY).overall(teams=F.count("*"))
    return materialize(leagues.numbered("place", [F.desc("goal_diff"), "team"]).rows)


def simulate_seasons(
    matches: DataFrame, runs: int = 2000, seed: int = 0, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Estimate each team's mean final points and its probabilities of finishing first, top four and bottom three.

    The draw probability is fixed, and the rest is split in proportion to the teams' smoothed points per game. Ties
    on points are broken by actual goal difference, then by name. Results are deterministic for a given seed.
    """
    if runs < 1:
        raise ValueError("runs must be positive")
    fixture_seed = F.xxhash64(F.lit(seed), "match_id", "home_team", "away_team").alias(
        "lot"
    )
    upcoming = materialize(
        explode_sides(fixtures(matches, rules)).select(
            *TEAM_KEY, "opponent", "venue", fixture_seed
        )
    )
    teams = _teams_with_tiebreak_rank(matches, upcoming, rules)
    opponents = teams.select(
        *LEAGUE_KEY, F.col("team").alias("opponent"), F.col("strength").alias("against")
    )
    rows = teams.join(
        upcoming.join(opponents, [*LEAGUE_KEY, "opponent"]), TEAM_KEY, "left"
    ).select(
        *(*LEAGUE_KEY, "place", "teams", "points", "venue", "lot"),
        F.ceil(F.col("place") / max(1, CELLS_PER_TASK // runs)).alias("block"),
        (
            (1 - DRAW_PROBABILITY)
            * F.col("strength")
            / (F.col("strength") + F.col("against"))
        ).alias("win_chance"),
    )
    simulated = materialize(
        map_groups(
            rows,
            [*LEAGUE_KEY, "block"],
            lambda block: _simulate_block(block, runs, rules),
            SIMULATION_SCHEMA,
        )
    )

    candidates = simulated.filter(F.col("run") >= 0)
    run_key = [*LEAGUE_KEY, "run"]
    top = top_n_per_group(candidates, run_key, [F.desc("standing")], TOP_PLACES, "rank")
    bottom = top_n_per_group(candidates, run_key, ["standing"], BOTTOM_PLACES, "rank")
    metrics = (
        simulated.filter(F.col("run") < 0)
        .unionByName(
            top.withColumns(
                {"titles": (F.col("rank") == 1).cast("bigint"), "top": F.lit(1)}
            ).drop("rank")
        )
        .unionByName(bottom.withColumn("bottom", F.lit(1)).drop("rank"))
    )
    aliases = zip(
        SIMULATION_METRICS,
        ("mean_points", "p_title", "p_top_four", "p_bottom_three"),
        strict=True,
    )
    means = metrics.groupBy(*LEAGUE_KEY, "place").agg(
        *((F.sum(metric) / runs).alias(name) for metric, name in aliases)
    )
    return (
        teams.select(*TEAM_KEY, "place", "points", "fixtures")
        .join(means, [*LEAGUE_KEY, "place"])
        .drop("place")
    )
