"""Exact k-nearest-neighbour search in low dimensions, used to find similar team seasons.

Points are bucketed into grid cells, and each query is joined only to its own and adjacent cells. This finds all
points within one cell width. Queries with too few neighbours in that radius fall back to a coarse-to-fine grid
search, which prunes cells that cannot contain a nearest neighbour. As a result, a query is compared only with the
near edge of a distant cluster rather than with all of its points.
"""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.groups import top_n_per_group
from touchline.operators.standings import aggregate_totals
from touchline.rules import TEAM_KEY
from touchline.storage.scratch import make_iteration_checkpointer, materialize
from touchline.storage.sizes import compute_partition_count

RATES = {
    "win_rate": "won",
    "draw_rate": "drawn",
    "scoring_rate": "goals_for",
    "conceding_rate": "goals_against",
}
MIN_PROFILE_GAMES = 10
CELL_WIDTHS = [2.0**-power for power in range(11)]
POINTS_PER_CELL = 256


def _grid_cell_columns(
    dimensions: Sequence[str], width: Column | float
) -> list[Column]:
    return [F.floor(F.col(dim) / width).alias(f"{dim}_cell") for dim in dimensions]


def _cell(dimensions: Sequence[str], width: Column | float) -> Column:
    return F.array(*(F.floor(F.col(dim) / width) for dim in dimensions))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _distance(dimensions: Sequence[str]) -> Column:
    return _euclidean_norm(
        F.col(dim) - F.col("point")[dim] for dim in dimensions
    ).alias("distance")


def _repartition_for_fan_out(
    df: DataFrame, dimensions: Sequence[str], fan_out: int
) -> DataFrame:
    """Repartition a materialized DataFrame for ``fan_out`` output rows per input row, which Spark cannot estimate."""
    return df.repartition(
        compute_partition_count(df.sparkSession, df.count() * fan_out), *dimensions
    )


def _choose_initial_cell_width(points: DataFrame, dimensions: Sequence[str]) -> float:
    """Choose the largest width that avoids cells over `POINTS_PER_CELL`, so that denser data uses a finer grid."""
    grids = _repartition_for_fan_out(points, dimensions, len(CELL_WIDTHS)).withColumn(
        "width", F.explode(F.lit(CELL_WIDTHS))
    )
    cell_counts = grids.groupBy(
        "width", *_grid_cell_columns(dimensions, F.col("width"))
    ).count()
    min_overfull_width = (
        cell_counts.filter(F.col("count") > POINTS_PER_CELL)
        .agg(F.min("width"))
        .first()[0]
    )
    return min_overfull_width / 2 if min_overfull_width else CELL_WIDTHS[0]


def _join_within_radius(
    queries: DataFrame, points: DataFrame, dimensions: Sequence[str], width: float
) -> DataFrame:
    """Join each query to every ``point`` at a ``distance`` of at most ``width``."""
    num_partitions = compute_partition_count(
        queries.sparkSession, queries.count() * POINTS_PER_CELL
    )
    probes = queries.repartition(num_partitions, *dimensions)
    min_sq_distance = F.lit(0.0)
    for dim in dimensions:
        grid_coord = F.col(dim) / width
        cell = F.col(f"{dim}_cell")
        min_sq_distance += F.pow(
            F.greatest(cell - grid_coord, grid_coord - cell - 1, F.lit(0.0)), 2
        )
        adjacent_cells = F.explode(
            F.sequence(F.floor(grid_coord) - 1, F.floor(grid_coord) + 1)
        )
        probes = probes.withColumn(f"{dim}_cell", adjacent_cells).filter(
            min_sq_distance <= 1
        )
    indexed = points.select(
        *_grid_cell_columns(dimensions, width), F.struct(*points.columns).alias("point")
    )
    keys = [f"{dim}_cell" for dim in dimensions]
    pairs = probes.repartition(num_partitions, *keys).join(
        indexed.repartition(num_partitions, *keys).hint("shuffle_hash"), keys
    )
    return pairs.select(*dimensions, "point", _distance(dimensions)).filter(
        F.col("distance") <= width
    )


def _build_bounding_boxes(
    points: DataFrame, dimensions: Sequence[str], widths: list[float]
) -> DataFrame:
    """Return each non-empty ``cell`` at each ``width``, with its ``parent``, point count and bounding box."""
    points = _repartition_for_fan_out(points, dimensions, len(widths))
    grids = points.select(*dimensions, F.explode(F.lit(widths)).alias("width"))
    width = F.col("width")
    cell = _cell(dimensions, width).alias("cell")
    parent = _cell(dimensions, 2 * width).alias("parent")
    low = F.array(*map(F.min, dimensions)).alias("low")
    high = F.array(*map(F.max, dimensions)).alias("high")
    return materialize(
        grids.groupBy(width, cell, parent).agg(F.count("*").alias("points"), low, high)
    )


def _prune_boxes(pairs: DataFrame, dimensions: Sequence[str], k: int) -> DataFrame:
    """Keep the boxes that intersect each query's ``reach``, the search radius guaranteed to contain ``k`` points.

    The radius never grows between grid levels, so boxes beyond the previous radius are dropped before the sort.
    """
    offsets = [
        (F.col("low")[i] - F.col(dim), F.col(dim) - F.col("high")[i])
        for i, dim in enumerate(dimensions)
    ]
    min_dist = _euclidean_norm(F.greatest(*pair, F.lit(0.0)) for pair in offsets)
    max_dist = _euclidean_norm(F.least(*pair) for pair in offsets)
    query_window = Window.partitionBy(*dimensions)
    return (
        pairs.filter(min_dist <= F.col("reach"))
        .select(
            *dimensions, "cell", "points", min_dist.alias("near"), max_dist.alias("far")
        )
        .withColumn("enough", F.sum("points").over(query_window.orderBy("far")) >= k)
        .withColumn(
            "reach", F.min(F.when(F.col("enough"), F.col("far"))).over(query_window)
        )
        .filter(F.col("near") <= F.col("reach"))
        .select(*dimensions, "cell", "reach")
    )


def find_distant_candidates(
    queries: DataFrame,
    points: DataFrame,
    dimensions: Sequence[str],
    width: float,
    k: int,
) -> DataFrame:
    """Find candidates for each distinct query's ``k`` nearest points, refining the grid down to cells of ``width``."""
    extent = points.agg(F.max(F.array_max(F.array(*map(F.abs, dimensions))))).first()[0]
    widths = [
        width * 2**level for level in range(max(1, int(extent / width).bit_length()))
    ]
    boxes = _build_bounding_boxes(points, dimensions, widths)
    # One level above the coarsest grid, all points lie in the cells adjacent to the origin.
    root_cells = F.lit(
        [list(cell) for cell in product((-1, 0), repeat=len(dimensions))]
    ).cast("array<array<long>>")
    frontier = queries.select(
        *dimensions,
        F.explode(root_cells).alias("cell"),
        F.lit(float("inf")).alias("reach"),
    )
    # Checkpoint each level; otherwise a single task would hold the sort buffers of all levels at once.
    checkpoint = make_iteration_checkpointer(queries.sparkSession)
    for level_width in reversed(widths):
        parents = _repartition_for_fan_out(
            frontier, dimensions, 2 ** len(dimensions)
        ).withColumnRenamed("cell", "parent")
        pairs = parents.join(boxes.filter(F.col("width") == level_width), "parent")
        frontier = checkpoint(_prune_boxes(pairs, dimensions, k))
    indexed = points.select(
        _cell(dimensions, width).alias("cell"), F.struct(*points.columns).alias("point")
    )
    candidates = frontier.join(indexed, "cell").select(
        *dimensions, "point", _distance(dimensions), "reach"
    )
    return candidates.filter(F.col("distance") <= F.col("reach")).drop("reach")


def find_nearest_neighbours(
    queries: DataFrame, points: DataFrame, dimensions: Sequence[str], k: int
) -> DataFrame:
    """Join each query to its ``k`` nearest points, adding the ``point`` struct, ``distance`` and rank (``place``).

    Query coordinates are deduplicated before the search, and at most ``k`` points with the same coordinates are kept.
    """
    dimensions = list(dimensions)
    points = materialize(
        top_n_per_group(points, dimensions, points.columns, k, "copy").drop("copy")
    )
    effective_k = min(k, points.count())
    width = _choose_initial_cell_width(points, dimensions)
    distinct_queries = materialize(queries.select(dimensions).distinct())

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return materialize(
            top_n_per_group(candidates, dimensions, ["distance", "point"], k, "place")
        )

    within_radius = select_top_k(
        _join_within_radius(distinct_queries, points, dimensions, width)
    )
    resolved = within_radius.filter(F.col("place") == effective_k).select(dimensions)
    neighbours = within_radius.join(resolved, dimensions, "left_semi")
    unresolved = materialize(distinct_queries.join(resolved, dimensions, "left_anti"))
    if effective_k and not unresolved.isEmpty():
        neighbours = neighbours.unionByName(
            select_top_k(
                find_distant_candidates(
                    unresolved, points, dimensions, width, effective_k
                )
            )
        )
    return queries.join(neighbours, dimensions)


def similar_team_seasons(team_games: DataFrame, season: int, k: int = 5) -> DataFrame:
    """For each team in ``season``, find the ``k`` earlier team seasons in any league with the closest per-game rates."""
    totals = aggregate_totals(team_games).filter(F.col("played") >= MIN_PROFILE_GAMES)
    rates = [
        (F.col(total_col) / F.col("played")).alias(rate_col)
        for rate_col, total_col in RATES.items()
    ]
    profiles = materialize(totals.select(*TEAM_KEY, *rates))
    current = profiles.filter(F.col("season") == season)
    past = profiles.filter(F.col("season") < season)
    return find_nearest_neighbours(current, past, list(RATES), k).select(
        *TEAM_KEY,
        "place",
        *(F.col("point")[name].alias(f"past_{name}") for name in TEAM_KEY),
        "distance",
    )
