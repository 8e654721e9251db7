"""Connected components of a graph with string node IDs.

``group_keys`` lists the columns that partition the edges into independent graphs.
"""

from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.tasks import map_groups, encode_edges
from touchline.storage.scratch import materialize
from touchline.storage.sizes import get_max_task_rows


def _union_find(links: pa.Table) -> dict[str, pa.Array]:
    """Label each node with the root of its connected component using union-find."""
    names, nodes, neighbours = encode_edges(links, "node", "neighbour")
    parent = list(range(len(names)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for node, neighbour in zip(nodes.tolist(), neighbours.tolist(), strict=True):
        parent[find_root(node)] = find_root(neighbour)
    return {
        "node": names,
        "part": names.take([find_root(node) for node in range(len(names))]),
    }


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    mapping = labels.select(
        *group_keys, F.col("node").alias(column), F.col("part").alias("leader")
    )
    return (
        df.join(mapping, [*group_keys, column], "left")
        .withColumn(column, F.coalesce("leader", column))
        .drop("leader")
    )


def connected_components(
    links: DataFrame, node_col: str, neighbour_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each node with its connected component label in ``part``.

    ``links`` must contain every edge in both directions. Each iteration merges every node into the neighbour with
    the lowest hash (randomised contraction: Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant factor
    per iteration regardless of its diameter, and the last few edges are resolved in a single task.
    """
    links = links.select(
        *group_keys,
        F.col(node_col).alias("node"),
        F.col(neighbour_col).alias("neighbour")
    )
    label_history = []
    for seed in count():
        candidates = [
            F.struct(
                F.xxhash64(name, F.lit(seed)).alias("hash"), F.col(name).alias("name")
            )
            for name in ("node", "neighbour")
        ]
        labels = materialize(
            links.groupBy(*group_keys, "node").agg(
                F.min(F.least(*candidates))["name"].alias("part")
            )
        )
        label_history.append(labels)
        contracted = _relabel_nodes(
            _relabel_nodes(links, "node", labels, group_keys),
            "neighbour",
            labels,
            group_keys,
        )
        links = materialize(
            contracted.filter(F.col("node") != F.col("neighbour")).distinct()
        )
        if links.count() <= get_max_task_rows(links.sparkSession):
            break

    remaining_edges = links.withColumn("remainder", F.lit(True))
    components = map_groups(
        remaining_edges,
        [*group_keys, "remainder"],
        _union_find,
        "node string, part string",
    )
    for labels in reversed(label_history):
        components = _relabel_nodes(labels, "part", components, group_keys)
    return components.select(*group_keys, F.col("node").alias(node_col), "part")
