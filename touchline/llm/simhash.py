"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) and a self-join of their binary trie.

The join expands node pairs into pairs of their children, tracks the Hamming distance between the two paths, and
prunes a pair as soon as it exceeds the distance limit. The upper levels are traversed with DataFrame operations until
the fingerprints under a node pair fit in one task; the remaining levels are traversed locally within tasks.

Two similar fingerprints cannot differ much in both halves. The join therefore uses two tries, one starting with each
half, and each allows only about half the maximum distance in its upper 32 levels, where nearly every node has close
neighbours. Every near-duplicate pair is found in at least one of the tries.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.functions.columns import ColumnOrName
from touchline.llm.arrays import (
    lengths_to_offsets,
    changes,
    concat_ranges,
    rebatch_by_group,
)
from touchline.llm.columns import content_key, text_or_empty
from touchline.llm.frames import Batches, map_batches, make_text_udf
from touchline.llm.words import TokenizedTexts
from touchline.operators.components import connected_components
from touchline.operators.groups import first_row_per_group, split_by_group_size
from touchline.storage.scratch import materialize
from touchline.storage.sizes import get_skew_threshold

BITS, HALF = 64, 32
SHINGLE_SEED = 42
BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
# Minimum depth of the distributed traversal, and levels added per pass for node pairs that are still too large.
LEAST_DEPTH, LEVELS_PER_PASS = 8, 8
# Maximum number of node pairs a task expands at once.
MAX_FRONTIER_PAIRS = 1 << 17
NODE_PAIR_COLUMNS = ["swapped", "node", "differences"]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.between_spaces(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_stops = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    data = words.data.tobytes()
    spans = zip(
        words.starts[shingle_starts].tolist(),
        (words.starts[shingle_stops] - 1).tolist(),
        strict=True,
    )
    hashes = map(
        xxh64_intdigest,
        (data[start:stop] for start, stop in spans),
        repeat(SHINGLE_SEED),
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(shingle_starts)).view(np.uint8).reshape(-1, 8)
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    histograms = (
        np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(-1, 256)
        for values in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ BYTE_TO_BITS for histogram in histograms])
    return pa.array(np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8"))


def fingerprint(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text_or_empty(text))


def _upper_half_distance_limits(max_distance: int) -> tuple[int, int]:
    """Return the Hamming distance limits for the upper halves of the plain and swapped tries.

    A pair that exceeds both limits also exceeds ``max_distance``.
    """
    return max_distance // 2, (max_distance - 1) // 2


def find_close_leaf_pairs(
    paths: np.ndarray,
    pairs: np.ndarray,
    depth: int,
    upper_half_limit: int,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Traverse node pairs from ``depth`` down and yield index pairs of distinct paths within the distance limits.

    A node is a sorted slice of ``paths`` sharing a prefix of ``depth`` bits. The five rows of ``pairs`` hold the
    start and end of both nodes and the Hamming distance between their prefixes.
    """
    frontier = [(pairs, depth)]
    while frontier:
        pairs, depth = frontier.pop()
        # If both nodes hold a single path, there is no more branching, so compare the full paths directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = pairs[[0, 2]][:, is_leaf_pair]
        yield leaves[
            :,
            (leaves[0] != leaves[1])
            & (np.bitwise_count(paths[leaves[0]] ^ paths[leaves[1]]) <= max_distance),
        ]
        if is_leaf_pair.all():
            continue
        left, left_end, right, right_end, distance = pairs[:, ~is_leaf_pair]
        cum_ones = lengths_to_offsets((paths >> BITS - 1 - depth & 1).astype(bool))
        left_split = left_end - cum_ones[left_end] + cum_ones[left]
        right_split = right_end - cum_ones[right_end] + cum_ones[right]
        children = np.hstack(
            [
                np.stack([left, left_split, right, right_split, distance]),
                np.stack([left_split, left_end, right_split, right_end, distance]),
                np.stack([left, left_split, right_split, right_end, distance + 1]),
                np.stack([left_split, left_end, right, right_split, distance + 1])[
                    :, left != right
                ],
            ]
        )
        limit = upper_half_limit if depth < HALF else max_distance
        children = children[
            :,
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[4] <= limit),
        ]
        chunk_starts = range(0, children.shape[1], MAX_FRONTIER_PAIRS)
        frontier.extend(
            (children[:, start : start + MAX_FRONTIER_PAIRS], depth + 1)
            for start in chunk_starts
        )


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the components connected by ``edges`` and return the smallest index in each element's component."""
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _find_partition_edges(batches: Batches, depth: int, max_distance: int) -> Batches:
    """Yield edges connecting near duplicates under each node pair: at most one per fingerprint, not all pairs."""
    for batch in rebatch_by_group(batches, NODE_PAIR_COLUMNS):
        swapped, node, differences = (
            batch[name].to_numpy() for name in NODE_PAIR_COLUMNS
        )
        paths = batch["path"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(
            changes(swapped, node, differences, paths >> BITS - depth)
        )
        ends = np.append(starts[1:], len(paths))
        is_first = changes(swapped[starts], node[starts], differences[starts])
        is_last = np.roll(is_first, -1)
        distance = np.bitwise_count(differences.view(np.uint64))[starts[is_first]]
        pairs = np.stack(
            [starts[is_first], ends[is_first], starts[is_last], ends[is_last], distance]
        )
        pairs = pairs[:, (distance == 0) | (pairs[0] != pairs[2])]

        fingerprints, vertex_ids = np.unique(
            np.where(swapped, paths << HALF | paths >> HALF, paths), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for trie, upper_half_limit in enumerate(
            _upper_half_distance_limits(max_distance)
        ):
            for leaves in find_close_leaf_pairs(
                paths,
                pairs[:, swapped[pairs[0]] == trie],
                depth,
                upper_half_limit,
                max_distance,
            ):
                roots = _union_components(roots, vertex_ids[leaves])
        edges = pa.record_batch(
            {
                "fingerprint": fingerprints.view(np.int64),
                "other": fingerprints[roots].view(np.int64),
            }
        )
        yield edges.filter(fingerprints != fingerprints[roots])


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> BITS - 1 << BITS)).cast("long")


def _path_prefix(depth: int) -> Column:
    return F.col("path").bitwiseAND(_signed_long_literal(2**BITS - 2 ** (BITS - depth)))


def _expand_node_pairs(
    paths: DataFrame, depth: int, new_depth: int, max_distance: int
) -> DataFrame:
    """Explode each path into the node pairs at ``new_depth`` that contain it and are within the distance limits.

    A pair is keyed by its smaller ``node`` and by ``differences``, the XOR of its two nodes.
    """
    plain_limit, swapped_limit = _upper_half_distance_limits(max_distance)
    level_masks = [1 << BITS - 1 - level for level in range(depth, new_depth)]
    max_flips = plain_limit if new_depth <= HALF else max_distance
    flip_masks = F.array(
        *(
            _signed_long_literal(sum(bits))
            for count in range(max_flips + 1)
            for bits in combinations(level_masks, count)
        )
    )
    differences = F.col("differences").bitwiseOR(F.col("flips"))
    upper_half_limit = F.when(F.col("swapped") == 1, swapped_limit).otherwise(
        plain_limit
    )
    node = F.least(
        _path_prefix(new_depth), _path_prefix(new_depth).bitwiseXOR(differences)
    )
    return (
        paths.withColumn("flips", F.explode(flip_masks))
        .filter(F.bit_count(differences) <= max_distance)
        .filter(
            F.bit_count(F.shiftrightunsigned(differences, HALF)) <= upper_half_limit
        )
        .select("swapped", node.alias("node"), differences.alias("differences"), "path")
    )


def _find_trie_edges(fingerprints: DataFrame, max_distance: int) -> Iterator[DataFrame]:
    """Yield DataFrames of edges between distinct fingerprints.

    Together they have the same connected components as the full graph of near-duplicate pairs.
    """
    skew_threshold = get_skew_threshold(fingerprints.sparkSession)
    bits = F.col("fingerprint")
    trie_keys = F.array(
        bits, F.shiftleft(bits, HALF).bitwiseOR(F.shiftrightunsigned(bits, HALF))
    )
    paths = fingerprints.select(
        F.posexplode(trie_keys).alias("swapped", "path"),
        _signed_long_literal(0).alias("differences"),
    )
    depth = 0
    new_depth = min(
        HALF,
        max(LEAST_DEPTH, (4 * fingerprints.count() // skew_threshold).bit_length()),
    )
    while True:
        non_skewed = _expand_node_pairs(paths, depth, new_depth, max_distance)
        skewed = None
        if new_depth < BITS:
            non_skewed, skewed = split_by_group_size(
                non_skewed, NODE_PAIR_COLUMNS, skew_threshold, always=True
            )
        sorted_paths = non_skewed.repartition(*NODE_PAIR_COLUMNS).sortWithinPartitions(
            "node", "differences", "swapped", "path"
        )
        find_edges = partial(
            _find_partition_edges, depth=new_depth, max_distance=max_distance
        )
        yield map_batches(sorted_paths, find_edges, "fingerprint long, other long")
        if skewed is None:
            return
        has_both_nodes = (F.col("differences") == 0) | (
            F.min(_path_prefix(new_depth)) != F.max(_path_prefix(new_depth))
        )
        pairs = materialize(
            skewed.groupBy(NODE_PAIR_COLUMNS)
            .agg(has_both_nodes.alias("has_both"))
            .filter("has_both")
        )
        paths = skewed.join(pairs, NODE_PAIR_COLUMNS, "left_semi")
        depth = new_depth
        new_depth = min(BITS, new_depth + LEVELS_PER_PASS)


def _to_hex(column_name: str) -> Column:
    return F.lpad(F.lower(F.hex(column_name)), BITS // 4, "0")


def _find_group_representatives(
    fingerprinted: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``first``, the minimum ``sort_key`` in its connected component."""
    if not 0 <= max_distance < HALF:
        raise ValueError(f"max_distance must be from 0 to {HALF - 1}")
    fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = reduce(
        DataFrame.unionByName, _find_trie_edges(fingerprints, max_distance)
    ).distinct()
    edges = materialize(
        edges.select(
            _to_hex("fingerprint").alias("name"), _to_hex("other").alias("other")
        )
    )
    components = connected_components(
        edges.union(edges.select("other", "name")), "name", "other"
    )
    matched = materialize(
        fingerprints.join(components, _to_hex("fingerprint") == F.col("name")).drop(
            "name"
        )
    )
    representatives = materialize(
        matched.groupBy("part").agg(F.min("first").alias("first"))
    )
    grouped = matched.drop("first").join(representatives, "part").drop("part")
    return materialize(
        grouped.unionByName(fingerprints.join(matched, "fingerprint", "left_anti"))
    )


def cluster_fingerprints(fingerprinted: DataFrame, max_distance: int = 2) -> DataFrame:
    """Group rows like `find_near_duplicate_groups`, given a ``doc_id`` and a precomputed `fingerprint` column."""
    fingerprinted = fingerprinted.select(
        "doc_id", F.zeroifnull("fingerprint").alias("fingerprint")
    )
    groups = fingerprinted.join(
        _find_group_representatives(fingerprinted, F.col("doc_id"), max_distance),
        "fingerprint",
    )
    return groups.select(
        "doc_id",
        _to_hex("fingerprint").alias("fingerprint"),
        F.col("first").alias("component_id"),
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ID in the connected component, and is null only if all its IDs are. Texts with no words form one group.
    """
    fingerprinted = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprinted), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest ID, nulls last.

    Ties on the ID are broken deterministically.
    """
    key = content_key().alias("key")
    fingerprinted = documents.select(
        "doc_id", key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "fingerprint"
    )
    representatives = _find_group_representatives(fingerprinted, sort_key, max_distance)
    keys_to_keep = representatives.filter(
        F.col("fingerprint") == F.col("first.fingerprint")
    ).select("first.key")
    tiebreaker = F.xxhash64(
        F.to_json(F.struct("*").withField("text", F.isnull("text")))
    ).alias("tie")
    deduplicated = first_row_per_group(
        documents.select(F.struct("*").alias("document"), key, tiebreaker),
        ["key"],
        ["tie"],
    )
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("document.*")
