import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_df,
    make_edge_case_rows,
    prose,
    split,
)
from touchline.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from touchline.storage.sizes import SKEW_THRESHOLD_SETTING


def reference_fingerprint(text: str | None) -> int:
    words = split(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(
    doc_fingerprints: list[tuple[int | None, int]], max_distance: int
) -> list[tuple]:
    fingerprints = np.array([bits for _, bits in doc_fingerprints], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    min_ids = np.array(
        [np.inf if doc_id is None else doc_id for doc_id, _ in doc_fingerprints]
    )
    while not np.array_equal(
        next_min_ids := np.where(adjacency, min_ids, np.inf).min(
            axis=1, initial=np.inf
        ),
        min_ids,
    ):
        min_ids = next_min_ids
    return [
        (i, f"{bits:016x}", None if m == np.inf else int(m))
        for (i, bits), m in zip(doc_fingerprints, min_ids, strict=True)
    ]


def make_clustered_fingerprints() -> list[tuple[int, int]]:
    """Generate clusters by flipping up to four bits at a time, plus one dense cluster and 64-bit boundary values."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints += [
        fingerprints[5] ^ sum(1 << bit for bit in rng.sample(range(30), 3))
        for _ in range(150)
    ]
    rng.shuffle(fingerprints)
    return list(enumerate(fingerprints))


@pytest.mark.parametrize(
    ("max_distance", "task_limit"), [(0, 50_000), (3, 50_000), (2, 60)]
)
def test_trie_join_matches_all_pairs_reference(
    spark, configure, max_distance, task_limit
):
    configure(SKEW_THRESHOLD_SETTING, task_limit)
    doc_fingerprints = make_clustered_fingerprints()
    signed_df = make_df(
        spark,
        [(i, bits - (bits >> 63 << 64)) for i, bits in doc_fingerprints],
        "doc_id long, fingerprint long",
    )
    assert to_multiset(cluster_fingerprints(signed_df, max_distance)) == to_multiset(
        reference_components(doc_fingerprints, max_distance)
    )


def test_groups_match_reference_on_edge_cases_and_near_duplicates(spark):
    rows = [
        *make_edge_case_rows(),
        (20, prose(9, 3000)),
        (21, prose(9, 3000) + " more"),
        (22, "two Words"),
        (None, "TWO\twords"),
    ]
    expected = reference_components(
        [(row[0], reference_fingerprint(row[1])) for row in rows], 2
    )
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(expected)
    assert [component for _, _, component in expected[-4:]] == [20, 20, 22, 22]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows(100)
    expected_rows = [rows[i] for i in (0, 3, 4, 5, 8, 9, 11, 12, 13)]
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        documents(spark, expected_rows)
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
