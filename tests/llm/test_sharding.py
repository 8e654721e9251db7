from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows
from touchline.llm.sharding import (
    jump_hash,
    get_reassigned_rows,
    build_shard_manifest,
    shard_id_for_key,
    write_shards,
)

ROWS = [
    *make_edge_case_rows(100),
    *((n, f"text {n}") for n in range(100, 400)),
    *[(5, "hot key")] * 150,
]


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_jump_hash_matches_reference(keys, num_shards):
    assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == [
        reference_jump_hash(key, num_shards) for key in keys
    ]


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    keys = np.random.default_rng(0).integers(2**64, size=170_000, dtype=np.uint64)
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert np.bincount(after) == pytest.approx(np.full(17, 10_000), rel=0.04)


def test_slots_are_contiguous_and_independent_of_row_order(spark):
    manifest_df = build_shard_manifest(documents(spark, ROWS), 4)
    rows = manifest_df.collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, slot) for s in range(4) for slot in range(shard_sizes[s])
    ]
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row[0] for row in ROWS}
    )
    assert to_multiset(row[:-2] for row in rows) == to_multiset(documents(spark, ROWS))
    assert to_multiset(
        build_shard_manifest(documents(spark, ROWS[::-1]), 4)
    ) == to_multiset(rows)


def test_writes_shards_and_finds_rows_moved_by_resharding(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    write_shards(docs_df, str(tmp_path / "shards"), 4)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(stored_df) == to_multiset(
        docs_df.withColumn("shard", shard_id_for_key("doc_id", 4))
    )
    assert to_multiset(get_reassigned_rows(stored_df, 4, 6)) == to_multiset(
        docs_df.withColumn("shard", shard_id_for_key("doc_id", 6))
    ) - to_multiset(stored_df)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert build_shard_manifest(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="shards"):
        shard_id_for_key("doc_id", 0)
