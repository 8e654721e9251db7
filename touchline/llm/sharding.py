"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards. When shards are added, each new shard receives an
equal share of the rows, and no row moves between existing shards. Keys are hashed as strings, so widening an integer
column does not change assignments. Rows with equal keys share a shard, as do all rows with a null key. Columns added
by these functions overwrite existing columns of the same name.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import ColumnOrName, to_column
from touchline.operators.groups import GroupedRows, total
from touchline.operators.tasks import shipped
from touchline.storage.scratch import materialize

# The multiplier of the published algorithm's 64-bit linear congruential generator.
JUMP_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each unsigned 64-bit key. Takes about ``ln(num_shards)`` iterations per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * JUMP_MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((keys >> 33) + 1.0)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def _stable_hash(key: ColumnOrName) -> Column:
    return F.xxhash64(to_column(key).cast("string"))


def shard_id_for_key(key: ColumnOrName, num_shards: int) -> Column:
    """Return the key's shard ID, from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit integer")

    def assign_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return F.arrow_udf(shipped(assign_shards), "int")(_stable_hash(key))


def build_shard_manifest(
    entries: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard in pseudorandom order.

    Ties on the key are broken by the other columns, so the result is deterministic. Each shard is numbered in
    parallel across tasks. The rows are materialized, so pass document metadata rather than full text.
    """
    entry = F.struct("*")
    sharded = entries.select(
        entry.alias("entry"),
        shard_id_for_key(key, num_shards).alias("shard"),
        _stable_hash(key).alias("place"),
        F.xxhash64(F.to_json(entry)).alias("tie"),
    )
    numbered = (
        GroupedRows(["shard"], hot=materialize(sharded))
        .before(["place", "tie"], slot=total(F.lit(1)))
        .rows
    )
    manifest_entry = (
        F.col("entry")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return numbered.select(manifest_entry.alias("entry")).select("entry.*")


def repartition_by_shard(
    df: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and rebalance on it in one shuffle, giving evenly sized partitions sorted by shard and key hash."""
    rebalanced = df.withColumn("shard", shard_id_for_key(key, num_shards)).hint(
        "rebalance", "shard"
    )
    return rebalanced.sortWithinPartitions("shard", _stable_hash(key))


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet files partitioned into ``shard=N`` subdirectories. ``output_dir`` must not already exist."""
    repartition_by_shard(df, num_shards, key).write.partitionBy("shard").parquet(
        output_dir
    )


def get_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when the shard count increases, each with its new ``shard``."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    return df.withColumn("shard", shard_id_for_key(key, new_num_shards)).filter(
        F.col("shard") >= num_shards
    )
