"""Running functions of Arrow batches in tasks, with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import byte_lengths, chunks
from touchline.operators.tasks import shipped
from touchline.storage.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# A task works on about this much text at a time, which bounds its memory and keeps its arrays in the CPU's cache.
CHUNK_BYTES = 1 << 20
SUM_BLOCK_SIZE = 4096
# Narrow look-up tables of up to this many rows are broadcast, which spares the texts a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """A few short columns to join texts with: broadcast if they are counted as few, and shuffled otherwise."""
    stored = materialize(rows)
    return F.broadcast(stored) if stored.count() <= MAX_BROADCAST_ROWS else stored


def make_text_udf(
    function: Callable[..., pa.Array], returns: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that hands ``function`` about ``limit`` bytes of texts at a time, and any further columns."""

    def in_chunks(*columns: pa.Array) -> pa.Array:
        parts = chunks(byte_lengths(columns[0]), limit)
        return pa.concat_arrays(
            [function(*(values[rows] for values in columns)) for rows in parts]
        )

    return F.arrow_udf(shipped(in_chunks), returns)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Turn the Arrow batches of each task into new ones."""
    return rows.mapInArrow(shipped(lambda batches: function(batches)), schema)


def split_batches_by_bytes(
    batches: Batches, name: str = "text", limit: int = CHUNK_BYTES
) -> Batches:
    """Batches cut down to about ``limit`` bytes in the named column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunks(byte_lengths(batch[name]), limit)
    )


def sum_batch_vectors(
    rows: DataFrame, function: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """The sum of the vectors of ``size`` numbers that ``function`` gives for all batches.

    Each task adds up its own, and blocks of these sums meet in a shuffle, so only one vector is ever collected.
    """
    blocks = -(-size // SUM_BLOCK_SIZE)

    def task_sum(batches: Batches) -> Batches:
        total = np.zeros(blocks * SUM_BLOCK_SIZE)
        for batch in batches:
            total[:size] += function(batch)
        values = pa.ListArray.from_arrays(
            np.arange(blocks + 1, dtype=np.int32) * SUM_BLOCK_SIZE, total
        )
        yield pa.record_batch({"block": np.arange(blocks), "values": values}).filter(
            total.reshape(blocks, -1).any(1)
        )

    summed = vector_to_array(Summarizer.sum(array_to_vector(F.col("values")))).alias(
        "values"
    )
    sums = (
        map_batches(rows, task_sum, "block long, values array<double>")
        .groupBy("block")
        .agg(summed)
        .toArrow()
    )
    total = np.zeros((blocks, SUM_BLOCK_SIZE))
    total[sums["block"].to_numpy()] = (
        sums["values"].combine_chunks().flatten().to_numpy().reshape(-1, SUM_BLOCK_SIZE)
    )
    return total.ravel()[:size]
