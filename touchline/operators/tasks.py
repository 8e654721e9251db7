"""Python UDF helpers for the few steps that Spark's built-in functions cannot express."""

import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

GroupFunction = Callable[[pa.Table], Mapping[str, pa.Array | np.ndarray]]

# SplitMix64 constants: the increment (2**64 divided by the golden ratio) and the two multipliers.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def shipped[Function: Callable](function: Function) -> Function:
    """Register this package for pickling by value, so executors need not install it, and return ``function``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
    return function


def map_groups(
    df: DataFrame, keys: Sequence[str], function: GroupFunction, output_ddl: str
) -> DataFrame:
    """Apply ``function`` to each group and return the grouping keys plus the columns declared in ``output_ddl``.

    Each group is loaded into memory, so callers must pass only groups that `split_by_group_size` found to fit.
    """

    def apply_with_keys(group: pa.Table) -> pa.Table:
        result = pa.table(dict(function(group)))
        key_arrays = [pa.repeat(group[key][0], result.num_rows) for key in keys]
        return pa.table(
            [*key_arrays, *result.columns], names=[*keys, *result.column_names]
        )

    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(output_ddl)]
    )
    return df.groupBy(*keys).applyInArrow(shipped(apply_with_keys), schema)


def encode_edges(
    edges: pa.Table, src_column: str, dst_column: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode an edge list, returning the distinct vertices and the source and destination indices."""
    encoded = pa.concat_arrays(
        [*edges[src_column].chunks, *edges[dst_column].chunks]
    ).dictionary_encode()
    return encoded.dictionary, *np.split(encoded.indices.to_numpy(), 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
