"""Skew-aware ranking and running aggregates for groups of any size.

A standard window processes each group in one task. That is ideal for a league of twenty teams, but creates a
straggler for an open competition with a third of all rows. `GroupedRows` therefore estimates group sizes first and
isolates the hot keys. Their rows are range-partitioned by group key and sort order. Each partition is scanned
independently, then combined with a single prefix row that aggregates the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.columns import ColumnOrName, to_column
from touchline.storage.scratch import materialize, materialize_if_needed
from touchline.storage.sizes import (
    get_skew_threshold,
    is_small,
    is_materialized,
    get_shuffle_partitions,
)

Order = Sequence[ColumnOrName]
Step = Callable[[DataFrame], DataFrame]

# Group sizes are estimated by sampling. A group at the threshold yields this many samples, for an error of about 3%.
EXPECTED_SAMPLES_AT_LIMIT = 1000
# Maximum number of hot keys to broadcast; larger key sets use a regular join.
MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ordered rows that can be computed by merging partial results from consecutive ranges.

    ``aggregate`` computes the result for a whole range directly, and is set only if row order does not matter.
    """

    value: Column
    over_earlier_rows: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    aggregate: Callable[[Column], Column] | None = None


def _group_window(*keys: str) -> WindowSpec:
    """Partition a window by ``keys`` (coarse to fine), reversed because Spark sorts fastest with the finest first."""
    return Window.partitionBy(*reversed(keys))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum that starts at 0."""
    return RunningAggregate(
        to_column(value),
        lambda column, window: F.zeroifnull(
            F.sum(column).over(_preceding_frame(window))
        ),
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
        F.sum,
    )


def running_count(condition: ColumnOrName) -> RunningAggregate:
    """Build a running count of the rows that satisfy ``condition``."""
    return total(to_column(condition).cast("int"))


def latest(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate that forward-fills the last non-null value, starting from null."""
    return RunningAggregate(
        to_column(value),
        lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda left, right: F.coalesce(right, left),
    )


def tail(char_col: ColumnOrName, length: int) -> RunningAggregate:
    """Build a rolling concatenation of the last ``length`` values, oldest first. Each must be one non-null character."""

    def concat_and_truncate(*parts: Column) -> Column:
        return F.right(F.concat_ws("", *parts), F.lit(length))

    return RunningAggregate(
        to_column(char_col),
        lambda column, window: concat_and_truncate(
            *(F.lag(column, offset).over(window) for offset in range(length, 0, -1))
        ),
        concat_and_truncate,
    )


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by ``keys``. The aggregation methods add columns and preserve every row.

    Once the ``hot`` rows are range-partitioned, ``cut_by`` records the sort order so that later aggregates with
    the same order can reuse the partitions.
    """

    keys: Sequence[str]
    ordinary: DataFrame | None = None
    hot: DataFrame | None = None
    cut_by: str | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Group rows by ``keys``. Unless the input is small, this runs a job over the key columns to find hot keys."""
        return cls(
            keys, *split_by_group_size(df, keys, get_skew_threshold(df.sparkSession))
        )

    @property
    def rows(self) -> DataFrame:
        """The union of the ordinary and hot rows."""
        dfs = (df.drop("_piece") for df in (self.ordinary, self.hot) if df is not None)
        return reduce(DataFrame.unionByName, dfs)

    def transform(self, func: Step) -> Self:
        """Apply a row-wise transformation or lookup join, which must not increase the size of any group."""
        return replace(
            self._apply(func, lambda df: func(df.drop("_piece"))), cut_by=None
        )

    def overall(self, **aggregates: Column) -> Self:
        """Add aggregates over each row's entire group."""
        window_exprs = {
            name: agg.over(_group_window(*self.keys))
            for name, agg in aggregates.items()
        }
        return self._apply(
            lambda df: df.withColumns(window_exprs),
            lambda df: _with_joined_aggregates(df, self.keys, aggregates),
        )

    def before(self, order: Order, **aggregates: RunningAggregate) -> Self:
        """Add running aggregates over the group's preceding rows, excluding the current row."""
        window_exprs = _aggregate_preceding_rows(
            aggregates, _group_window(*self.keys).orderBy(*order)
        )
        order_repr = repr(list(order))

        def scan_hot_groups(df: DataFrame) -> DataFrame:
            partitioned_df = (
                df
                if order_repr == self.cut_by
                else _range_partition(df, self.keys, order)
            )
            return _prefix_scan_partitions(partitioned_df, self.keys, order, aggregates)

        return replace(
            self._apply(lambda df: df.withColumns(window_exprs), scan_hot_groups),
            cut_by=order_repr,
        )

    def through(self, order: Order, **aggregates: RunningAggregate) -> Self:
        """Add running aggregates over the group's rows up to and including the current row."""
        preceding_aggs = {f"_before_{name}": agg for name, agg in aggregates.items()}
        inclusive_exprs = {
            name: agg.combine(F.col(f"_before_{name}"), agg.value)
            for name, agg in aggregates.items()
        }

        def include_current_row(df: DataFrame) -> DataFrame:
            return df.withColumns(inclusive_exprs).drop(*preceding_aggs)

        return self.before(order, **preceding_aggs)._apply(
            include_current_row, include_current_row
        )

    def numbered(self, name: str, order: Order) -> Self:
        """Number each group's rows from 1, without gaps."""
        return self.through(order, **{name: total(F.lit(1))})

    def _apply(self, ordinary_func: Step, hot_func: Step) -> Self:
        ordinary_df = None if self.ordinary is None else ordinary_func(self.ordinary)
        return replace(
            self,
            ordinary=ordinary_df,
            hot=None if self.hot is None else hot_func(self.hot),
        )


def _aggregate_preceding_rows(
    aggregates: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg.over_earlier_rows(agg.value, window)
        for name, agg in aggregates.items()
    }


def _range_partition(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    # Spark samples range boundaries nondeterministically. Materialize to keep them stable across reads and task retries.
    partitioned_df = df.drop("_piece").repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    return materialize(partitioned_df.withColumn("_piece", F.spark_partition_id()))


def _prefix_scan_partitions(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute `GroupedRows.before` as a distributed prefix scan, for groups too large for a single window partition."""
    cross_partition_window = _group_window(*keys).orderBy("_piece")
    prefix_exprs = [
        agg.over_earlier_rows(F.col(name), cross_partition_window).alias(name)
        for name, agg in aggregates.items()
    ]
    prefixes_df = _aggregate_partitions(partitioned_df, keys, order, aggregates).select(
        *keys,
        "_piece",
        F.when(
            F.row_number().over(cross_partition_window) > 1, F.struct(*prefix_exprs)
        ).alias("_carried"),
    )
    # Safe to broadcast: at most one group spans each range boundary, so there are fewer prefix rows than partitions.
    joined_df = null_safe_join(
        partitioned_df,
        F.broadcast(prefixes_df.dropna(subset="_carried")),
        [*keys, "_piece"],
        "left",
    )
    local_exprs = _aggregate_preceding_rows(
        aggregates, _group_window("_piece", *keys).orderBy(*order)
    )
    preceding_exprs = {
        name: agg.combine(F.col("_carried")[name], local_exprs[name])
        for name, agg in aggregates.items()
    }
    return joined_df.withColumns(preceding_exprs).drop("_carried")


def _aggregate_partitions(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute partial aggregates for each group within each range partition."""
    if all(agg.aggregate for agg in aggregates.values()):
        return partitioned_df.groupBy(*keys, "_piece").agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    partition_window = _group_window("_piece", *keys).orderBy(*order)
    preceding_exprs = _aggregate_preceding_rows(aggregates, partition_window)
    inclusive_exprs = [
        agg.combine(preceding_exprs[name], agg.value).alias(name)
        for name, agg in aggregates.items()
    ]
    is_last = F.lead("_piece").over(partition_window).isNull()
    return partitioned_df.select(
        *keys, "_piece", *inclusive_exprs, is_last.alias("_is_last")
    ).filter("_is_last")


def _with_joined_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each group and join the result back. Adaptive query execution handles the skew in that join."""
    summary_df = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return null_safe_join(df, materialize(summary_df), keys, "left")


def _find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return keys estimated to have more than ``threshold`` rows. The estimate affects only the plan, not the result."""
    fraction = min(1.0, EXPECTED_SAMPLES_AT_LIMIT / threshold)
    sample_counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_sightings"))
    )
    return sample_counts_df.filter(F.col("_sightings") > threshold * fraction).select(
        *keys
    )


def _find_nested_hot_keys(
    df: DataFrame, keys: Sequence[str], outer_keys: Sequence[str], threshold: int
) -> DataFrame:
    """Like `_find_hot_keys`, but also return ``outer_keys`` values with more than about ``threshold`` groups.

    Outer keys are flagged with ``_outer``. A row sample cannot estimate the number of distinct groups, so whole
    groups are also sampled by key hash.
    """
    fraction = min(1.0, EXPECTED_SAMPLES_AT_LIMIT / threshold)
    is_group_sampled = F.shiftrightunsigned(F.xxhash64(*keys), 32) < fraction * 2**32
    sample_df = df.select(
        *keys, is_group_sampled.alias("_whole"), (F.rand(0) < fraction).alias("_row")
    ).filter("_whole or _row")
    group_counts_df = sample_df.groupBy(*keys, "_whole").agg(
        F.count_if("_row").alias("_rows")
    )
    level_counts_df = group_counts_df.groupingSets([keys, outer_keys], *keys).agg(
        (F.grouping_id() > 0).alias("_outer"),
        F.count_if("_whole").alias("_groups"),
        F.sum("_rows").alias("_seen"),
    )
    sample_count = F.when(F.col("_outer"), F.col("_groups")).otherwise(F.col("_seen"))
    return level_counts_df.filter(sample_count > threshold * fraction).select(
        *keys, "_outer"
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_key_names = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(name)) for key, name in right_key_names.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_key_names), join_conditions, how
    ).drop(*right_key_names.values())


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], threshold: int, *, always: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with up to about ``threshold`` rows, and those of larger groups (None if there are none).

    Small inputs skip size estimation. Set ``always`` to force it when rows are expensive to process.
    """
    if not always and is_small(df):
        return df, None
    hot_keys_df = materialize(_find_hot_keys(df, keys, threshold))
    return _split(df, hot_keys_df, hot_keys_df.count())


def _split(
    df: DataFrame, hot_keys_df: DataFrame, hot_key_count: int
) -> tuple[DataFrame, DataFrame | None]:
    keys = hot_keys_df.columns
    if hot_key_count == 0:
        return df, None
    if hot_key_count <= MAX_BROADCAST_KEYS:
        hot_keys_df = F.broadcast(hot_keys_df)
    hot_df = null_safe_join(df, hot_keys_df, keys, "left_semi")
    return null_safe_join(df, hot_keys_df, keys, "left_anti"), (
        hot_df if is_materialized(df) else materialize(hot_df)
    )


def build_nested_groups(
    df: DataFrame, keys: Sequence[str], outer_keys: Sequence[str]
) -> tuple[GroupedRows, Callable[..., GroupedRows]]:
    """Detect hot keys at two grouping levels, such as teams and their leagues, in one job.

    Returns the rows grouped by ``keys``, and a function that groups their summaries by ``outer_keys`` plus any extra
    keys. That function reuses the size estimates, and materializes the summaries only if an outer key is hot.
    """
    if is_small(df):
        return GroupedRows(keys, df), lambda summary_df, *extra_keys: GroupedRows(
            [*outer_keys, *extra_keys], summary_df
        )
    hot_keys_df = materialize(
        _find_nested_hot_keys(df, keys, outer_keys, get_skew_threshold(df.sparkSession))
    )
    is_outer = F.col("_outer")
    inner_count, outer_count = hot_keys_df.agg(
        F.count_if(~is_outer), F.count_if(is_outer)
    ).first()

    def regroup(summary_df: DataFrame, *extra_keys: str) -> GroupedRows:
        summary_df = materialize_if_needed(summary_df) if outer_count else summary_df
        return GroupedRows(
            [*outer_keys, *extra_keys],
            *_split(
                summary_df,
                hot_keys_df.filter(is_outer).select(*outer_keys),
                outer_count,
            ),
        )

    return (
        GroupedRows(
            keys, *_split(df, hot_keys_df.filter(~is_outer).select(*keys), inner_count)
        ),
        regroup,
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so each task shuffles few rows for a hot key.
    """
    row_number = F.row_number().over(_group_window(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")
