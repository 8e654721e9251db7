"""Task size limits and size estimates. These affect the choice of plan, never the result."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

SKEW_THRESHOLD_SETTING = "spark.touchline.hotGroupRows"
TASK_ROWS_SETTING = "spark.touchline.maxTaskRows"
STORE_BUCKETS_SETTING = "spark.touchline.storeBuckets"
DEFAULTS = {SKEW_THRESHOLD_SETTING: 50_000, TASK_ROWS_SETTING: 1_000_000}
STORED_BYTES_PER_ROW = 16
MIN_TASK_ROWS = 10_000
UNKNOWN_BYTES = 2**63 - 1


def _get_row_limit(spark: SparkSession, setting: str) -> int:
    limit = int(spark.conf.get(setting, str(DEFAULTS[setting])))
    if limit < 1:
        raise ValueError(f"{setting} must be positive")
    return limit


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new stored table. Defaults to one bucket per core."""
    return max(
        1,
        int(
            spark.conf.get(
                STORE_BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism)
            )
        ),
    )


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a league, team or other group is split across tasks."""
    return _get_row_limit(spark, SKEW_THRESHOLD_SETTING)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for operations that would need many more passes if distributed."""
    return _get_row_limit(spark, TASK_ROWS_SETTING)


def get_max_task_bytes(spark: SparkSession) -> int:
    """Return the approximate Parquet size in bytes of `get_max_task_rows` rows."""
    return get_max_task_rows(spark) * STORED_BYTES_PER_ROW


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased as needed to keep partitions within `get_max_task_rows`."""
    # The MIN_TASK_ROWS floor stops a very low row limit from creating too many tiny tasks.
    return max(
        get_shuffle_partitions(spark),
        ceil(row_count / max(get_max_task_rows(spark), MIN_TASK_ROWS)),
    )


def _get_source_bytes(df: DataFrame) -> list[int]:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    ]


def estimate_source_rows(df: DataFrame) -> int:
    """Estimate the total row count of the sources of ``df``, ignoring those of unknown size. Triggers no Spark job."""
    return (
        sum(size for size in _get_source_bytes(df) if size < UNKNOWN_BYTES)
        // STORED_BYTES_PER_ROW
    )


def is_small(df: DataFrame) -> bool:
    """Return whether each source of ``df`` is small enough for a single task to process in full.

    Uses existing file size statistics and triggers no Spark job. A source of unknown size is treated as large.
    """
    return max(_get_source_bytes(df)) <= get_max_task_bytes(df.sparkSession)


def hint_shuffle_join_if_large(
    df: DataFrame, max_bytes: int | None, strategy: str = "shuffle_hash"
) -> DataFrame:
    """Add the ``strategy`` join hint to avoid a broadcast if the total source size exceeds ``max_bytes``."""
    return (
        df
        if max_bytes is None or sum(_get_source_bytes(df)) <= max_bytes
        else df.hint(strategy)
    )


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain file scan, in which case materializing it again has no benefit."""
    return df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
