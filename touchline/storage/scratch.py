"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. Such a table survives the loss of any executor, lets later steps
read only the columns they need, and tells the planner its true size. It lasts until the application ends.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import cycle
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.session import temporary_setting
from touchline.storage.folders import TemporaryFolder
from touchline.storage.sizes import is_small, is_materialized

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        TemporaryFolder(spark, f"file://{tempfile.gettempdir()}", "touchline").location
    )
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent, "touchline")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    parent = _scope.get() or _get_session_folder(spark, get_shared_folder(spark))
    return f"{parent.location}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long-running streams."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), "touchline")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    # Upstream shuffle files are not read after the write, so clean them up without waiting for garbage collection.
    with temporary_setting(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back with ``spark`` (by default, the DataFrame's session)."""
    spark = spark or rows.sparkSession
    return _write_and_read(rows, new_scratch_path(spark, "table"), spark)


def materialize_distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys of ``rows`` for a potentially skewed join.

    Spark's skew join optimization needs both sides to come directly from a shuffle, so the aggregation is stored first.
    """
    return materialize(rows.select(*keys).distinct())


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless already materialized or small enough that recomputing is cheaper."""
    return rows if is_materialized(rows) or is_small(rows) else materialize(rows)


def make_iteration_checkpointer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` for loops that keeps the last two states. Each may depend only on the previous one."""
    paths = cycle([new_scratch_path(spark, "state"), new_scratch_path(spark, "state")])
    return lambda rows: _write_and_read(rows, next(paths), spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block so that several outputs can reuse them. Lineage is preserved."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
