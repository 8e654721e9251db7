"""SparkSession configuration tuned for the jobs. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from touchline.storage.sizes import get_shuffle_partitions

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Reduce query planning overhead, since loops and micro-batches repeatedly plan the same steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    # Most joins have no hints: AQE uses runtime statistics to choose broadcast joins and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sheets and saved responses are small files, so pack many of them into each input partition.
    "spark.sql.files.openCostInBytes": "512k",
    # Late-arriving data is always accepted, so streaming state is never evicted. Use RocksDB to keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Values from ``settings`` and ``spark-submit`` override `DEFAULT_SETTINGS`."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Cap file listing parallelism. By default, Spark launches one task per path, up to 10,000.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        )
    }
    for name, value in {**DEFAULT_SETTINGS, **listing_settings}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for jobs started inside the ``with`` block, and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
