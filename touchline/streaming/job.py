"""Base classes for streaming jobs, and helpers for replaying recorded data through them."""

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.functions.dates import seconds_between
from touchline.rules import STANDARD_RULES, Rules
from touchline.storage.scratch import materialize, new_scratch_path, scratch_scope

# Broadcasts are collected on the driver for every join in every micro-batch, so only broadcast small key sets.
BROADCAST_THRESHOLD_BYTES = 128 << 10


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = STANDARD_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``), or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(stream)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer for the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""


class MicroBatchJob(StreamJob):
    """A streaming job that merges each micro-batch into its tables using batch operators."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, such as stateful operators."""
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, as the last batch may be reprocessed after a restart."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that materializes each micro-batch and passes it to `merge` in a session with AQE enabled."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.merge(materialize(batch_df, self.spark), batch_id)

        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(merge_batch)
        )


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` by ``arrival_col`` into ``num_batches`` consecutive batches of roughly equal size."""
    arrival_seconds = seconds_between(
        F.lit("1970-01-01").cast("timestamp_ntz"), arrival_col
    )
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.select(arrival_seconds.alias("moment")).approxQuantile(
        "moment", probabilities, 0.01
    )
    intervals = pairwise([float("-inf"), *boundaries, float("inf")])
    return [
        df.filter((arrival_seconds > start) & (arrival_seconds <= end))
        for start, end in intervals
    ]


def replay(
    job: StreamJob, df: DataFrame, arrival_col: str, num_batches: int = 3
) -> DataFrame:
    """Replay ``df`` through a file source, restarting the job for each batch, and return the job's result."""
    input_path = new_scratch_path(job.spark, "inbox")
    for batch_df in split_by_arrival_time(df, arrival_col, num_batches):
        batch_df.write.mode("append").parquet(input_path)
        job.start(
            job.spark.readStream.schema(df.schema).parquet(input_path)
        ).awaitTermination()
    return job.read()
