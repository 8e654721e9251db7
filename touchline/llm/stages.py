"""Checkpointed execution of corpus pipeline stages, so an interrupted application can resume.

Each stage writes its documents to ``<stage>/attempt=N`` under the output directory. An attempt is complete once it
has a ``_SUCCESS`` marker. Incomplete attempts are left in place, and the next run writes a new attempt.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.result import JobResult, log_job_result
from touchline.sinks.tables import write_table
from touchline.storage.folders import Folder
from touchline.storage.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _resolve_attempt_path(output: Folder, stage_name: str) -> str:
    """Return the relative path of the stage's completed attempt, or its first unused attempt path if there is none."""
    attempts = (f"{stage_name}/attempt={number}" for number in count(1))
    return next(
        attempt
        for attempt in attempts
        if output.holds(f"{attempt}/_SUCCESS") or not output.holds(attempt)
    )


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    documents: DataFrame,
    data_dir: str,
    output_dir: str,
) -> JobResult:
    """Run the stages in order, skipping completed ones. Return the final documents and each stage's row count.

    Use a separate output directory for each input and parameter set, since completed stages are not revalidated.
    A stage's intermediate tables are freed as soon as its documents are written.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("stages must have different names")
    spark = documents.sparkSession
    output, row_counts = Folder(spark, output_dir), {}
    for stage_name, stage in stages:
        attempt_path = _resolve_attempt_path(output, stage_name)
        if not output.holds(attempt_path):
            with scratch_scope(spark):
                write_table(
                    stage(spark, documents, data_dir), f"{output_dir}/{attempt_path}"
                )
        documents = spark.read.parquet(f"{output_dir}/{attempt_path}")
        row_counts[stage_name] = documents.count()
    return log_job_result("corpus stages", documents, **row_counts)
