"""The job result type and helpers for reporting metrics."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

logger = logging.getLogger("touchline")


@dataclass(frozen=True)
class JobResult:
    """A job's main output and summary metrics. Lists that grow with the data are written to files instead."""

    rows: DataFrame
    figures: dict[str, Any]


def log_job_result(job: str, rows: DataFrame, /, **metrics: Any) -> JobResult:
    """Log a job's metrics and return them with its output rows."""
    logger.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return JobResult(rows, metrics)


def count_rows_by(rows: DataFrame, column: str) -> dict[Any, int]:
    """Collect the row count for each value of a low-cardinality column, such as a verdict, season or date."""
    return dict(sorted(rows.groupBy(column).count().collect(), key=str))
