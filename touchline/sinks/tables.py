"""Parquet tables and CSV exports.

Writing to an existing folder fails unless ``replace`` is set: ``"folder"`` overwrites the whole folder, and
``"partitions"`` overwrites only the partitions present in the data (dynamic partition overwrite).
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

OverwriteScope = Literal["folder", "partitions"] | None

# Escape quotes by doubling them and preserve whitespace so that values round-trip through CSV unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The _SUCCESS marker identifies committed output, so write it even if the cluster config disables it.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_run_date_folder(folder: str, run_date: date) -> str:
    """Return the output subfolder for a run date."""
    return f"{folder}/run_date={run_date:%Y%m%d}"


def _build_writer(
    rows: DataFrame, partition_by: Sequence[str], replace: OverwriteScope
) -> DataFrameWriter:
    # Rebalancing writes one file per small partition while still splitting large partitions across tasks.
    writer = (
        rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else rows.write
    )
    if replace:
        writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic" if replace == "partitions" else "static"
        )
    return writer.option(SUCCESS_MARKER_OPTION, "true")


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    replace: OverwriteScope = None,
) -> None:
    """Write rows as Parquet, preserving column types."""
    _build_writer(rows, partition_by, replace).parquet(folder)


def write_and_read_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    replace: OverwriteScope = None,
) -> DataFrame:
    """Write rows with `write_table` and read the table back."""
    write_table(rows, folder, partition_by, replace)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )


def write_csv(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    replace: OverwriteScope = None,
) -> None:
    """Write rows as CSV files with a header. Sort order is preserved when the files are read in filename order."""
    _build_writer(rows, partition_by, replace).options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    # Override nullValue because the default also reads quoted empty strings as null.
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .csv(folder, multiLine=True, nullValue="\0")
    )
