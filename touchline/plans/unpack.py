"""Extract source files from the data folder's tables into scratch folders, since jobs read their input from folders."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sinks.files import write_files
from touchline.sources.responses import payloads_to_files
from touchline.sources.tables import read_table
from touchline.storage.scratch import new_scratch_path


def unpack_files(files: DataFrame) -> str:
    """Write each ``body`` to its ``file_path`` in a new scratch folder and return the folder path."""
    folder = new_scratch_path(files.sparkSession, "files")
    write_files(files, folder)
    return folder


def unpack_sheets(spark: SparkSession, data_dir: str) -> str:
    """Extract the archive's result sheets as CSV files and return the folder path."""
    return unpack_files(read_table(spark, data_dir, "sheet_files"))


def unpack_responses(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Extract a payload table's responses as JSON files and return the folder path."""
    return unpack_files(payloads_to_files(read_table(spark, data_dir, table_name)))
