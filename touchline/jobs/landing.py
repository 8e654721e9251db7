"""Incremental, exactly-once loading of result sheets.

The landing folder has one subfolder per arrival date, containing that day's files under their archive paths:
``2023-02-06/9900/E0.csv``. Each batch writes its rows before its log entries. A batch is committed only once
it is logged, so a load interrupted between the two writes rewrites that batch on the next run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.files import list_files
from touchline.sources.sheets import read_sheet_lines, cast_sheet_columns
from touchline.sources.tables import SHEET_SCHEMA
from touchline.storage.batches import BatchLog
from touchline.storage.scratch import materialize, scratch_scope


def assign_landing_paths(sheet_files: DataFrame) -> DataFrame:
    """Return each sheet's ``body`` and landing path: its ``file_path`` prefixed with the ``fetched_at`` date."""
    fetch_date = F.col("fetched_at").cast("date").cast("string")
    return sheet_files.select(
        F.concat_ws("/", fetch_date, "file_path").alias("file_path"), "body"
    )


class SheetLoader:
    """Incremental loader that maintains a table of sheet rows and a log of loaded files under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        row_schema = SHEET_SCHEMA.replace("match_date string", "match_date date")
        self._rows = BatchLog(
            spark, f"{folder}/rows", f"file_path string, {row_schema}", merge_every=None
        )
        self._log = BatchLog(
            spark,
            f"{folder}/log",
            "file_path string, load_day date, rows_loaded bigint",
        )

    def load(self, landing_folder: str, max_batches: int | None = None) -> list[date]:
        """Load the files that are not yet in the log, one batch per arrival date, and return the dates loaded.

        A path that arrives on several dates is loaded from the earliest. ``max_batches`` limits the batches per run.
        """
        with scratch_scope(self._spark):
            pending_files = materialize(
                self._arrivals(landing_folder).join(
                    self.log(), "file_path", "left_anti"
                )
            )
            days = sorted(
                row.load_day
                for row in pending_files.select("load_day").distinct().collect()
            )[:max_batches]
            for day in days:
                self._load_batch(
                    f"{landing_folder}/{day}",
                    pending_files.filter(F.col("load_day") == day),
                )
        return days

    def log(self) -> DataFrame:
        """Return one row per loaded file, with its ``load_day`` and ``rows_loaded``."""
        return self._log.read()

    def rows(self) -> DataFrame:
        """Return the typed rows of all committed batches, each with its source ``file_path``."""
        return self._rows.read(before=self._log.next_batch())

    def summary(self) -> DataFrame:
        """Return the load log with each file's total goals, summed from its stored rows."""
        goals = (
            self.rows()
            .groupBy("file_path")
            .agg(F.sum(F.col("fthg") + F.col("ftag")).alias("goals"))
        )
        return self.log().join(goals, "file_path", "left").fillna({"goals": 0})

    def _arrivals(self, landing_folder: str) -> DataFrame:
        path_parts = F.split("file_path", "/", 2)
        landed_files = list_files(self._spark, landing_folder, "csv").select(
            F.get(path_parts, 1).alias("file_path"),
            path_parts[0].try_cast("date").alias("load_day"),
        )
        return (
            landed_files.dropna()
            .groupBy("file_path")
            .agg(F.min("load_day").alias("load_day"))
        )

    def _load_batch(self, day_folder: str, files: DataFrame) -> None:
        batch_id = self._log.next_batch()
        self._rows.write(
            batch_id,
            cast_sheet_columns(
                read_sheet_lines(self._spark, day_folder).join(
                    files, "file_path", "left_semi"
                )
            ),
        )
        row_counts = (
            self._rows.read_batch(batch_id)
            .groupBy("file_path")
            .agg(F.count("*").alias("rows_loaded"))
        )
        self._log.write(
            batch_id,
            files.join(row_counts, "file_path", "left").fillna({"rows_loaded": 0}),
        )
