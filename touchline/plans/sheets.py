"""Queries over the CSV archive of result sheets and the match statistics they contain."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.exports import export_all_columns, export_team_results
from touchline.jobs.ingest import build_history, ingest_sheets
from touchline.jobs.landing import SheetLoader, assign_landing_paths
from touchline.models.styles import cluster_styles
from touchline.operators import archive, match_stats, odds
from touchline.plans.unpack import unpack_files, unpack_sheets
from touchline.sources.sheets import read_sheet_lines, with_header
from touchline.sources.tables import read_table
from touchline.storage.scratch import new_scratch_path


def result_sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all result sheets into one typed table with the 24-field schema, regardless of their headers."""
    return ingest_sheets(
        spark, unpack_sheets(spark, data_dir), new_scratch_path(spark, "sheets")
    ).rows


def team_results_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete sheets as today's Parquet and CSV snapshots, with one row per team and match."""
    sheets_folder = unpack_sheets(spark, data_dir)
    return export_team_results(
        spark, sheets_folder, new_scratch_path(spark, "export"), date.today()
    ).rows


def historic_team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build team-level rows for the full archive, with chronological match numbers, division names and derived seasons."""
    division_names = read_table(spark, data_dir, "division_names")
    return build_history(
        spark,
        unpack_sheets(spark, data_dir),
        division_names,
        new_scratch_path(spark, "history"),
    ).rows


def archive_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a league table for each sheet in the archive."""
    return archive.sheet_league_tables(
        read_sheet_lines(spark, unpack_sheets(spark, data_dir))
    )


def archive_all_columns_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to a wide table with one column per header name, and read back all populated cells."""
    return export_all_columns(
        spark, unpack_sheets(spark, data_dir), new_scratch_path(spark, "export")
    ).rows


def archive_odds_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the archive's betting odds, reporting hit rate and returns by season, outcome and price."""
    return odds.odds_backtest(
        read_sheet_lines(spark, unpack_sheets(spark, data_dir), odds.ODDS_FIELDS)
    )


def archive_resumable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sheets incrementally by day, stopping after one batch and then resuming, and return the load log."""
    landing_folder = unpack_files(
        assign_landing_paths(read_table(spark, data_dir, "sheet_files"))
    )
    store_folder = new_scratch_path(spark, "sheet-store")
    SheetLoader(spark, store_folder).load(landing_folder, max_batches=1)
    resumed_loader = SheetLoader(spark, store_folder)
    resumed_loader.load(landing_folder)
    return resumed_loader.summary()


def sheet_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the columns present in each season's sheets and their header positions."""
    return archive.header_drift(with_header(read_table(spark, data_dir, "sheet_files")))


def archive_manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sheets in the 1993-2022 manifest are present and usable, along with any unexpected sheets."""
    manifest = archive.build_manifest(read_table(spark, data_dir, "division_names"))
    return archive.manifest_coverage(
        manifest, with_header(read_table(spark, data_dir, "sheet_files"))
    )


def sheet_first_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five earliest and five latest rows of each sheet."""
    return archive.preview_sheets(read_table(spark, data_dir, "sheet_rows"))


def referee_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cards shown by each referee with the baseline for the same leagues."""
    return match_stats.referee_discipline(read_table(spark, data_dir, "sheet_rows"))


def half_time_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points each team gained after trailing at half-time and dropped after leading."""
    return match_stats.half_time_turnarounds(read_table(spark, data_dir, "sheet_rows"))


def shot_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's shooting, finishing and goalkeeping metrics."""
    return match_stats.shot_efficiency(read_table(spark, data_dir, "sheet_rows"))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team seasons into four playing styles based on shots, fouls and corners."""
    profiles = match_stats.style_profiles(read_table(spark, data_dir, "sheet_rows"))
    return cluster_styles(profiles, new_scratch_path(spark, "styles")).rows
