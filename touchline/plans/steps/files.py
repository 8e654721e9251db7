"""Queries that read each source and write to each sink."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs.publish import PLAIN_REPORT_COLUMNS
from touchline.operators import archive
from touchline.operators.catalogue import with_season_names
from touchline.operators.names import with_logo
from touchline.operators.standings import league_table
from touchline.plans.unpack import unpack_responses, unpack_sheets
from touchline.rules import LEAGUE_KEY
from touchline.sinks.reports import read_reports, write_reports
from touchline.sinks.tables import (
    get_run_date_folder,
    read_csv,
    write_and_read_table,
    write_csv,
)
from touchline.sources import responses, sheets
from touchline.sources.responses import FIXTURE_PROVIDER, MATCH_PROVIDER
from touchline.sources.sheets import (
    SHEET_COLUMNS,
    season_from_path,
    read_sheet_lines,
    parse_sheet_lines,
    cast_sheet_columns,
)
from touchline.sources.tables import read_table, read_team_games
from touchline.storage.scratch import materialize, new_scratch_path


def scan_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from the CSV sheets that have all 24 fields."""
    lines = read_sheet_lines(spark, unpack_sheets(spark, data_dir))
    return cast_sheet_columns(lines.filter("has_all_fields")).select(SHEET_COLUMNS)


def scan_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from all CSV sheets using each file's own header, and derive the season from the file path."""
    lines = cast_sheet_columns(read_sheet_lines(spark, unpack_sheets(spark, data_dir)))
    return lines.select("file_path", season_from_path().alias("season"), *SHEET_COLUMNS)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all packed sheets by column name, keeping values as strings and filling missing columns with null."""
    is_sheet = F.arrays_overlap("header", F.lit(list(sheets.SHEET_FIELDS)))
    files = sheets.with_header(read_table(spark, data_dir, "sheet_files")).filter(
        is_sheet
    )
    field_mapping = sheets.build_field_mapping(files)
    return sheets.align_lines_to_fields(
        sheets.split_indexed_lines(files.drop("header"), field_mapping), field_mapping
    )


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows of the team results export directly from the ``sheet_files`` table."""
    lines = parse_sheet_lines(read_table(spark, data_dir, "sheet_files"))
    return archive.team_results(cast_sheet_columns(lines.filter("has_all_fields")))


def scan_matches_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read matches from the match provider's JSON files, along with each file's request metadata."""
    parsed = responses.read_responses(
        spark, unpack_responses(spark, data_dir, "match_payloads"), MATCH_PROVIDER
    )
    return responses.flatten_matches(
        parsed, ["payload_id", *LEAGUE_KEY, "status_filter", "fetched_at"]
    )


def scan_fixtures_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten fixtures from the fixture provider's JSON files."""
    folder = unpack_responses(spark, data_dir, "fixture_payloads")
    return responses.flatten_fixtures(
        responses.read_responses(spark, folder, FIXTURE_PROVIDER)
    )


def fixtures_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows of the fixtures export directly from the ``fixture_payloads`` table."""
    payloads = read_table(spark, data_dir, "fixture_payloads")
    return responses.flatten_fixtures(
        responses.parse_payloads(payloads, FIXTURE_PROVIDER)
    )


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the results of all fetched seasons without deduplicating, so a season fetched twice appears twice."""
    result_columns = ["teams_home_name", "teams_away_name", "goals_home", "goals_away"]
    return fixtures_archive(spark, data_dir).select(
        "league_id", "league_season", "fixture_id", *result_columns
    )


def scan_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue's matches and add their competition and season names."""
    matches = read_table(spark, data_dir, "catalogue_matches").distinct()
    return with_season_names(matches, read_table(spark, data_dir, "catalogue_entries"))


def sink_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team results to today's CSV snapshot and read them back."""
    results = team_results(spark, data_dir)
    folder = get_run_date_folder(new_scratch_path(spark, "snapshot"), date.today())
    write_csv(results, folder)
    return read_csv(spark, folder, results.schema)


def sink_parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team results to today's Parquet snapshot and read them back."""
    return write_and_read_table(
        team_results(spark, data_dir),
        get_run_date_folder(new_scratch_path(spark, "snapshot"), date.today()),
    )


def sink_html_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each league's basic table to an HTML report and read the cell values back."""
    table = with_logo(
        league_table(read_team_games(spark, data_dir)),
        read_table(spark, data_dir, "team_logos"),
    )
    folder = new_scratch_path(spark, "reports")
    today = date.today()
    write_reports(
        materialize(table.select(*LEAGUE_KEY, *PLAIN_REPORT_COLUMNS)), folder, today
    )
    return read_reports(spark, folder, today, PLAIN_REPORT_COLUMNS).drop("row_html")
