"""Export jobs. All write to ``parquet``, which preserves types; those with a fixed schema also write to ``csv``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import format_run_date
from touchline.jobs.result import JobResult, count_rows_by, log_job_result
from touchline.operators.archive import unpivot_non_null_cells, team_results
from touchline.operators.fetches import daily_results, filter_result_responses
from touchline.rules import STANDARD_RULES, Rules
from touchline.sinks.tables import (
    get_run_date_folder,
    write_and_read_table,
    write_csv,
    write_table,
)
from touchline.sources import sheets
from touchline.sources.files import find_empty_files
from touchline.sources.responses import (
    FIXTURE_PROVIDER,
    flatten_fixtures,
    read_responses,
    unusable,
)
from touchline.storage.scratch import cached


def export_team_results(
    spark: SparkSession,
    sheets_folder: str,
    output_folder: str,
    run_date: date,
    rules: Rules = STANDARD_RULES,
) -> JobResult:
    """Export the sheets as the run date's snapshot, with one row per team and match. Other dates are unchanged.

    The CSV is sorted by date and referee. A sheet missing any of the 24 required fields is skipped entirely and
    listed under ``rejected`` with its missing fields.
    """
    has_all_fields = F.array_min("places") >= 0
    lines = sheets.SheetFolder(spark, sheets_folder).lines()
    # Read the data lines of complete sheets and the headers of incomplete sheets in a single scan.
    with cached(
        lines.filter(has_all_fields == (F.col("line_no") > 0))
    ) as filtered_lines:
        results = team_results(
            sheets.cast_sheet_columns(sheets.parse_lines(filtered_lines)), rules
        )
        snapshot = write_and_read_table(
            results,
            get_run_date_folder(f"{output_folder}/parquet", run_date),
            replace="folder",
        )
        incomplete_sheets = filtered_lines.filter(~has_all_fields).unionByName(
            sheets.split_indexed_lines(find_empty_files(spark, sheets_folder, "csv"))
        )
        missing_fields = F.filter(
            F.lit(list(sheets.SHEET_FIELDS)), lambda _, i: F.col("places")[i] < 0
        )
        rejected = incomplete_sheets.select(
            "file_path", F.array_join(missing_fields, " ").alias("missing_fields")
        ).hint("rebalance")
        write_csv(
            rejected,
            get_run_date_folder(f"{output_folder}/rejected", run_date),
            replace="folder",
        )
    # The extra sort keys let Spark split a skewed date or referee across partitions.
    sort_keys = map(F.asc_nulls_last, ("match_date", "referee", "division", "team"))
    write_csv(
        snapshot.orderBy(*sort_keys),
        get_run_date_folder(f"{output_folder}/csv", run_date),
        replace="folder",
    )
    return log_job_result("team results export", snapshot, rows=snapshot.count())


def export_all_columns(
    spark: SparkSession, sheets_folder: str, output_folder: str
) -> JobResult:
    """Union the sheets into one table with a row per line and a string column for every header name.

    Only files with a ``Div`` column count as sheets. Returns the written table unpivoted to one row per non-null cell.
    """
    archive = sheets.SheetFolder(spark, sheets_folder)
    fields = {"Div": "Div"} | sheets.build_field_mapping(
        archive.headers().filter(F.array_contains("header", "Div"))
    )
    lines = archive.lines(fields, numbered=True).filter(F.col("places")[0] >= 0)
    write_table(sheets.align_lines_to_fields(lines, fields), f"{output_folder}/parquet")
    wide_df = spark.read.parquet(f"{output_folder}/parquet")
    return log_job_result(
        "all-columns export",
        unpivot_non_null_cells(wide_df),
        rows=wide_df.count(),
        columns=len(fields),
    )


def export_fixtures(
    spark: SparkSession, responses_folder: str, output_folder: str
) -> JobResult:
    """Flatten all saved fixture responses, overwriting the previous export. Invalid responses go to ``unreadable``."""
    with cached(read_responses(spark, responses_folder, FIXTURE_PROVIDER)) as responses:
        fixtures = write_and_read_table(
            flatten_fixtures(responses), f"{output_folder}/parquet", replace="folder"
        )
        write_csv(
            unusable(responses).hint("rebalance"),
            f"{output_folder}/unreadable",
            replace="folder",
        )
    write_csv(fixtures, f"{output_folder}/csv", replace="folder")
    rows_per_season = count_rows_by(fixtures, "league_season")
    seasons = sorted(season for season in rows_per_season if season is not None)
    return log_job_result(
        "fixtures export", fixtures, rows=sum(rows_per_season.values()), seasons=seasons
    )


def snapshot_results(
    responses: DataFrame, output_folder: str, run_date: date | None = None
) -> JobResult:
    """Write snapshots of finished matches partitioned by fetch date, for one ``run_date`` or for all dates.

    Only the partitions for the processed dates are overwritten. Returns the rows of all stored
    snapshots.
    """
    if run_date is not None:
        responses = responses.filter(F.col("fetched_at").cast("date") == run_date)
    sinks = {f"{output_folder}/parquet": write_table, f"{output_folder}/csv": write_csv}
    with cached(filter_result_responses(responses)) as result_responses, cached(
        daily_results(result_responses)
    ) as results:
        responses_per_date = count_rows_by(
            result_responses.select(format_run_date("fetched_at").alias("run_date")),
            "run_date",
        )
        rows_per_date = dict.fromkeys(responses_per_date, 0) | count_rows_by(
            results, "run_date"
        )
        for folder, write in sinks.items():
            write(results, folder, ["run_date"], replace="partitions")
            # A date with only empty responses has no rows to overwrite its partition, so clear it explicitly.
            for day in (
                datetime.strptime(day, "%Y%m%d")
                for day, row_count in rows_per_date.items()
                if not row_count
            ):
                write(
                    results.limit(0).drop("run_date"),
                    get_run_date_folder(folder, day),
                    replace="folder",
                )
    snapshots = responses.sparkSession.read.schema(results.schema).parquet(
        f"{output_folder}/parquet"
    )
    return log_job_result(
        "result snapshots",
        snapshots.select(results.columns),
        rows_per_date=rows_per_date,
    )
