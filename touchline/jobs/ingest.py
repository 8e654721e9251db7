"""Jobs that ingest raw files and rows into typed tables and quarantine invalid records with a reason.

These jobs never overwrite existing output, so each run needs its own output folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs.result import JobResult, count_rows_by, log_job_result
from touchline.operators import archive, quality
from touchline.operators.names import with_division_names
from touchline.rules import LEAGUE_KEY, STANDARD_RULES, Rules
from touchline.sinks.tables import write_and_read_table, write_csv, write_table
from touchline.sources import sheets
from touchline.sources.responses import (
    FIXTURE_PROVIDER,
    MATCH_PROVIDER,
    flatten_matches,
    parse_payloads,
    read_responses,
    unusable,
)
from touchline.storage.scratch import cached

VALID_VERDICTS = ("ok", "empty")


def ingest_match_responses(
    spark: SparkSession, responses_folder: str, output_folder: str
) -> JobResult:
    """Flatten all saved responses into ``matches``, one row per element. Invalid responses go to ``quarantine``."""
    with cached(read_responses(spark, responses_folder, MATCH_PROVIDER)) as responses:
        flat_df = flatten_matches(responses, ["payload_id", *LEAGUE_KEY])
        key_cols = ["payload_id", "element_no"]
        matches = write_and_read_table(
            flat_df.select(*key_cols, *flat_df.drop(*key_cols).columns),
            f"{output_folder}/matches",
        )
        quarantine = write_and_read_table(
            unusable(responses).hint("rebalance"), f"{output_folder}/quarantine"
        )
    return log_job_result(
        "match ingest", matches, rows=matches.count(), quarantined=quarantine.count()
    )


def validate_payloads(
    match_payloads: DataFrame, fixture_payloads: DataFrame, output_folder: str
) -> JobResult:
    """Write each payload's validation result to ``verdicts``, and the failed requests to ``to_repeat`` for retry."""
    matches, fixtures = (
        parse_payloads(payloads, provider)
        .withColumns(
            {"source": F.lit(provider.name), "elements": F.array_size("elements")}
        )
        .drop("stated_count")
        for payloads, provider in (
            (match_payloads, MATCH_PROVIDER),
            (fixture_payloads, FIXTURE_PROVIDER),
        )
    )
    verdicts = write_and_read_table(
        matches.unionByName(fixtures, allowMissingColumns=True),
        f"{output_folder}/verdicts",
    )
    failed_requests = verdicts.filter(~F.col("verdict").isin(*VALID_VERDICTS)).drop(
        "elements"
    )
    write_table(failed_requests.hint("rebalance"), f"{output_folder}/to_repeat")
    report = verdicts.select("source", "payload_id", "verdict", "elements")
    return log_job_result(
        "payload validation", report, verdicts=count_rows_by(verdicts, "verdict")
    )


def ingest_sheets(
    spark: SparkSession, archive_folder: str, output_folder: str
) -> JobResult:
    """Write all sheets as one typed table to ``results``, and per-file counts of failed casts to ``unreadable``."""
    cast_errors = {
        name: (F.isnotnull(name) & expr.isNull()).cast("int")
        for name, expr in sheets.build_cast_expressions().items()
    }
    lines = sheets.read_sheet_lines(spark, archive_folder).select(
        "file_path",
        sheets.season_from_path().alias("season"),
        *sheets.SHEET_COLUMNS,
        cast_errors.pop("match_date").alias("unreadable_dates"),
        sum(cast_errors.values()).alias("unreadable_numbers"),
    )
    error_cols = ["unreadable_dates", "unreadable_numbers"]
    results = write_and_read_table(
        sheets.cast_sheet_columns(lines), f"{output_folder}/results"
    )
    file_counts = results.groupBy("file_path").agg(
        F.count("*").alias("lines"), *(F.sum(c).alias(c) for c in error_cols)
    )
    report = write_and_read_table(file_counts, f"{output_folder}/unreadable")
    totals = report.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("lines", *error_cols))
    ).first()
    return log_job_result("sheet ingest", results.drop(*error_cols), **totals.asDict())


def build_history(
    spark: SparkSession,
    archive_folder: str,
    division_names: DataFrame,
    output_folder: str,
    rules: Rules = STANDARD_RULES,
) -> JobResult:
    """Return an archive's team results with match numbers, latest date first. Write its divisions to ``divisions``."""
    materialized_matches = archive.materialize_matches(
        sheets.cast_sheet_columns(sheets.read_sheet_lines(spark, archive_folder))
    )
    by_division = with_division_names(materialized_matches, division_names).groupBy(
        "division"
    )
    with cached(by_division.agg(F.count("*").alias("lines"))) as divisions:
        write_csv(divisions, f"{output_folder}/divisions")
        line_count, division_count = divisions.agg(
            F.zeroifnull(F.sum("lines")), F.count("division")
        ).first()
    matches = with_division_names(
        archive.assign_match_numbers(materialized_matches), division_names
    )
    history = archive.historic_team_results(
        matches.orderBy(F.desc_nulls_last("match_date"), "match_no"), rules
    )
    return log_job_result(
        "archive history", history, lines=line_count, divisions=division_count
    )


def quarantine_sheet_rows(sheet_rows: DataFrame, output_folder: str) -> JobResult:
    """Write valid rows to ``accepted``, and invalid rows in full to ``quarantine`` with their rejection reason."""
    with cached(quality.validate_sheet_rows(sheet_rows)) as validated_rows:
        accepted = write_and_read_table(
            quality.accepted_rows(validated_rows), f"{output_folder}/accepted"
        )
        rejected = write_and_read_table(
            quality.rejected_rows(validated_rows), f"{output_folder}/quarantine"
        )
    return log_job_result(
        "sheet quarantine",
        rejected,
        accepted=accepted.count(),
        reasons=count_rows_by(rejected, "reason"),
    )
