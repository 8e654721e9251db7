"""Jobs that publish league tables as HTML."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs.result import JobResult, log_job_result
from touchline.operators import fetches
from touchline.operators.dashboard import league_dashboard
from touchline.operators.matches import team_games
from touchline.operators.names import with_canonical_names, with_logo
from touchline.operators.standings import (
    BY_GOAL_DIFF,
    TOTAL_COLUMNS,
    aggregate_totals,
    with_positions,
)
from touchline.rules import LEAGUE_KEY, STANDARD_RULES, Rules
from touchline.sinks.reports import read_reports, read_site, write_index, write_reports
from touchline.sinks.tables import get_run_date_folder, write_csv
from touchline.sources.responses import (
    MATCH_PROVIDER,
    flatten_matches,
    read_responses,
    unusable,
)
from touchline.storage.scratch import cached, materialize

PLAIN_REPORT_COLUMNS = ["position", "logo", "team", *TOTAL_COLUMNS]


def read_current_matches(spark: SparkSession, responses_folder: str) -> DataFrame:
    """Read every league's current matches from a folder of saved responses, keeping the raw team names."""
    return materialize(
        fetches.current_matches(read_responses(spark, responses_folder, MATCH_PROVIDER))
    )


def publish_dashboard(
    matches: DataFrame,
    logos: DataFrame,
    focus_teams: DataFrame,
    output_folder: str,
    run_date: date,
    rules: Rules = STANDARD_RULES,
) -> JobResult:
    """Write every league's dashboard as an HTML table under the run date, overwriting only that date's reports.

    ``matches`` must be flattened and use canonical team names. ``rules`` provides the season length.
    """
    dashboard = materialize(league_dashboard(matches, logos, focus_teams, rules))
    return log_job_result(
        "dashboard",
        dashboard,
        reports=write_reports(dashboard, output_folder, run_date, focus_teams),
    )


def publish_site(
    matches: DataFrame,
    logos: DataFrame,
    focus_teams: DataFrame,
    output_folder: str,
    run_date: date,
    rules: Rules = STANDARD_RULES,
) -> JobResult:
    """Run `publish_dashboard`, write an index page linking to every report, then read back and return the reports."""
    dashboard_result = publish_dashboard(
        matches, logos, focus_teams, output_folder, run_date, rules
    )
    write_index(dashboard_result.rows, output_folder, run_date)
    site = read_site(
        matches.sparkSession,
        output_folder,
        run_date,
        dashboard_result.rows.drop(*LEAGUE_KEY).columns,
    )
    return JobResult(site, dashboard_result.figures)


def publish_league_reports(
    spark: SparkSession,
    responses_folder: str,
    aliases: DataFrame,
    logos: DataFrame,
    output_folder: str,
    run_date: date,
    rules: Rules = STANDARD_RULES,
) -> JobResult:
    """Publish a plain HTML table from each league's latest valid results response, and read the tables back.

    Reports are written to ``reports`` and invalid responses are listed in ``passed_over``, both by run date.
    """
    reports_folder = f"{output_folder}/reports"
    with cached(read_responses(spark, responses_folder, MATCH_PROVIDER)) as responses:
        skipped_responses = unusable(responses).hint("rebalance")
        write_csv(
            skipped_responses,
            get_run_date_folder(f"{output_folder}/passed_over", run_date),
            replace="folder",
        )
        results = flatten_matches(
            fetches.get_latest_responses(
                fetches.filter_result_responses(responses), LEAGUE_KEY
            ),
            LEAGUE_KEY,
        )
        # The request filtered on finished matches, which takes precedence over each element's own status.
        finished_matches = with_canonical_names(
            results.withColumn("status", F.lit(rules.finished_statuses[0])), aliases
        )
        standings = with_positions(
            aggregate_totals(team_games(finished_matches, rules)), position=BY_GOAL_DIFF
        )
        report_table = materialize(
            with_logo(standings, logos).select(*LEAGUE_KEY, *PLAIN_REPORT_COLUMNS)
        )
    reports_written = write_reports(report_table, reports_folder, run_date)
    report_rows = read_reports(spark, reports_folder, run_date, PLAIN_REPORT_COLUMNS)
    published_rows = report_rows.select(
        *LEAGUE_KEY, F.col("position").cast("int"), "team", "row_html"
    )
    return log_job_result("league reports", published_rows, reports=reports_written)
