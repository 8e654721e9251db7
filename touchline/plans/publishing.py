"""Queries for published dashboards and reports."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.publish import (
    read_current_matches,
    publish_dashboard,
    publish_league_reports,
    publish_site,
)
from touchline.jobs.result import JobResult
from touchline.operators.dashboard import standings_as_of
from touchline.operators.names import with_canonical_names
from touchline.plans.unpack import unpack_responses
from touchline.sources.tables import read_matches, read_table
from touchline.storage.scratch import new_scratch_path


def _run_publish_job(
    job: Callable[..., JobResult], matches: DataFrame, data_dir: str
) -> DataFrame:
    spark = matches.sparkSession
    logos, focus_teams = (
        read_table(spark, data_dir, name) for name in ("team_logos", "focus_teams")
    )
    return job(
        matches, logos, focus_teams, new_scratch_path(spark, "dashboard"), date.today()
    ).rows


def league_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish HTML standings per league, with position changes, form, streaks, focus team record and projections."""
    return _run_publish_job(publish_dashboard, read_matches(spark, data_dir), data_dir)


def league_report_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboards with an index page and return each report's size, leader, focus team, caption and link."""
    return _run_publish_job(publish_site, read_matches(spark, data_dir), data_dir)


def response_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full dashboard from each league's latest JSON responses for finished and scheduled matches."""
    listing = read_current_matches(
        spark, unpack_responses(spark, data_dir, "match_payloads")
    )
    matches = with_canonical_names(listing, read_table(spark, data_dir, "team_aliases"))
    return _run_publish_job(publish_dashboard, matches, data_dir)


def league_html_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an HTML table from each league's latest saved results and return the table rows."""
    return publish_league_reports(
        spark,
        unpack_responses(spark, data_dir, "match_payloads"),
        read_table(spark, data_dir, "team_aliases"),
        read_table(spark, data_dir, "team_logos"),
        new_scratch_path(spark, "reports"),
        date.today(),
    ).rows


def standings_as_of_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league standings as of matchday 3 and the latest matchday, with rates and the focus team's record."""
    return standings_as_of(
        read_matches(spark, data_dir),
        read_table(spark, data_dir, "focus_teams"),
        [3, None],
    )
