"""Queries over the providers' saved JSON responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs.exports import export_fixtures, snapshot_results
from touchline.jobs.ingest import ingest_match_responses, validate_payloads
from touchline.operators.fetches import changed_results
from touchline.plans.unpack import unpack_responses
from touchline.sources.responses import MATCH_PROVIDER, parse_payloads
from touchline.sources.tables import read_table
from touchline.storage.scratch import new_scratch_path


def match_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the matches from all saved responses into one flat, typed table."""
    responses_dir = unpack_responses(spark, data_dir, "match_payloads")
    return ingest_match_responses(
        spark, responses_dir, new_scratch_path(spark, "ingest")
    ).rows


def fixtures_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fixture provider's nested responses for all seasons and export them as Parquet and CSV."""
    responses_dir = unpack_responses(spark, data_dir, "fixture_payloads")
    return export_fixtures(spark, responses_dir, new_scratch_path(spark, "export")).rows


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every saved response from both providers, so that failed requests can be retried."""
    return validate_payloads(
        read_table(spark, data_dir, "match_payloads"),
        read_table(spark, data_dir, "fixture_payloads"),
        new_scratch_path(spark, "validation"),
    ).rows


def dated_match_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one snapshot of finished matches per fetch date, rerun the latest date and return the snapshots."""
    payloads = read_table(spark, data_dir, "match_payloads")
    responses = parse_payloads(payloads, MATCH_PROVIDER)
    output_dir = new_scratch_path(spark, "snapshots")
    snapshot_results(responses, output_dir)
    latest_fetch_date = payloads.agg(F.max("fetched_at").cast("date")).first()[0]
    return snapshot_results(responses, output_dir, latest_fetch_date).rows


def payload_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results added, removed or changed between each league's last two valid fetches."""
    return changed_results(
        parse_payloads(read_table(spark, data_dir, "match_payloads"), MATCH_PROVIDER)
    )
