"""Queries that replay recorded data through the streaming jobs in three batches, with a restart in between."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.sketches import lag_percentiles
from touchline.sinks.files import write_files
from touchline.sources.responses import payloads_to_files
from touchline.sources.tables import read_listing, read_table
from touchline.storage.scratch import new_scratch_path
from touchline.streaming.feed import (
    DeliveryLog,
    FeedHealth,
    MatchdaySessions,
    OverdueResults,
    ScoreCorrections,
)
from touchline.streaming.job import StreamJob, split_by_arrival_time, replay
from touchline.streaming.payloads import PayloadIngest
from touchline.streaming.teams import LiveStandings, TeamForm


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, "match_updates"), "received_at")


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings after replaying the live feed, retracting corrected and annulled results."""
    job = LiveStandings(
        spark,
        new_scratch_path(spark, "live-standings"),
        read_table(spark, data_dir, "team_aliases"),
    )
    job.load_listing(read_listing(spark, data_dir))
    return _replay_feed(job, data_dir)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form and unbeaten streak after replaying the listing in ``last_updated`` order."""
    job = TeamForm(
        spark,
        new_scratch_path(spark, "team-form"),
        read_table(spark, data_dir, "team_aliases"),
    )
    return replay(job, read_table(spark, data_dir, "league_matches"), "last_updated")


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved responses from an input directory and return each match's latest state."""
    job = PayloadIngest(spark, new_scratch_path(spark, "payload-ingest"))
    input_dir = new_scratch_path(spark, "inbox")
    for payloads in split_by_arrival_time(
        read_table(spark, data_dir, "match_payloads"), "fetched_at", 3
    ):
        write_files(payloads_to_files(payloads), input_dir)
        job.catch_up(input_dir)
    return job.read()


def stream_update_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and deduplicate the live feed into a log with one row per delivery."""
    return _replay_feed(
        DeliveryLog(spark, new_scratch_path(spark, "delivery-log")), data_dir
    )


def stream_feed_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed's volume, results and late deliveries per competition and hourly window."""
    return _replay_feed(
        FeedHealth(spark, new_scratch_path(spark, "feed-health")), data_dir
    )


def stream_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every delivery that changes a previously published final score."""
    job = ScoreCorrections(spark, new_scratch_path(spark, "corrections"))
    job.load_listing(read_listing(spark, data_dir))
    return _replay_feed(job, data_dir)


def stream_overdue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live match's start and end, flagging those with no result within three hours."""
    return _replay_feed(
        OverdueResults(spark, new_scratch_path(spark, "overdue")), data_dir
    )


def stream_matchday_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each competition's live activity, splitting on gaps of more than two hours."""
    return _replay_feed(
        MatchdaySessions(spark, new_scratch_path(spark, "sessions")), data_dir
    )


def approx_feed_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed lag percentiles, which indicate how long to wait before publishing."""
    return lag_percentiles(read_table(spark, data_dir, "match_updates"))
