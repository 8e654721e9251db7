"""Queries that build and update stored tables from the match listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs.stores import MatchHistory, MatchStore, StandingsStore
from touchline.operators.matches import league_extract, team_match_facts
from touchline.rules import TEAM_KEY
from touchline.sinks.tables import write_and_read_table
from touchline.sources.tables import (
    read_listing,
    read_matches,
    read_table,
    read_updates,
)
from touchline.storage.scratch import new_scratch_path
from touchline.streaming.job import split_by_arrival_time


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the central fact table, with one row per team per finished match."""
    return write_and_read_table(
        team_match_facts(read_matches(spark, data_dir)),
        new_scratch_path(spark, "team-matches"),
    )


def league_season_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the OPEN competition's finished and scheduled 2022 matches from a table partitioned by season."""
    stored_matches = write_and_read_table(
        read_listing(spark, data_dir), new_scratch_path(spark, "matches"), ["season"]
    )
    return league_extract(stored_matches, "OPEN", 2022, ["FINISHED", "SCHEDULED"])


def match_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed into the stored listing in two batches and return the result."""
    store = MatchStore(spark, new_scratch_path(spark, "match-store"))
    store.load_listing(read_listing(spark, data_dir))
    for updates in split_by_arrival_time(
        read_updates(spark, data_dir), "received_at", 2
    ):
        store.merge(updates)
    return store.read()


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each match's status, kickoff and score, with validity periods."""
    history = MatchHistory(spark, new_scratch_path(spark, "match-history"))
    history.load_listing(read_listing(spark, data_dir))
    for updates in split_by_arrival_time(
        read_updates(spark, data_dir), "received_at", 2
    ):
        history.add(updates)
    return history.read()


def standings_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the leagues affected by the feed and return all standings with each team's pre-refresh points."""
    store = StandingsStore(
        spark,
        new_scratch_path(spark, "standings"),
        read_table(spark, data_dir, "team_aliases"),
    )
    store.load_listing(read_listing(spark, data_dir))
    store.refresh(read_updates(spark, data_dir))
    previous_points = store.read_listed().select(
        *TEAM_KEY, F.col("points").alias("points_before")
    )
    standings = store.read().join(previous_points, TEAM_KEY, "left")
    return standings.select(
        *TEAM_KEY,
        "played",
        "goal_diff",
        "points",
        "position",
        "points_before",
        "refreshed"
    )
