"""Queries for sorting, previews and sequential IDs. Sorts are range-partitioned, and limits apply within each task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.archive import (
    PREVIEW_ORDER,
    assign_match_numbers,
    materialize_matches,
)
from touchline.operators.catalogue import most_recent_first
from touchline.operators.standings import league_table
from touchline.rules import LEAGUE_KEY, MATCH_ORDER
from touchline.sources.sheets import parse_sheet_lines, cast_sheet_columns
from touchline.sources.tables import read_listing, read_table, read_team_games


def _read_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_sheet_columns(
        parse_sheet_lines(read_table(spark, data_dir, "sheet_files"))
    )


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the match listing by kickoff time, then match ID."""
    return (
        read_listing(spark, data_dir)
        .select(*MATCH_ORDER, "home_team", "away_team")
        .orderBy(MATCH_ORDER)
    )


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the archive's rows by date and referee, with nulls last."""
    return (
        _read_typed_lines(spark, data_dir)
        .select(PREVIEW_ORDER)
        .orderBy(*map(F.asc_nulls_last, PREVIEW_ORDER))
    )


def sequential_match_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based sequential numbers to the archive's matches in chronological order."""
    return assign_match_numbers(materialize_matches(_read_typed_lines(spark, data_dir)))


def sort_recent_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the archive's matches by date descending, then match number ascending."""
    return sequential_match_id(spark, data_dir).orderBy(
        F.desc_nulls_last("match_date"), "match_no"
    )


def sort_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all standings by league, then position."""
    table = league_table(read_team_games(spark, data_dir))
    return table.select(*LEAGUE_KEY, "position", "team", "points", "goal_diff").orderBy(
        *LEAGUE_KEY, "position"
    )


def latest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent matches across the catalogue."""
    return (
        read_table(spark, data_dir, "catalogue_matches")
        .distinct()
        .orderBy(most_recent_first())
        .limit(20)
    )


def first_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest matches across the match listing."""
    matches = read_listing(spark, data_dir).select(
        *LEAGUE_KEY, *MATCH_ORDER, "home_team", "away_team"
    )
    first_rows, last_rows = (
        matches.orderBy(MATCH_ORDER, ascending=ascending)
        .limit(5)
        .withColumn("edge", F.lit(label))
        for label, ascending in (("first", True), ("last", False))
    )
    return first_rows.unionByName(last_rows)
