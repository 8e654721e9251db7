"""Schemas and readers for the input tables. Each is a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.matches import flatten_records, games, team_games
from touchline.operators.names import with_canonical_names
from touchline.sources.files import TRIGGER_BYTES
from touchline.sources.responses import FIXTURE_PROVIDER, MATCH_PROVIDER
from touchline.sources.sheets import COUNT_COLUMNS, SHEET_COLUMNS

RESOLVED_MATCHES_SETTING = "spark.touchline.resolvedMatches"

MATCH_SCHEMA = (
    "match_id bigint, competition string, season int, utc_date string, status string, matchday int, "
    "home_team struct<short_name string>, away_team struct<short_name string>, "
    "score struct<winner string, full_time struct<home int, away int>>, last_updated timestamp_ntz"
)
SHEET_SCHEMA = ", ".join(
    f"{name} {'int' if name in COUNT_COLUMNS else 'string'}" for name in SHEET_COLUMNS
)

SCHEMAS = {
    "league_matches": MATCH_SCHEMA,
    "match_updates": f"update_id bigint, received_at timestamp_ntz, {MATCH_SCHEMA}",
    "match_payloads": f"{MATCH_PROVIDER.request}, body string",
    "fixture_payloads": f"{FIXTURE_PROVIDER.request}, body string",
    "sheet_files": "file_path string, fetched_at timestamp_ntz, body string",
    "sheet_rows": f"{SHEET_SCHEMA}, season int",
    "catalogue_entries": (
        "entry_id bigint, competition_id bigint, season_id bigint, "
        "country_name string, competition_name string, season_name string"
    ),
    "catalogue_matches": (
        "match_id bigint, competition_id bigint, season_id bigint, match_date date, kick_off string, "
        "home_team string, away_team string, home_score int, away_score int"
    ),
    "team_aliases": "alias_name string, team string",
    "team_logos": "team string, logo_url string",
    "focus_teams": "competition string, team string",
    "division_names": "division string, division_name string",
    "points_deductions": (
        "deduction_id bigint, competition string, season int, team string, points int, effective_date date, "
        "reason string"
    ),
    "linked_fixture_payloads": f"{FIXTURE_PROVIDER.request}, body string",
    "linked_catalogue_matches": (
        "match_id bigint, league_id bigint, season int, match_date date, kick_off string, "
        "home_team string, away_team string, home_score int, away_score int"
    ),
    "provider_links": (
        "link_id bigint, provider string, league_id bigint, competition string, provider_team string, team string"
    ),
}
LINKED_TABLES = (
    "linked_fixture_payloads",
    "linked_catalogue_matches",
    "provider_links",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the named table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", trigger_bytes)
        .parquet(folder)
    )


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the provider's matches, keeping the raw team names."""
    return flatten_records(read_table(spark, data_dir, "league_matches"))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the live feed updates, keeping the raw team names."""
    return flatten_records(read_table(spark, data_dir, "match_updates"))


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the provider's matches, resolving team aliases to canonical names.

    If the session's `RESOLVED_MATCHES_SETTING` points to a materialized copy of these rows, read that instead
    to avoid repeating the two alias joins in every job.
    """
    if materialized_path := spark.conf.get(RESOLVED_MATCHES_SETTING, None):
        return spark.read.parquet(materialized_path)
    return with_canonical_names(
        read_listing(spark, data_dir), read_table(spark, data_dir, "team_aliases")
    )


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the matches that count toward the standings."""
    return games(read_matches(spark, data_dir))


def read_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per game, one from each team's perspective."""
    return team_games(read_matches(spark, data_dir))
