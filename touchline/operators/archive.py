"""Team results, league tables and file quality checks for the archive of result sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import quoted_column
from touchline.functions.dates import (
    parse_day_first_date,
    season_code,
    season_start_year,
)
from touchline.functions.results import scoreline
from touchline.operators.groups import GroupedRows, top_n_per_group
from touchline.operators.matches import has_two_teams, team_rows
from touchline.operators.standings import (
    BY_GOALS_SCORED,
    RECORD_COLUMNS,
    aggregate_totals,
    with_positions,
)
from touchline.rules import STANDARD_RULES, Rules
from touchline.sources.sheets import (
    LINE_KEY,
    SHEET_FIELDS,
    season_code_from_path,
    cast_sheet_columns,
)
from touchline.storage.scratch import materialize

ARCHIVE_SEASONS = range(1993, 2023)
# Header fields required to parse results from a sheet.
REQUIRED_FIELDS = ("Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG")
GOAL_COLUMN_RENAMES = {"fthg": "home_goals", "ftag": "away_goals"}
TIME_ORDER = [
    "match_date",
    "match_time",
    "division",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
]
PREVIEW_ORDER = ["match_date", "referee", "home_team", "away_team", "fthg", "ftag"]


def to_listing_columns(sheet_rows: DataFrame) -> DataFrame:
    """Drop the statistics and rename columns to the listing schema, where ``division`` is ``competition``."""
    results = sheet_rows.select(
        "division",
        "season",
        "match_date",
        "home_team",
        "away_team",
        *GOAL_COLUMN_RENAMES
    )
    return results.withColumnsRenamed(
        {"division": "competition", **GOAL_COLUMN_RENAMES}
    )


def _team_rows(sheet_rows: DataFrame, rules: Rules) -> DataFrame:
    return team_rows(sheet_rows.withColumnsRenamed(GOAL_COLUMN_RENAMES), rules)


def team_results(sheet_rows: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Explode each typed sheet row into one row per team. The score lists that team's goals first."""
    return _team_rows(sheet_rows, rules).select(
        "division",
        "match_date",
        "referee",
        "venue",
        "team",
        "opponent",
        F.col("goals_for").alias("goals"),
        F.col("goals_against").alias("goals_opp"),
        "result",
        "points",
        scoreline("goals_for", "goals_against").alias("score"),
    )


def unpivot_non_null_cells(wide_rows: DataFrame) -> DataFrame:
    """Unpivot unioned sheet rows to one row per non-null cell, with its header name as ``column_name``."""
    columns = [column for column in wide_rows.schema if column.name not in LINE_KEY]
    names = F.lit([column.metadata["field"] for column in columns])
    cells = F.map_from_arrays(
        names, F.array(*(quoted_column(column.name) for column in columns))
    )
    return wide_rows.select(
        *LINE_KEY, F.explode(cells).alias("column_name", "value")
    ).dropna(subset="value")


def materialize_matches(sheet_rows: DataFrame) -> DataFrame:
    """Materialize typed rows with a unique ``serial``, so even heavily duplicated rows can be split across partitions."""
    return materialize(
        sheet_rows.select(*TIME_ORDER, F.monotonically_increasing_id().alias("serial"))
    )


def assign_match_numbers(matches: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``match_no`` in time order to a whole archive's `materialize_matches` output."""
    order = [*map(F.asc_nulls_last, TIME_ORDER), "serial"]
    numbered = GroupedRows(keys=[], hot=matches).numbered("match_no", order).rows
    return numbered.select((F.col("match_no") - 1).alias("match_no"), *TIME_ORDER)


def historic_team_results(
    matches: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Explode the output of `assign_match_numbers` into one row per team, home team first.

    The season is derived from the match date. Row order is preserved.
    """
    return _team_rows(matches, rules).select(
        "match_no",
        "division",
        "match_date",
        "match_time",
        season_start_year("match_date", rules).alias("season"),
        "venue",
        "team",
        "opponent",
        F.col("goals_for").alias("goals_scored"),
        F.col("goals_against").alias("goals_conceded"),
        "result",
        "points",
    )


def sheet_league_tables(
    raw_rows: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build each file's league table from its raw string rows. Duplicate rows count once."""
    deduplicated = raw_rows.select(
        "file_path", "match_date", "home_team", "away_team", "fthg", "ftag"
    ).distinct()
    games = (
        cast_sheet_columns(deduplicated)
        .filter(has_two_teams())
        .dropna(subset=["fthg", "ftag"])
    )
    table = aggregate_totals(_team_rows(games, rules), ["file_path", "team"])
    ranked = with_positions(table, ["file_path"], position=BY_GOALS_SCORED)
    return ranked.select("file_path", "team", *RECORD_COLUMNS, "points", "position")


def preview_sheets(sheet_rows: DataFrame, count: int = 5) -> DataFrame:
    """Return each sheet's first and last ``count`` rows by date, numbered from the start and the end respectively."""
    sheet_key = ["division", "season"]
    rows = sheet_rows.dropna(subset="division").withColumn(
        "match_date", parse_day_first_date("match_date")
    )
    first, last = (
        top_n_per_group(
            rows, sheet_key, list(map(direction, PREVIEW_ORDER)), count, "place"
        ).select(*sheet_key, F.lit(edge).alias("edge"), "place", *PREVIEW_ORDER)
        for edge, direction in (
            ("first", F.asc_nulls_last),
            ("last", F.desc_nulls_first),
        )
    )
    return first.unionByName(last)


def missing_fields(expected_fields: Sequence[str]) -> Column:
    """Return the expected fields that are missing from a file's ``header``."""
    return F.array_except(F.lit(list(expected_fields)), "header")


def header_drift(headers: DataFrame) -> DataFrame:
    """Report each column's file count and position range per season. Files without a ``Div`` column are ignored."""
    sheets = headers.filter(F.array_contains("header", "Div"))
    cells = sheets.select(
        season_code_from_path().alias("season_code"),
        F.posexplode("header").alias("at", "column_name"),
    )
    columns = (
        cells.filter(F.col("column_name") != "")
        .groupBy("season_code", "column_name")
        .agg(
            F.count("*").alias("files"),
            (F.min("at") + 1).alias("first_place"),
            (F.max("at") + 1).alias("last_place"),
        )
    )
    # Every sheet has a Div column, so its count is the season's file count. Each window holds one row per column name.
    season_files = F.max(F.when(F.col("column_name") == "Div", F.col("files"))).over(
        Window.partitionBy("season_code")
    )
    return columns.select(
        "season_code",
        "column_name",
        "files",
        season_files.alias("season_files"),
        "first_place",
        "last_place",
        F.col("column_name").isin(*SHEET_FIELDS).alias("known"),
    )


def build_manifest(
    divisions: DataFrame, seasons: Sequence[int] = ARCHIVE_SEASONS
) -> DataFrame:
    """List the expected archive file path for each division and season."""
    expected = divisions.select(
        F.explode(F.lit(list(seasons))).alias("season"), "division"
    )
    file_path = F.concat(season_code("season"), F.lit("/"), "division", F.lit(".csv"))
    return expected.select(file_path.alias("file_path"), "season", "division")


def manifest_coverage(manifest: DataFrame, headers: DataFrame) -> DataFrame:
    """Label each expected or existing file with a ``state``: unlisted, missing, unusable or present."""
    files = headers.select(
        "file_path", (F.size(missing_fields(REQUIRED_FIELDS)) == 0).alias("usable")
    )
    state = (
        F.when(F.col("season").isNull(), "unlisted")
        .when(F.col("usable").isNull(), "missing")
        .when(F.col("usable"), "present")
        .otherwise("unusable")
    )
    return manifest.join(files, "file_path", "full").select(
        *manifest.columns, state.alias("state")
    )
