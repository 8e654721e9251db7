"""Builders for small test inputs. All teams and results are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.operators.matches import flatten_records
from touchline.sources.tables import SCHEMAS
from touchline.storage.scratch import materialize

SEASON_START = datetime(2022, 8, 6, 15)
WINNER_BY_GOAL_DIFF_SIGN = {1: "HOME_TEAM", 0: "DRAW", -1: "AWAY_TEAM"}


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema or input table name, materialized for a realistic size estimate."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return materialize(
        spark.createDataFrame(
            _to_arrow_table(spark_schema, rows), spark_schema
        ).coalesce(2)
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Mapping | tuple]]
) -> str:
    """Write all input tables as Parquet, leaving omitted tables empty. Requires an active Spark session."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_match_record(
    match_id: int,
    home: str | None,
    away: str | None,
    score: str | None = None,
    **overrides,
) -> dict:
    """Build a nested match record, by default dated ``match_id`` days into the season and finished if it has a score."""
    home_goals, away_goals = map(int, score.split("-")) if score else (None, None)
    default_winner = (
        score
        and WINNER_BY_GOAL_DIFF_SIGN[
            (home_goals > away_goals) - (home_goals < away_goals)
        ]
    )
    kickoff = SEASON_START + timedelta(days=overrides.pop("day", match_id))
    return {
        "match_id": match_id,
        "competition": "E0",
        "season": 2022,
        "utc_date": f"{kickoff:%Y-%m-%dT%H:%M:%SZ}",
        "status": "FINISHED" if score else "SCHEDULED",
        "matchday": 1,
        "home_team": {"short_name": home},
        "away_team": {"short_name": away},
        "score": {
            "winner": overrides.pop("winner", default_winner),
            "full_time": {"home": home_goals, "away": away_goals},
        },
        "last_updated": SEASON_START,
        **overrides,
    }


def hours_after_season_start(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the season's first kickoff."""
    return SEASON_START + timedelta(hours=hours)


def update(update_id: int, hour: float, match: dict, lag_seconds: float = 0) -> dict:
    """Build an update event for a match record that the provider changed ``hour`` hours into the season."""
    received_at = hours_after_season_start(hour) + timedelta(seconds=lag_seconds)
    return {
        **match,
        "update_id": update_id,
        "last_updated": hours_after_season_start(hour),
        "received_at": received_at,
    }


def matches(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a flattened matches DataFrame from `make_match_record` results."""
    return flatten_records(table(spark, "league_matches", records))


def updates(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a flattened updates DataFrame from `update` results."""
    return flatten_records(table(spark, "match_updates", records))


def make_team_results(team: str, results: str, first_id: int = 1) -> list[dict]:
    """Build home matches that give a team the specified W/D/L sequence, each against a new opponent."""
    scores = {"W": "1-0", "D": "1-1", "L": "0-1"}
    return [
        make_match_record(n, team, f"Opponent {n}", scores[result])
        for n, result in enumerate(results, first_id)
    ]


def make_match_response(*match_rows: tuple) -> str:
    """Build a match provider JSON response from ``(id, home, away, home goals, away goals)`` tuples."""
    records = [
        {
            "id": match_id,
            "utcDate": "2022-08-06T15:00:00Z",
            "status": "SCHEDULED" if home_goals is None else "FINISHED",
            "matchday": 1,
            "homeTeam": {"shortName": home},
            "awayTeam": {"shortName": away},
            "score": {"fullTime": {"home": home_goals, "away": away_goals}},
        }
        for match_id, home, away, home_goals, away_goals in match_rows
    ]
    return json.dumps({"matches": records})


def payload(
    payload_id: int,
    hour: float,
    body: str | None,
    status: str = "FINISHED",
    competition: str = "E0",
) -> tuple:
    """Build a ``match_payloads`` row."""
    return payload_id, competition, 2022, status, hours_after_season_start(hour), body


def write_text_files(output_dir: Path, files: Mapping[str, str]) -> str:
    """Write UTF-8 files under a directory without newline translation, and return the directory path."""
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def keyed(df: DataFrame, *key_cols: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key
