"""Command-line interface with one subcommand per job, plus ``query`` to run any named query."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import audits, exports, ingest, publish
from touchline.jobs.landing import SheetLoader
from touchline.models.seasons import simulate_seasons
from touchline.operators import catalogue
from touchline.operators.dashboard import standings_as_of
from touchline.operators.names import with_canonical_names
from touchline.plans.registry import named_queries
from touchline.rules import LEAGUE_KEY, STANDARD_RULES, Rules
from touchline.session import build_session, temporary_setting
from touchline.sinks.tables import write_table
from touchline.sources.database import CONNECTIONS, DatabaseTable
from touchline.sources.files import TRIGGER_BYTES
from touchline.sources.tables import (
    LINKED_TABLES,
    RESOLVED_MATCHES_SETTING,
    read_listing,
    read_matches,
    read_table,
    stream_table,
)
from touchline.streaming import feed
from touchline.streaming.payloads import PayloadIngest
from touchline.streaming.teams import LiveStandings, TeamForm

Command = Callable[[SparkSession, Namespace], object]

FEED_JOBS = {
    "deliveries": feed.DeliveryLog,
    "health": feed.FeedHealth,
    "corrections": feed.ScoreCorrections,
    "overdue": feed.OverdueResults,
    "sessions": feed.MatchdaySessions,
}
TEAM_JOBS = {"standings": LiveStandings, "form": TeamForm}


def _parse_competition_and_team(text: str) -> tuple[str, str]:
    competition, separator, team = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected COMPETITION=TEAM")
    return competition, team


OPTIONS = {
    "--data": {
        "metavar": "FOLDER",
        "help": "holds the input tables, each as <name>.parquet",
    },
    "--output": {"metavar": "FOLDER", "help": "where to write"},
    "--responses": {"metavar": "FOLDER", "help": "holds saved JSON responses"},
    "--matches": {
        "metavar": "FOLDER",
        "help": "holds the output of resolve-matches, to start from",
    },
    "--sheets": {"metavar": "FOLDER", "help": "holds CSV result sheets"},
    "--inbox": {"metavar": "FOLDER", "help": "is watched for new Parquet files"},
    "--interval": {
        "help": "keep running at this interval, such as '1 minute'; by default, catch up and stop"
    },
    "--trigger-bytes": {
        "type": int,
        "default": TRIGGER_BYTES,
        "help": "most bytes of new files per micro-batch",
    },
    "--as-of": {
        "metavar": "YYYY-MM-DD",
        "type": date.fromisoformat,
        "help": "the last day that counts",
    },
    "--runs": {
        "type": int,
        "default": 2000,
        "help": "how often each season is played out",
    },
    "--seed": {"type": int, "default": 0},
    "--run-date": {
        "metavar": "YYYY-MM-DD",
        "type": date.fromisoformat,
        "help": "today by default",
    },
    "--season-games": {
        "type": int,
        "default": STANDARD_RULES.season_games,
        "help": "games per team in a full season",
    },
    "--matchday": {"type": int, "help": "the latest by default"},
    "--focus": {
        "metavar": "COMPETITION=TEAM",
        "type": _parse_competition_and_team,
        "action": "append",
        "help": "a focus team; may be repeated, and replaces the focus_teams table",
    },
    "--competition-id": {"type": int},
    "--season-id": {"type": int},
    "--url": {"help": "the database's JDBC URL"},
    "--table": {},
    "--key": {"help": "the table's numeric primary key"},
    "--connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "how many tasks read the table",
    },
    "--properties": {
        "metavar": "FILE",
        "type": Path,
        "help": "JDBC options, such as user and password, as JSON",
    },
}


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_table(df, args.output)
    else:
        df.show(truncate=40)


def _matches(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.responses:
        return read_matches(spark, args.data)
    listing = publish.read_current_matches(spark, args.responses)
    return with_canonical_names(listing, read_table(spark, args.data, "team_aliases"))


def _create_focus_teams_df(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.focus:
        return read_table(spark, args.data, "focus_teams")
    focus_teams = dict(args.focus)
    return spark.createDataFrame(
        pa.table({"competition": list(focus_teams), "team": list(focus_teams.values())})
    )


def _tables(spark: SparkSession, args: Namespace, *names: str) -> list[DataFrame]:
    return [read_table(spark, args.data, name) for name in names]


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows, or write the full result to --output."""
    _write_or_show(named_queries()[args.name](spark, args.data), args)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish every league's dashboard and an index as HTML, from the match table or from saved responses."""
    inputs = (
        _matches(spark, args),
        read_table(spark, args.data, "team_logos"),
        _create_focus_teams_df(spark, args),
    )
    publish.publish_site(
        *inputs, args.output, args.run_date, Rules(season_games=args.season_games)
    )


def _standings(spark: SparkSession, args: Namespace) -> None:
    """Compute every league's standings as of a matchday, with the focus teams' records."""
    standings = standings_as_of(
        _matches(spark, args), _create_focus_teams_df(spark, args), [args.matchday]
    )
    _write_or_show(standings.orderBy(*LEAGUE_KEY, "position"), args)


def _resolve_matches(spark: SparkSession, args: Namespace) -> None:
    """Write the matches with canonical team names, for other commands to reuse with --matches."""
    write_table(read_matches(spark, args.data), args.output, ["season"])


def _deductions(spark: SparkSession, args: Namespace) -> None:
    """Write the official standings as of a date, including awarded results and points deductions."""
    reference_tables = _tables(spark, args, "points_deductions", "team_aliases")
    audits.apply_deductions(
        read_matches(spark, args.data), *reference_tables, args.as_of, args.output
    )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the fixture provider and the catalogue against the match listing, and report missing mappings."""
    audits.reconcile_providers(
        read_matches(spark, args.data),
        *_tables(spark, args, *LINKED_TABLES),
        args.output,
    )


def _simulate(spark: SparkSession, args: Namespace) -> None:
    """Run a Monte Carlo simulation of every unfinished season."""
    _write_or_show(
        simulate_seasons(read_matches(spark, args.data), args.runs, args.seed), args
    )


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Publish a plain HTML table from each league's latest saved response."""
    lookup_tables = _tables(spark, args, "team_aliases", "team_logos")
    publish.publish_league_reports(
        spark, args.responses, *lookup_tables, args.output, args.run_date
    )


def _export_columns(spark: SparkSession, args: Namespace) -> None:
    """Union result sheets into one table that keeps every column."""
    exports.export_all_columns(spark, args.sheets, args.output)


def _export_results(spark: SparkSession, args: Namespace) -> None:
    """Export result sheets as dated Parquet and CSV snapshots with one row per team and match."""
    exports.export_team_results(spark, args.sheets, args.output, args.run_date)


def _export_fixtures(spark: SparkSession, args: Namespace) -> None:
    """Flatten the fixture provider's responses and export them as Parquet and CSV."""
    exports.export_fixtures(spark, args.responses, args.output)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Combine an archive of result sheets into team results with match numbers."""
    history = ingest.build_history(
        spark, args.sheets, read_table(spark, args.data, "division_names"), args.output
    )
    write_table(history.rows, f"{args.output}/team_results")


def _ingest_sheets(spark: SparkSession, args: Namespace) -> None:
    """Load an archive of result sheets into one typed table."""
    ingest.ingest_sheets(spark, args.sheets, args.output)


def _ingest_responses(spark: SparkSession, args: Namespace) -> None:
    """Load all of the match provider's responses into one flat table."""
    ingest.ingest_match_responses(spark, args.responses, args.output)


def _load_sheets(spark: SparkSession, args: Namespace) -> None:
    """Append new sheets from a landing folder to a stored table."""
    SheetLoader(spark, args.output).load(args.sheets)


def _load_responses(spark: SparkSession, args: Namespace) -> None:
    """Merge new responses from a folder into a table of each match's latest state."""
    PayloadIngest(spark, args.output).catch_up(args.responses, args.trigger_bytes)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on match updates arriving in a folder. The 'form' job reads matches instead."""
    if args.job in TEAM_JOBS:
        job = TEAM_JOBS[args.job](
            spark, args.output, read_table(spark, args.data, "team_aliases")
        )
    else:
        job = FEED_JOBS[args.job](spark, args.output)
    if isinstance(job, LiveStandings | feed.ScoreCorrections):
        job.load_listing(read_listing(spark, args.data))
    source_table = "league_matches" if args.job == "form" else "match_updates"
    job.start(
        stream_table(spark, args.inbox, source_table, args.trigger_bytes), args.interval
    ).awaitTermination()


def _latest_matches(spark: SparkSession, args: Namespace) -> None:
    """List the catalogue's most recent matches, optionally filtered by competition and season."""
    matches, entries = _tables(spark, args, "catalogue_matches", "catalogue_entries")
    filters = {"competition_id": args.competition_id, "season_id": args.season_id}
    _write_or_show(
        catalogue.latest_matches(matches, entries, **filters).orderBy(
            *catalogue.SEASON_KEY, "recency"
        ),
        args,
    )


def _database(spark: SparkSession, args: Namespace) -> None:
    """Preview a database table, or copy all of it to --output."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    table = DatabaseTable(args.url, args.table, args.key, properties)
    _write_or_show(
        table.read(spark, args.connections) if args.output else table.preview(spark),
        args,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="touchline", description="Football league analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark's master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Command, required: str, optional: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in [*required.split(), *optional.split()]:
            subparser.add_argument(
                option, required=option in required.split(), **OPTIONS[option]
            )
        subparser.set_defaults(run=handler, matches=None, run_date=date.today())
        return subparser

    add_command("query", _query, "--data", "--matches --output").add_argument(
        "name", help="a name that 'list' shows"
    )
    add_command(
        "dashboard",
        _dashboard,
        "--data --output",
        "--responses --matches --run-date --focus --season-games",
    )
    add_command(
        "standings",
        _standings,
        "--data",
        "--responses --matches --matchday --focus --output",
    )
    add_command("resolve-matches", _resolve_matches, "--data --output")
    add_command("deductions", _deductions, "--data --as-of --output", "--matches")
    add_command("reconcile", _reconcile, "--data --output", "--matches")
    add_command("simulate", _simulate, "--data", "--matches --runs --seed --output")
    add_command("reports", _reports, "--responses --data --output", "--run-date")
    add_command("export-results", _export_results, "--sheets --output", "--run-date")
    add_command("export-columns", _export_columns, "--sheets --output")
    add_command("export-fixtures", _export_fixtures, "--responses --output")
    add_command("history", _history, "--sheets --data --output")
    add_command("ingest-sheets", _ingest_sheets, "--sheets --output")
    add_command("ingest-responses", _ingest_responses, "--responses --output")
    add_command("load-sheets", _load_sheets, "--sheets --output")
    add_command(
        "load-responses", _load_responses, "--responses --output", "--trigger-bytes"
    )
    follow_parser = add_command(
        "follow", _follow, "--inbox --data --output", "--interval --trigger-bytes"
    )
    follow_parser.add_argument("job", choices=[*TEAM_JOBS, *FEED_JOBS])
    add_command(
        "latest-matches",
        _latest_matches,
        "--data",
        "--competition-id --season-id --output",
    )
    add_command(
        "database",
        _database,
        "--url --table --key",
        "--properties --connections --output",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    if args.command == "query" and args.name not in named_queries():
        parser.error(
            f"there is no query named {args.name!r}; 'touchline list' shows them all"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = build_session(args.master)
    resolved_matches_path = args.matches or spark.conf.get(RESOLVED_MATCHES_SETTING, "")
    with temporary_setting(spark, RESOLVED_MATCHES_SETTING, resolved_matches_path):
        args.run(spark, args)
