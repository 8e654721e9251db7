"""Write and read HTML reports, one complete league table per file.

Report paths look like ``run_date=20230210/season=2022/competition=E0/20230210-table.html``. With an ``index.html``
next to the season folders, each run date folder can be served as a static site.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.display import (
    escape_html,
    format_or_placeholder,
    unescape_html,
)
from touchline.operators.groups import GroupedRows
from touchline.rules import LEAGUE_KEY
from touchline.sinks.files import write_ordered_lines
from touchline.sinks.tables import get_run_date_folder, write_csv
from touchline.sources.files import list_files, read_lines
from touchline.storage.scratch import materialize

MARKUP_COLUMNS = ("logo",)
# The heading for these columns is the focus team's name followed by the venue.
FOCUS_HEADINGS = {"focus_home_score": "Home", "focus_away_score": "Away"}
FOCUS_LABEL = ", focus team: "
INDEX_FILE = "index.html"
PREAMBLE = '<!DOCTYPE html>\n<meta charset="utf-8">\n'


def render_html_row(columns: Sequence[str]) -> Column:
    """Render the columns as an HTML table row, escaping every cell except the generated logo tag."""
    cells = [
        (
            format_or_placeholder(name)
            if name in MARKUP_COLUMNS
            else escape_html(format_or_placeholder(name))
        )
        for name in columns
    ]
    return F.concat(
        F.lit("<tr><td>"), F.concat_ws("</td><td>", *cells), F.lit("</td></tr>")
    )


def _league_name() -> Column:
    return F.concat_ws(" ", *LEAGUE_KEY)


def _report_path(run_date: date) -> Column:
    pattern = f"season=%s/competition=%s/{run_date:%Y%m%d}-table.html"
    return F.format_string(pattern, "season", F.url_encode("competition")).alias(
        "file_path"
    )


def _page_header_and_footer(
    caption: Column, headings: Sequence[Column]
) -> list[Column]:
    """Build the ``opening`` and ``closing`` HTML for a single-table page."""
    header = F.format_string(
        f'{PREAMBLE}<title>%1$s</title>\n<table border="1">\n<caption>%1$s</caption>\n'
        "<thead><tr><th>%2$s</th></tr></thead>\n<tbody>\n",
        escape_html(caption),
        F.concat_ws("</th><th>", *map(escape_html, headings)),
    )
    return [header.alias("opening"), F.lit("</tbody>\n</table>\n").alias("closing")]


def write_reports(
    standings_df: DataFrame,
    folder: str,
    run_date: date,
    focus_teams_df: DataFrame | None = None,
) -> int:
    """Write one report per league, ordered by ``position``, and return the number of reports.

    Each caption shows the league and its focus team, if any. Overwrites only this run date's folder, and also writes
    a CSV manifest of the reports there. ``standings_df`` is scanned several times, so materialize it first.
    """
    columns = [name for name in standings_df.columns if name not in LEAGUE_KEY]
    manifest_df = (
        standings_df.groupBy(LEAGUE_KEY)
        .agg(F.count("*").alias("teams"))
        .select("*", _report_path(run_date))
    )
    write_csv(manifest_df, get_run_date_folder(folder, run_date), replace="folder")

    leaders_df = standings_df.filter(F.col("position") == 1).select(LEAGUE_KEY)
    if focus_teams_df is None:
        leaders_df = leaders_df.withColumn("team", F.lit(None).cast("string"))
    else:
        leaders_df = leaders_df.join(focus_teams_df, "competition", "left")
    headings = [
        (
            F.concat_ws("", "team", F.lit(FOCUS_HEADINGS[name]))
            if name in FOCUS_HEADINGS
            else F.lit(name)
        )
        for name in columns
    ]
    pages_df = leaders_df.select(
        _report_path(run_date),
        *_page_header_and_footer(
            F.concat_ws(FOCUS_LABEL, _league_name(), "team"), headings
        ),
    )
    lines_df = standings_df.select(
        _report_path(run_date),
        "position",
        F.concat(render_html_row(columns), F.lit("\n")).alias("line"),
    )
    return write_ordered_lines(
        lines_df, pages_df, get_run_date_folder(folder, run_date)
    )


def write_index(standings_df: DataFrame, folder: str, run_date: date) -> None:
    """Write an index page linking to every report from `write_reports`, latest season first."""
    leaders_df = standings_df.filter(F.col("position") == 1).select(
        *LEAGUE_KEY, "team", "position"
    )
    numbered_df = (
        GroupedRows.of(leaders_df, ["position"])
        .numbered("place", [F.desc("season"), "competition"])
        .rows
    )
    link = F.replace(_report_path(run_date), F.lit("%"), F.lit("%25"))
    line = F.format_string(
        '<tr><td><a href="%s">%s</a></td><td>%s</td></tr>\n',
        link,
        escape_html(_league_name()),
        escape_html("team"),
    )
    file_path = F.lit(INDEX_FILE).alias("file_path")
    header_and_footer = _page_header_and_footer(
        F.lit(f"League tables of {run_date}"), [F.lit("league"), F.lit("leader")]
    )
    lines_df = numbered_df.select(
        file_path, F.col("place").alias("position"), line.alias("line")
    )
    write_ordered_lines(
        lines_df,
        standings_df.sparkSession.range(1).select(file_path, *header_and_footer),
        get_run_date_folder(folder, run_date),
    )


def _list_report_files(spark: SparkSession, folder: str, run_date: date) -> DataFrame:
    """List a run date's HTML files. Each league has its own folder, so listing is parallelized by season and league."""
    return list_files(spark, get_run_date_folder(folder, run_date), "html", levels=2)


def _parse_table_rows(pages_df: DataFrame, folder: str, run_date: date) -> DataFrame:
    """Parse each table row into its league, ``inner`` HTML and, for a page's first row, the page header (``head``)."""
    fragments_df = read_lines(
        pages_df, get_run_date_folder(folder, run_date), separator="</td></tr>"
    )
    return fragments_df.filter(F.col("line").contains("<tr><td>")).select(
        "file_path",
        F.url_decode(F.regexp_extract("file_path", "/competition=([^/]*)/", 1)).alias(
            "competition"
        ),
        F.regexp_extract("file_path", r"\Aseason=([^/]*)/", 1)
        .try_cast("int")
        .alias("season"),
        F.when(
            F.col("line").startswith(PREAMBLE), F.substring_index("line", "<tbody>", 1)
        ).alias("head"),
        F.substring_index("line", "<tr><td>", -1).alias("inner"),
    )


def read_reports(
    spark: SparkSession, folder: str, run_date: date, columns: Sequence[str]
) -> DataFrame:
    """Read a run date's report rows as the league key, the cell text for each of ``columns``, and ``row_html``."""
    rows_df = _parse_table_rows(
        _list_report_files(spark, folder, run_date).filter(
            F.col("file_path") != INDEX_FILE
        ),
        folder,
        run_date,
    )
    cells = dict(
        zip(
            columns,
            map(F.split("inner", "</td><td>").getItem, range(len(columns))),
            strict=True,
        )
    )
    return rows_df.select(
        *LEAGUE_KEY,
        *(
            (cell if name in MARKUP_COLUMNS else unescape_html(cell)).alias(name)
            for name, cell in cells.items()
        ),
        F.concat(F.lit("<tr><td>"), "inner", F.lit("</td></tr>")).alias("row_html"),
    )


def read_site(
    spark: SparkSession, folder: str, run_date: date, columns: Sequence[str]
) -> DataFrame:
    """Return one summary row per report in a site, including its ``link`` from the index page."""
    pages_df = materialize(_list_report_files(spark, folder, run_date))
    is_index = F.col("file_path") == INDEX_FILE
    link = F.regexp_extract("inner", 'href="([^"]*)"', 1)
    links_df = _parse_table_rows(pages_df.filter(is_index), folder, run_date).select(
        F.replace(link, F.lit("%25"), F.lit("%")).alias("file_path"), link.alias("link")
    )
    first_row = F.when(F.isnotnull("head"), F.struct("head", "inner"))
    reports = _parse_table_rows(pages_df.filter(~is_index), folder, run_date).groupBy(
        "file_path", *LEAGUE_KEY
    )
    reports = reports.agg(
        F.count("*").alias("teams"), F.max(first_row).alias("top")
    ).join(links_df, "file_path", "left")

    caption = unescape_html(F.regexp_extract("top.head", "<caption>([^<]*)", 1))
    headings = F.regexp_extract_all("top.head", F.lit("<th>([^<]*)"))
    focus_team_offset = F.length(_league_name()) + len(FOCUS_LABEL)
    return reports.select(
        *LEAGUE_KEY,
        "teams",
        unescape_html(F.split("top.inner", "</td><td>")[columns.index("team")]).alias(
            "leader"
        ),
        F.when(
            F.length(caption) >= focus_team_offset,
            F.substr(caption, focus_team_offset + 1),
        ).alias("focus_team"),
        *(
            unescape_html(headings[columns.index(name)]).alias(
                f"{venue.lower()}_heading"
            )
            for name, venue in FOCUS_HEADINGS.items()
        ),
        caption.alias("caption"),
        "link",
    )
