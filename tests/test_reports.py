"""Tests for writing and reading HTML report files."""

import re
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.building import (
    make_match_response,
    matches,
    payload,
    make_match_record,
    table,
    values,
)
from touchline.jobs.publish import (
    read_current_matches,
    publish_dashboard,
    publish_league_reports,
    publish_site,
)
from touchline.operators.names import with_canonical_names
from touchline.plans.unpack import unpack_files
from touchline.sinks.files import write_files
from touchline.sinks.reports import read_reports, write_reports
from touchline.sources.responses import payloads_to_files

MONDAY = date(2023, 2, 6)
TUESDAY = date(2023, 2, 7)
RANKING_SCHEMA = "competition string, season int, position int, team string"


@pytest.fixture
def dictionaries(spark):
    aliases_df = table(spark, "team_aliases", [("Ash FC", "Ash")])
    return aliases_df, table(
        spark, "team_logos", [("Ash", "https://logos.example/?a&b")]
    )


def read_html_reports(report_dir):
    return {
        str(path.relative_to(report_dir)): path.read_text()
        for path in report_dir.rglob("*.html")
    }


def test_dashboard_report_is_sorted_and_escapes_html_except_logo(
    spark, tmp_path, dictionaries
):
    matches_df = matches(
        spark,
        make_match_record(1, "A & <B>", "Ash FC", "0-1"),
        make_match_record(2, "Ash", "A & <B>"),
    )
    canonical_df = with_canonical_names(matches_df, dictionaries[0])
    logos_df = dictionaries[1]
    result = publish_dashboard(
        canonical_df,
        logos_df,
        table(spark, "focus_teams", [("E0", "<Elm>")]),
        str(tmp_path),
        MONDAY,
    )
    assert result.figures == {"reports": 1}
    html = read_html_reports(tmp_path)[
        "run_date=20230206/season=2022/competition=E0/20230206-table.html"
    ]
    header, first_row, second_row = (
        re.findall("<t[hd]>(.*?)</t[hd]>", row)
        for row in re.findall("<tr>.*?</tr>", html)
    )
    headings = {
        "focus_home_score": "&lt;Elm&gt;Home",
        "focus_away_score": "&lt;Elm&gt;Away",
    }
    assert header == [headings.get(name, name) for name in result.rows.columns[2:]]
    assert "<caption>E0 2022, focus team: &lt;Elm&gt;</caption>" in html
    assert first_row[:4] == [
        "1",
        "=",
        '<img src="https://logos.example/?a&b" height="30" alt="logo">',
        "Ash",
    ]
    assert first_row[-1] == "A &amp; &lt;B&gt; (H)"
    assert second_row[:4] == ["2", "=", "-", "A &amp; &lt;B&gt;"]
    assert html.rstrip().endswith("</table>")


def test_rerun_overwrites_only_its_run_date_partition(spark, tmp_path):
    rankings_df = table(
        spark, RANKING_SCHEMA, [("E0", 2022, 1, "Ash"), ("E1", 2022, 1, "Birch")]
    )
    write_reports(rankings_df, str(tmp_path), MONDAY)
    monday_reports = read_html_reports(tmp_path)
    write_reports(rankings_df, str(tmp_path), TUESDAY)
    write_reports(
        table(spark, RANKING_SCHEMA, [("E0", 2022, 1, "Cedar")]), str(tmp_path), TUESDAY
    )
    assert monday_reports.items() < read_html_reports(tmp_path).items()
    assert values(
        read_reports(spark, str(tmp_path), TUESDAY, ["position", "team"]), "team"
    ) == [("Cedar",)]


def test_large_report_is_written_as_one_complete_sorted_file(spark, tmp_path):
    rankings_df = spark.range(500_001, 0, -1).selectExpr(
        "'OPEN' competition", "2022 season", "int(id) position"
    )
    assert write_reports(rankings_df, str(tmp_path), MONDAY) == 1
    (html,) = read_html_reports(tmp_path).values()
    assert list(map(int, re.findall(r"<tr><td>(\d+)", html))) == list(range(1, 500_002))
    assert html.count("<thead>") == html.count("</table>") == 1 and html.endswith(
        "</table>\n"
    )


def test_names_with_special_characters_round_trip(spark, tmp_path):
    rows = [("../Öpen 1+1%", 2022, n, f"Team\n</td></tr> {n}") for n in range(1, 12)]
    write_reports(table(spark, RANKING_SCHEMA, reversed(rows)), str(tmp_path), MONDAY)
    reports_df = read_reports(spark, str(tmp_path), MONDAY, ["position", "team"])
    assert (
        values(reports_df.selectExpr("competition", "season", "int(position)", "team"))
        == rows
    )


def test_site_index_links_to_every_report(spark, tmp_path, dictionaries):
    cup, focus_team = '<Cup>/1 +%"', "Elm & <Co> %s"
    matches_df = matches(
        spark,
        make_match_record(1, "Ash", "A & <B>", "0-0"),
        make_match_record(2, "Ash", "Birch", "0-1", competition=cup),
    )
    focus_teams_df = table(spark, "focus_teams", [(cup, focus_team)])
    site_df = publish_site(
        matches_df, dictionaries[1], focus_teams_df, str(tmp_path), MONDAY
    ).rows
    assert values(site_df.drop("link")) == [
        (
            cup,
            2022,
            2,
            "Birch",
            focus_team,
            f"{focus_team}Home",
            f"{focus_team}Away",
            f"{cup} 2022, focus team: {focus_team}",
        ),
        ("E0", 2022, 2, "A & <B>", None, "Home", "Away", "E0 2022"),
    ]
    pages = read_html_reports(tmp_path / "run_date=20230206")
    index_html = pages.pop("index.html")
    links = sorted(re.findall('href="(.*?)"', index_html))
    assert [(link,) for link in links] == values(site_df, "link")
    assert set(map(unquote, links)) == pages.keys() and "<Cup>" not in index_html


def test_reports_use_latest_valid_response_and_record_skipped_payloads(
    spark, tmp_path, dictionaries
):
    payloads = [
        payload(1, 0, make_match_response((1, "Ash FC", "Birch", 0, 5))),
        payload(
            2,
            1,
            make_match_response(
                (1, "Ash FC", "Birch", 2, 0), (1, "Ash FC", "Birch", 2, 0)
            ),
        ),
        payload(3, 2, ""),
        payload(
            4, 0, make_match_response((9, "Cedar", "Dale", 1, 0)), competition="E1"
        ),
        payload(5, 1, make_match_response(), competition="E1"),
    ]
    input_dir = unpack_files(
        payloads_to_files(table(spark, "match_payloads", payloads))
    )
    result = publish_league_reports(
        spark, input_dir, *dictionaries, str(tmp_path), MONDAY
    )
    assert values(result.rows, "competition", "position", "team") == [
        ("E0", 1, "Ash"),
        ("E0", 2, "Birch"),
    ]
    cells = re.findall(
        "<td>(.*?)</td>", values(result.rows, "position", "row_html")[1][1]
    )
    assert cells == ["2", "-", "Birch", "2", "0", "0", "2", "0", "4", "-4", "0"]
    assert values(
        spark.read.csv(str(tmp_path / "passed_over"), header=True), "payload_id"
    ) == [("3",)]


def test_read_current_matches_returns_latest_record_per_match(spark):
    scheduled_body = make_match_response(
        (1, "Ash", "Birch", None, None), (2, "Birch", "Ash", None, None)
    )
    payloads = [
        payload(1, 0, scheduled_body, "SCHEDULED"),
        payload(2, 1, make_match_response((1, "Ash", "Birch", 1, 0))),
    ]
    matches_df = read_current_matches(
        spark, unpack_files(payloads_to_files(table(spark, "match_payloads", payloads)))
    )
    assert values(matches_df, "match_id", "status") == [
        (1, "FINISHED"),
        (2, "SCHEDULED"),
    ]


def test_dashboard_does_not_deduplicate_results_with_null_ids(
    spark, tmp_path, dictionaries
):
    body = make_match_response(
        *[(None, "Ash", "Birch", 1, 0)] * 2, *[(1, "Ash", "Birch", 0, 0)] * 2
    )
    input_dir = unpack_files(
        payloads_to_files(table(spark, "match_payloads", [payload(1, 0, body)]))
    )
    inputs = (
        read_current_matches(spark, input_dir),
        dictionaries[1],
        table(spark, "focus_teams", []),
    )
    dashboard_df = publish_dashboard(*inputs, str(tmp_path), MONDAY).rows
    assert values(dashboard_df, "team", "played", "points") == [
        ("Ash", 3, 7),
        ("Birch", 3, 1),
    ]


def test_task_retry_leaves_no_partial_files(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    line = "x" * 100_000 + "\n"

    def generate_batches_with_transient_failure(_):
        for batch_index in range(90):
            if batch_index == 80 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the executor is lost")
            yield pa.record_batch(
                {"file_path": [f"{batch_index // 30}.html"], "body": [line]}
            )

    files_df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches_with_transient_failure, "file_path string, body string"
    )
    assert write_files(files_df, str(tmp_path)) == 3
    assert read_html_reports(tmp_path) == {
        f"{file_index}.html": line * 30 for file_index in range(3)
    }


@pytest.mark.parametrize(
    "file_path", ["../outside.csv", "/absolute.csv", "9900/_hidden.csv"]
)
def test_write_files_rejects_path_traversal_and_hidden_paths(
    spark, tmp_path, file_path
):
    with pytest.raises(PythonException, match="outside the folder or be hidden"):
        write_files(
            table(spark, "file_path string, body string", [(file_path, "x")]),
            str(tmp_path / "inside"),
        )
    assert not list(tmp_path.rglob("*.csv"))


def test_read_reports_avoids_full_file_listing_on_driver(spark, tmp_path):
    rows = [(f"C{n:02}", 2020 + n % 2, 1, "Ash") for n in range(80)]
    write_reports(table(spark, RANKING_SCHEMA, rows), str(tmp_path), MONDAY)
    reports_df = read_reports(spark, str(tmp_path), MONDAY, ["position", "team"])
    assert reports_df.inputFiles() == []
    assert (
        values(reports_df.selectExpr("competition", "season", "int(position)", "team"))
        == rows
    )
