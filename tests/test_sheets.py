"""Tests for result sheets: parsing malformed CSV files, exporting, and exactly-once loading."""

from datetime import date
from pathlib import Path

import pytest

from tests.building import table, values, write_text_files
from touchline.jobs.exports import export_all_columns, export_team_results
from touchline.jobs.ingest import build_history, ingest_sheets, quarantine_sheet_rows
from touchline.jobs.landing import SheetLoader
from touchline.operators.odds import ODDS_FIELDS, odds_backtest
from touchline.sinks.tables import read_csv
from touchline.sources.files import list_files
from touchline.sources.sheets import SHEET_FIELDS, SheetFolder, read_sheet_lines
from touchline.storage.batches import BatchLog

SHORT_HEADER = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG\n"
# Synthetic test files, intentionally malformed.
EDGE_CASE_FILES = {
    "9394/E0.csv": (
        "\N{BYTE ORDER MARK}Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,,\r\n"
        'E0,14/08/93,"Ash, ""Old""",Birch ,2,1,,\r\n'
        ",,,,,,x,\r\n"
    ),
    "0001/E 1+%é.csv": "FTAG,Odds,AwayTeam,HomeTeam,Div,FTHG,Date\nNA,1.5,Dale,Cedar,E10,3,TBC,surplus\n0,2,Elm\n\n",
    "0001/header.csv": SHORT_HEADER,
    "0001/empty.csv": "",
    "0001/page.csv": "<html>\n<body>Not found</body>\n</html>",
}


def make_full_sheet_csv(*rows: dict) -> str:
    return "\n".join(
        [
            ",".join(SHEET_FIELDS),
            *(",".join(row.get(f, "") for f in SHEET_FIELDS) for row in rows),
        ]
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, either_plan):
    padded_files = {
        name: text + "\n" * 200 if text else text
        for name, text in EDGE_CASE_FILES.items()
    }
    input_dir = write_text_files(tmp_path / "sheet archive", padded_files)
    result = ingest_sheets(spark, input_dir, str(tmp_path / "out"))
    assert values(
        result.rows,
        "file_path",
        "season",
        "match_date",
        "home_team",
        "away_team",
        "fthg",
        "ftag",
    ) == [
        ("0001/E 1+%é.csv", 2000, None, "Cedar", "Dale", 3, None),
        ("0001/E 1+%é.csv", 2000, None, None, "Elm", None, 0),
        ("9394/E0.csv", 1993, date(1993, 8, 14), 'Ash, "Old"', "Birch ", 2, 1),
    ]
    file_stats_df = spark.read.parquet(str(tmp_path / "out/unreadable"))
    assert values(file_stats_df) == [
        ("0001/E 1+%é.csv", 2, 1, 1),
        ("9394/E0.csv", 1, 0, 0),
    ]
    headers = dict(SheetFolder(spark, input_dir).headers().collect())
    assert headers.keys() == {name for name, text in EDGE_CASE_FILES.items() if text}
    assert headers["9394/E0.csv"] == [
        "Div",
        "Date",
        "HomeTeam",
        "AwayTeam",
        "FTHG",
        "FTAG",
        "",
        "",
    ]


def test_list_files_follows_spark_path_filters_and_includes_empty_files(
    spark, tmp_path
):
    expected_files = {**EDGE_CASE_FILES, "top.csv": "x", "a/b/_c=1/deep.csv": ""}
    input_dir = write_text_files(
        tmp_path / "sheet archive",
        {**expected_files, ".draft.csv": "", "_work/a.csv": "", "a/b.txt": ""},
    )
    expected_sizes = sorted(
        (name, len(text.encode())) for name, text in expected_files.items()
    )
    assert values(list_files(spark, input_dir, "csv")) == expected_sizes


def test_export_preserves_all_columns_and_line_boundaries_regardless_of_file_size(
    spark, tmp_path, configure, either_plan
):
    configure("spark.sql.files.maxPartitionBytes", 30)
    files = {
        "9900/E0.csv": '﻿Div,Over2.5,,div\r\nE0,2.0,x,"a,b"\r\n\r\nE\r0, NA\r\r\n,,,,surplus\r\nE0\r\n',
        "9900/E1.csv": "line_no,`Odd` name,Div\n7,8,E1",
        "9900/E2.csv": "<html>\nNot found",
    }
    result = export_all_columns(
        spark, write_text_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert values(result.rows) == [
        ("9900/E0.csv", 1, "Div", "E0"),
        ("9900/E0.csv", 1, "Over2.5", "2.0"),
        ("9900/E0.csv", 1, "div", "a,b"),
        ("9900/E0.csv", 3, "Div", "E\r0"),
        ("9900/E0.csv", 3, "Over2.5", " NA\r"),
        ("9900/E0.csv", 5, "Div", "E0"),
        ("9900/E1.csv", 1, "Div", "E1"),
        ("9900/E1.csv", 1, "`Odd` name", "8"),
        ("9900/E1.csv", 1, "line_no", "7"),
    ]
    assert result.figures == {"rows": 6, "columns": 5}
    assert values(read_sheet_lines(spark, str(tmp_path / "in")), "division") == [
        ("E\r0",),
        ("E0",),
        ("E0",),
        ("E1",),
    ]


def test_odds_backtest_uses_only_rows_with_valid_odds_and_scores(spark, tmp_path):
    sheet = "OddsA,OddsD,OddsH,FTAG,FTHG\n4,4,2,0,1\n20,4.0,2.5,1,1\n4,4,1,0,1\n4,4,2.,0,1\n4, 4,2,0,1\n4,4,2,NA,1\n"
    lines_df = read_sheet_lines(
        spark, write_text_files(tmp_path, {"9900/E0.csv": sheet}), ODDS_FIELDS
    )
    assert values(odds_backtest(lines_df)) == [
        pytest.approx(("9900", "A", 4, 1, 0, 0, 0.25, 0)),
        pytest.approx(("9900", "A", 10, 1, 0, 0, 0.05 / 0.7, 0)),
        pytest.approx(("9900", "D", 4, 2, 1, 0.5, (0.25 + 0.25 / 0.7) / 2, 2)),
        pytest.approx(("9900", "H", 2, 2, 1, 0.5, (0.5 + 0.4 / 0.7) / 2, 1)),
    ]


def test_large_file_split_across_partitions_skips_only_first_line(
    spark, tmp_path, configure, limit_groups
):
    limit_groups(10)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    lines = [f"E0,1/9/93,Ash,Birch,{n},0\n" for n in range(500)]
    input_dir = write_text_files(
        tmp_path / "in", {"9394/E0.csv": "".join([SHORT_HEADER, *lines, SHORT_HEADER])}
    )
    ingested_df = ingest_sheets(spark, input_dir, str(tmp_path / "out")).rows
    assert values(ingested_df, "fthg", "home_team") == [
        *((n, "Ash") for n in range(500)),
        (None, "HomeTeam"),
    ]


def test_build_history_numbers_every_line_and_sorts_newest_first(spark, tmp_path):
    files = {
        **EDGE_CASE_FILES,
        "2122/E1.csv": SHORT_HEADER + "E1,31/07/22,Ash,Elm,0,0\n" * 2,
    }
    division_names_df = table(spark, "division_names", [("E1", "Second")])
    result = build_history(
        spark,
        write_text_files(tmp_path / "in", files),
        division_names_df,
        str(tmp_path / "out"),
    )
    assert [
        (r.match_no, r.division, r.season, r.result)
        for r in result.rows.collect()
        if r.venue == "H"
    ] == [
        (1, "Second", 2021, "D"),
        (2, "Second", 2021, "D"),
        (0, "E0", 1993, "W"),
        (3, "E10", None, None),
        (4, None, None, None),
    ]
    assert result.figures == {"lines": 5, "divisions": 3}


def test_export_rejects_incomplete_sheets_and_overwrites_only_its_run_date_partition(
    spark, tmp_path
):
    record = {
        "Div": "E0",
        "Date": "2/9/22",
        "HomeTeam": "Ash",
        "AwayTeam": "Birch ",
        "FTHG": "10",
        "FTAG": "0",
    }
    sheet = make_full_sheet_csv(
        {**record, "Date": ""},
        record,
        {**record, "Referee": "B"},
        {**record, "Referee": "A"},
    )
    sheet_without_referee = make_full_sheet_csv(record).replace("Referee", "Umpire")
    input_dir = write_text_files(
        tmp_path / "in",
        {"E0.csv": sheet, "E1.csv": sheet_without_referee, "E2.csv": ""},
    )
    output_dir = str(tmp_path / "out")
    monday = date(2023, 2, 6)
    tuesday = date(2023, 2, 7)
    export_team_results(spark, input_dir, output_dir, tuesday)
    monday_run = export_team_results(spark, input_dir, output_dir, monday)
    write_text_files(tmp_path / "in", {"E0.csv": make_full_sheet_csv(record)})
    rerun = export_team_results(spark, input_dir, output_dir, tuesday)

    assert (monday_run.figures, rerun.figures) == ({"rows": 8}, {"rows": 2})
    assert values(rerun.rows, "team", "score") == [("Ash", "10-0"), ("Birch ", "0-10")]
    assert values(
        read_csv(spark, f"{output_dir}/csv/run_date=20230207", rerun.rows.schema)
    ) == values(rerun.rows)
    assert monday_run.rows.count() == 8
    part_files = sorted(Path(output_dir, "csv/run_date=20230206").glob("*.csv"))
    sort_keys = [
        tuple(row.split(",")[1:3])
        for path in part_files
        for row in path.read_text().splitlines()[1:]
    ]
    assert sort_keys[::2] == [
        ("2022-09-02", "A"),
        ("2022-09-02", "B"),
        ("2022-09-02", ""),
        ("", ""),
    ]
    rejected_df = read_csv(
        spark,
        f"{output_dir}/rejected/run_date=20230206",
        "file_path string, missing_fields string",
    )
    assert values(rejected_df) == [
        ("E1.csv", "Referee"),
        ("E2.csv", " ".join(SHEET_FIELDS)),
    ]


def test_load_failing_before_log_commit_is_retried_without_duplicates(
    spark, tmp_path, monkeypatch
):
    sheet = SHORT_HEADER + "E0,1/9/93,Ash,Birch,2,1\n" * 2
    files = {
        "2023-02-06/9394/E0.csv": sheet,
        "2023-02-07/9394/E1.csv": sheet,
        "2023-02-07/9394/E0.csv": sheet * 2,
    }
    landing_dir = write_text_files(tmp_path / "landing", files)
    loader = SheetLoader(spark, str(tmp_path / "store"))
    assert loader.load(landing_dir, max_batches=1) == [date(2023, 2, 6)]

    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "read_batch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loader.load(landing_dir)
    assert loader.rows().count() == 2

    write_text_files(tmp_path / "landing", {"2023-02-06/9394/late and empty.csv": ""})
    assert loader.load(landing_dir) == [date(2023, 2, 6), date(2023, 2, 7)]
    stored_files = sorted((tmp_path / "store").rglob("*.parquet"))
    assert loader.load(landing_dir) == []
    assert sorted((tmp_path / "store").rglob("*.parquet")) == stored_files
    assert values(loader.summary()) == [
        ("9394/E0.csv", date(2023, 2, 6), 2, 6),
        ("9394/E1.csv", date(2023, 2, 7), 2, 6),
        ("9394/late and empty.csv", date(2023, 2, 6), 0, 0),
    ]


def test_accepted_and_rejected_counts_reconcile_with_duplicate_rows(
    spark, tmp_path, either_plan
):
    valid_row = {
        "season": 2020,
        "division": "E0",
        "match_date": "1/9/20",
        "home_team": "A",
        "away_team": "B",
    }
    valid_row |= {"fthg": 1, "ftag": 0}
    invalid_overrides = [
        {"away_team": None},
        {"match_date": "31/2/20", "fthg": None},
        {"ftag": None},
        {"ftr": "D"},
        {"hthg": 2},
    ]
    rows = [
        *[valid_row] * 6,
        *[{"season": 2020}] * 4,
        *({**valid_row, **override} for override in invalid_overrides),
    ]
    assert quarantine_sheet_rows(
        table(spark, "sheet_rows", rows), str(tmp_path)
    ).figures == {
        "accepted": 1,
        "reasons": {
            "bad_date": 1,
            "blank": 4,
            "impossible_counts": 1,
            "missing_goals": 1,
            "missing_name": 1,
            "repeat": 5,
            "result_mismatch": 1,
        },
    }
