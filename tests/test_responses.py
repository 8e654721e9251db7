"""Tests for validation, file storage, exports and snapshots of saved JSON responses."""

import json
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from tests.building import (
    hours_after_season_start,
    make_match_response,
    payload,
    table,
    values,
    write_text_files,
)
from touchline.jobs.exports import export_fixtures, snapshot_results
from touchline.jobs.ingest import ingest_match_responses, validate_payloads
from touchline.operators.fetches import changed_results
from touchline.plans.unpack import unpack_files
from touchline.sinks.tables import read_csv
from touchline.sources.responses import (
    MATCH_PROVIDER,
    parse_payloads,
    read_responses,
    payloads_to_files,
)

SINGLE_MATCH_RESPONSE = make_match_response((1, "Ash", "Birch", 2, 1))
# Synthetic response bodies; most are intentionally malformed.
MATCH_VERDICTS = {
    None: "no_body",
    "": "no_body",
    " ": "not_json",
    "null": "not_json",
    "<html>Timed out</html>": "not_json",
    "{'matches': []}": "not_json",
    f"[{SINGLE_MATCH_RESPONSE}]": "not_json",
    SINGLE_MATCH_RESPONSE[:-1]: "not_json",
    SINGLE_MATCH_RESPONSE[:-2]: "not_json",
    SINGLE_MATCH_RESPONSE + "}": "not_json",
    SINGLE_MATCH_RESPONSE + " and more": "not_json",
    SINGLE_MATCH_RESPONSE + SINGLE_MATCH_RESPONSE: "not_json",
    SINGLE_MATCH_RESPONSE + "," + SINGLE_MATCH_RESPONSE: "not_json",
    SINGLE_MATCH_RESPONSE + "] and more": "not_json",
    SINGLE_MATCH_RESPONSE + ',"x":1': "not_json",
    SINGLE_MATCH_RESPONSE + ',"complete":true} junk': "not_json",
    '{"message": "Slow down", "errorCode": 429}': "refused",
    "{}": "no_array",
    '{"matches": null, "errorCode": null}': "no_array",
    '{"matches": []}': "empty",
    '{"matches": [null, {}], "complete": false, "results": {"count": 2}, "errors": 0}': "ok",
    json.dumps(json.loads(SINGLE_MATCH_RESPONSE), indent=2) + "\n": "ok",
}
FIXTURE_VERDICTS = {
    '{"errors": ["Quota"], "results": 0, "response": []}': "refused",
    '{"errors": [], "response": []}': "count_mismatch",
    '{"results": 2, "response": [{}]}': "count_mismatch",
    '{"results": 0, "response": []}': "empty",
    '{"results": 1, "response": [{}]}': "ok",
}


def match_payloads(spark, bodies):
    return table(
        spark, "match_payloads", [payload(n, n, body) for n, body in enumerate(bodies)]
    )


def fixture_payloads(spark, bodies):
    return table(
        spark,
        "fixture_payloads",
        [
            (n, 39, 2022, hours_after_season_start(n), body)
            for n, body in enumerate(bodies)
        ],
    )


def test_validate_payloads_classifies_each_response_body(spark, tmp_path):
    result = validate_payloads(
        match_payloads(spark, MATCH_VERDICTS),
        fixture_payloads(spark, FIXTURE_VERDICTS),
        str(tmp_path),
    )
    expected = [*FIXTURE_VERDICTS.values(), *MATCH_VERDICTS.values()]
    assert [verdict for _, _, verdict, _ in values(result.rows)] == expected
    retry_df = spark.read.parquet(str(tmp_path / "to_repeat"))
    assert retry_df.count() == sum(
        verdict not in ("ok", "empty") for verdict in expected
    )


def test_request_parameters_round_trip_through_file_name(spark):
    names = ["E0", "Liga 1+1/é", "a,season=1.json", "../%41*", ""]
    rows = [
        (
            n,
            name,
            2022,
            "FINISHED",
            hours_after_season_start(0) + timedelta(microseconds=n),
            None,
        )
        for n, name in enumerate(names)
    ]
    input_dir = unpack_files(payloads_to_files(table(spark, "match_payloads", rows)))
    assert [
        row[:5] for row in values(read_responses(spark, input_dir, MATCH_PROVIDER))
    ] == [row[:5] for row in rows]


def test_read_responses_parses_partition_directories_and_requires_all_parameters(
    spark, tmp_path
):
    path = "competition=E0/season=2022/payload_id=7,status_filter=FINISHED,fetched_at=2022-08-06.json"
    input_dir = write_text_files(tmp_path, {path: SINGLE_MATCH_RESPONSE})
    assert values(
        read_responses(spark, input_dir, MATCH_PROVIDER), "competition", "verdict"
    ) == [("E0", "ok")]
    write_text_files(tmp_path, {"stray.json": SINGLE_MATCH_RESPONSE})
    with pytest.raises(
        SparkRuntimeException, match="no readable payload_id=... in the path stray.json"
    ):
        read_responses(spark, input_dir, MATCH_PROVIDER).collect()


def test_ingest_skips_and_quarantines_truncated_body(spark, tmp_path):
    input_dir = unpack_files(
        payloads_to_files(
            match_payloads(
                spark,
                [
                    SINGLE_MATCH_RESPONSE,
                    SINGLE_MATCH_RESPONSE[:-2],
                    None,
                    '{"matches": [null]}',
                ],
            )
        )
    )
    result = ingest_match_responses(spark, input_dir, str(tmp_path))
    assert values(result.rows, "payload_id", "element_no", "home_team") == [
        (0, 0, "Ash"),
        (3, 0, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert values(quarantine_df, "payload_id", "verdict") == [
        (1, "not_json"),
        (2, "no_body"),
    ]


def test_fixture_export_preserves_special_characters_and_overwrites_on_rerun(
    spark, tmp_path
):
    def make_body(season: int) -> str:
        element = {
            "fixture": {"venue": {"name": ' The "Den",\nNorth\\ ', "city": ""}},
            "league": {"season": season},
        }
        return json.dumps({"results": 5, "response": [element]})

    export_fixtures(
        spark,
        unpack_files(payloads_to_files(fixture_payloads(spark, [make_body(2010)] * 3))),
        str(tmp_path),
    )
    input_dir = unpack_files(
        payloads_to_files(
            fixture_payloads(spark, [make_body(2011), make_body(2012), ""])
        )
    )
    result = export_fixtures(spark, input_dir, str(tmp_path))
    assert result.figures == {"rows": 2, "seasons": [2011, 2012]}
    assert values(result.rows, "results", "fixture_venue_name")[0] == (
        5,
        ' The "Den",\nNorth\\ ',
    )
    assert values(read_csv(spark, str(tmp_path / "csv"), result.rows.schema)) == values(
        result.rows
    )
    assert values(
        spark.read.csv(str(tmp_path / "unreadable"), header=True), "payload_id"
    ) == [("2",)]


def test_snapshot_rerun_overwrites_only_its_partition_even_when_empty(spark, tmp_path):
    def make_responses_df(*rows):
        return parse_payloads(table(spark, "match_payloads", rows), MATCH_PROVIDER)

    payloads = [
        payload(1, 0, SINGLE_MATCH_RESPONSE),
        payload(2, 24, SINGLE_MATCH_RESPONSE),
        payload(3, 25, SINGLE_MATCH_RESPONSE[:-5]),
    ]
    first_run = snapshot_results(make_responses_df(*payloads), str(tmp_path))
    assert first_run.figures == {"rows_per_date": {"20220806": 1, "20220807": 1}}
    first_day_files = sorted(tmp_path.glob("*/run_date=20220806/*"))

    rerun = snapshot_results(
        make_responses_df(*payloads, payload(4, 26, make_match_response())),
        str(tmp_path),
        date(2022, 8, 7),
    )
    assert rerun.figures == {"rows_per_date": {"20220807": 0}}
    assert values(rerun.rows, "run_date", "run_stamp") == [
        ("20220806", "20220806-1500")
    ]
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 1
    assert sorted(tmp_path.glob("*/run_date=20220806/*")) == first_day_files


def test_detects_changes_between_last_two_fetches(spark):
    old_body = make_match_response(
        (1, "A", "B", 1, 0),
        (2, "A", "C", None, None),
        (3, "B", "C", 0, 0),
        (4, "C", "A", 1, None),
    )
    new_body = make_match_response(
        (1, "a", "b", 1, 0),
        (1, "A", "B", 9, 9),
        (3, "B", "C", 0, None),
        (4, "C", "A", 1, None),
    )
    rows = [
        payload(1, 0, make_match_response()),
        payload(2, 1, old_body),
        payload(3, 1, new_body),
        payload(4, 2, None),
    ]
    payloads_df = table(
        spark,
        "match_payloads",
        [*rows, payload(5, 0, new_body, competition="Fetched once")],
    )
    assert values(
        changed_results(parse_payloads(payloads_df, MATCH_PROVIDER)),
        "match_id",
        "change",
    ) == [
        (2, "removed"),
        (3, "rescored"),
    ]
