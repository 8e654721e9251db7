"""Tests for official standings and cross-provider reconciliation."""

import json
from datetime import date

from tests.building import (
    hours_after_season_start,
    matches,
    make_match_record,
    table,
    values,
)
from touchline.jobs.audits import apply_deductions, reconcile_providers


def written(spark, output_dir, *columns):
    return values(spark.read.csv(str(output_dir), header=True), *columns)


def test_deductions_and_awarded_results_apply_from_effective_date(
    spark, tmp_path, either_plan
):
    matches_df = matches(
        spark,
        make_match_record(1, "Ash", "Birch", "1-0"),
        make_match_record(2, "Ash", "Cedar", "3-0", status="AWARDED"),
        make_match_record(3, "Cedar", "Dale", "5-0"),
    )
    as_of = date(2022, 8, 8)
    next_day = date(2022, 8, 9)
    deductions = [
        ("Ash FC", 4, as_of),
        ("Ash", 4, as_of),
        ("Ash", 9, next_day),
        ("Ash", 9, None),
        ("Cedar", -1, as_of),
    ]
    deductions += [
        ("Birch", None, as_of),
        ("Dale", 1, as_of),
        (None, 1, as_of),
        ("Elm", 1, next_day),
    ]
    deductions_df = table(
        spark,
        "points_deductions",
        [(n, "E0", 2022, *row, None) for n, row in enumerate(deductions)],
    )
    aliases_df = table(spark, "team_aliases", [("Ash FC", "Ash")])
    result = apply_deductions(
        matches_df, deductions_df, aliases_df, as_of, str(tmp_path)
    )
    assert values(
        result.rows,
        "position",
        "team",
        "awarded",
        "points_deducted",
        "points",
        "position_earned",
    ) == [
        (1, "Cedar", 1, -1, 1, 3),
        (2, "Birch", 0, 0, 0, 2),
        (3, "Ash", 1, 8, -2, 1),
    ]
    assert written(spark, tmp_path / "unmatched", "deduction_id") == [("6",), ("7",)]


def test_reconciliation_reports_every_discrepancy_type(spark, tmp_path):
    matches_df = matches(
        spark,
        make_match_record(1, "Ash", "Birch", "1-0", day=4),
        make_match_record(2, "Ash", "Birch", "2-0", day=0),
        make_match_record(3, "Birch", "Ash", "0-0", day=10),
        make_match_record(4, "Ash", "Birch", "0-0", season=2021),
    )
    links = [
        (1, "catalogue", 7, "E9", "A", "Ash"),
        (2, "catalogue", 7, "E0", "B", "Birch"),
    ]
    links += [(3, "catalogue", 7, None, "B", None), (4, "fixture", 8, "E0", "A", "Ash")]
    match_specs = [
        (11, 8, "A", "B", 1),
        (11, 8, "A", "B", 1),
        (12, 10, "A", "B", 1),
        (13, 13, "A", "B", 9),
    ]
    match_specs += [
        (14, 20, "B", "A", 0),
        (15, 8, "A", "C", 0),
        (16, 8, "A", "B", None),
    ]
    catalogue = [
        (n, 7, 2022, date(2022, 8, day), None, home, away, goals, 0)
        for n, day, home, away, goals in match_specs
    ]
    fixture_record = {
        "fixture": {"id": 21, "status": {"short": "FT"}},
        "goals": {"home": 1, "away": 1},
    }
    bodies = [json.dumps({"response": [fixture_record] * count}) for count in (1, 2, 0)]
    result = reconcile_providers(
        matches_df,
        table(
            spark,
            "linked_fixture_payloads",
            [
                (n, 9, 2022, hours_after_season_start(n), body)
                for n, body in enumerate(bodies)
            ],
        ),
        table(spark, "linked_catalogue_matches", catalogue),
        table(spark, "provider_links", links),
        str(tmp_path),
    )
    assert values(result.rows, "provider_match_id", "verdict", "listed_match_id") == [
        (11, "date_differs", 1),
        (13, "score_differs", 1),
        (14, "provider_only", None),
        (15, "unmapped", None),
        *[(21, "unmapped", None)] * 2,
        (None, "listing_only", 2),
        (None, "listing_only", 3),
    ]
    assert written(spark, tmp_path / "unlinked") == [
        ("catalogue", "team", "C", "1"),
        ("fixture", "league", "9", "2"),
    ]
    assert written(spark, tmp_path / "passed_over", "payload_id") == [("2",)]
