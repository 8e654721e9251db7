"""Tests for selecting matches from the catalogue."""

from datetime import date

from tests.building import table, values
from touchline.operators.catalogue import latest_matches


def test_filters_by_competition_and_season_without_catalogue_entry(spark):
    def make_match(match_id, competition_id, season_id, match_date):
        return {
            "match_id": match_id,
            "competition_id": competition_id,
            "season_id": season_id,
            "match_date": match_date,
        }

    may, june = date(2021, 5, 1), date(2021, 6, 1)
    rows = [
        make_match(1, 0, 9, None),
        *[make_match(2, 0, 9, may)] * 2,
        make_match(3, 0, 8, june),
        make_match(4, 1, 9, june),
    ]
    matches_df = table(spark, "catalogue_matches", rows)
    entries_df = table(spark, "catalogue_entries", [])
    latest_df = latest_matches(matches_df, entries_df, competition_id=0, season_id=9)
    assert values(latest_df, "recency", "match_id", "competition_name") == [
        (1, 2, None),
        (2, 1, None),
    ]
