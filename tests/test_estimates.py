"""Tests that approximate aggregates stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import keyed, matches, make_match_record, values
from tests.comparing import select
from touchline.operators.sketches import (
    LAG_QUANTILES,
    estimate_distinct_counts,
    season_sketches,
)
from touchline.plans.history import approx_distinct_teams
from touchline.plans.live import approx_feed_lag_percentiles


def test_approx_distinct_counts_are_within_tolerance(spark, medium_data):
    exact_counts_sql = """
        SELECT coalesce(season::VARCHAR, 'all'), count(*) // 2, count(DISTINCT name),
               count(DISTINCT (home_team, away_team)) FILTER (home_team || away_team IS NOT NULL)
        FROM (SELECT *, unnest([home_team, away_team]) AS name FROM listing)
        GROUP BY ROLLUP (season)
    """
    assert values(approx_distinct_teams(spark, medium_data)) == [
        (
            period,
            match_count,
            pytest.approx(teams, rel=0.05, abs=2),
            pytest.approx(pairings, rel=0.05, abs=2),
        )
        for period, match_count, teams, pairings in sorted(
            select(medium_data, exact_counts_sql)
        )
    ]


def test_sketches_skip_null_names_and_distinguish_home_from_away(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("c", "ab"), ("", "c"), ("ab", None)]
    matches_df = matches(
        spark,
        *(make_match_record(n, *pair) for n, pair in enumerate(pairs)),
        make_match_record(9, None, None, season=2021),
    )
    estimates_df = estimate_distinct_counts(season_sketches(matches_df))
    assert values(estimates_df) == [
        ("2021", 1, 0, 0),
        ("2022", 5, 5, 4),
        ("all", 6, 5, 4),
    ]


def test_overall_count_deduplicates_teams_across_seasons(spark):
    team_columns = {
        "home_team": (F.col("id") % 200_003).cast("string"),
        "away_team": F.lit("Visitors"),
    }
    matches_df = spark.range(600_000).withColumns(
        {"season": F.col("id") % 3, **team_columns}
    )
    overall = keyed(estimate_distinct_counts(season_sketches(matches_df)), "period")[
        "all"
    ]
    assert (overall.teams, overall.pairings) == pytest.approx(
        (200_004, 200_003), rel=0.05
    )


def test_approx_lag_percentiles_are_within_tolerance(spark, medium_data):
    lags_by_competition = dict(
        select(
            medium_data,
            "SELECT competition, list(lag_seconds) FROM deliveries GROUP BY ROLLUP (1)",
        )
    )
    estimates = keyed(approx_feed_lag_percentiles(spark, medium_data), "competition")
    assert estimates.keys() == lags_by_competition.keys()
    for competition, row in estimates.items():
        lags = np.array(lags_by_competition[competition])
        assert (row.updates, row.max_lag) == (len(lags), lags.max())
        for name, quantile in LAG_QUANTILES.items():
            assert row[name] in lags
            assert (
                np.mean(lags < row[name]) - 0.002
                <= quantile
                <= np.mean(lags <= row[name]) + 0.002
            )
