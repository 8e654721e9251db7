"""Tests for column expressions on edge cases that a naive implementation would get wrong."""

import csv
import io
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import table, values
from touchline import Rules
from touchline.functions import dates, display, results, text


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression on typed inputs in column ``x``, preserving input order."""

    def evaluate_expression(expression, data_type, inputs):
        df = table(spark, f"n int, x {data_type}", enumerate(inputs))
        return [value for _, value in values(df.select("n", expression.alias("value")))]

    return evaluate_expression


def test_parses_day_first_dates(evaluate):
    cases = {
        "14/08/93": date(1993, 8, 14),
        "4/8/1993": date(1993, 8, 4),
        "01/01/68": date(2068, 1, 1),
        "01/01/69": date(1969, 1, 1),
        "29/02/00": date(2000, 2, 29),
        **dict.fromkeys(
            [
                "31/02/2020",
                "29/02/1500",
                "TBC",
                "2019-08-10",
                "1/1/993",
                " 1/1/93",
                "1/1/93\n",
                "",
                None,
            ]
        ),
    }
    assert evaluate(dates.parse_day_first_date("x"), "string", cases) == list(
        cases.values()
    )


def test_season_start_year_uses_configured_start_month(evaluate):
    input_dates = [date(2022, 7, 31), date(2022, 8, 1), None]
    assert evaluate(dates.season_start_year("x"), "date", input_dates) == [
        2021,
        2022,
        None,
    ]
    assert evaluate(
        dates.season_start_year("x", Rules(season_start_month=1)), "date", input_dates
    ) == [2022, 2022, None]


def test_season_code_handles_century_rollover(evaluate):
    assert evaluate(dates.season_code("x"), "int", [1999, 2000, 2020, None]) == [
        "9900",
        "0001",
        "2021",
        None,
    ]


def test_timestamp_functions_ignore_session_time_zone(evaluate, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_inputs = ["2023-03-12T02:30:59Z"]
    timestamp_col = dates.parse_timestamp_ntz("x")
    assert evaluate(timestamp_col, "string", [*dst_gap_inputs, "soon"]) == [
        datetime(2023, 3, 12, 2, 30, 59),
        None,
    ]
    assert evaluate(
        dates.format_run_timestamp(timestamp_col), "string", dst_gap_inputs
    ) == ["20230312-0230"]
    assert evaluate(
        dates.truncate_to_hour(timestamp_col), "string", dst_gap_inputs
    ) == [datetime(2023, 3, 12, 2)]
    seconds_since_midnight = dates.seconds_between(
        dates.parse_timestamp_ntz(F.lit("2023-03-12")), timestamp_col
    )
    timestamps = ["2023-03-12T04:00:00.9", "2023-03-11T23:59:58.1"]
    assert evaluate(seconds_since_midnight, "string", timestamps) == [4 * 3600, -1]


def test_rounding_matches_python_and_numpy_for_all_per_game_rates(evaluate):
    rates = [
        amount / games_played
        for games_played in range(1, 47)
        for amount in range(-114, 115)
    ] + [1234.5]
    assert evaluate(display.format_fixed_point("x", 2), "double", rates) == [
        f"{rate:.2f}" for rate in rates
    ]
    assert evaluate(display.format_fixed_point("x", 0), "double", rates) == [
        f"{rate:.0f}" for rate in rates
    ]
    assert evaluate(display.percent("x"), "double", rates) == [
        f"{rate:.0%}" for rate in rates
    ]
    assert (
        evaluate(display.round_half_even("x", 2), "double", rates)
        == np.round(rates, 2).tolist()
    )


@pytest.mark.parametrize(
    "build",
    [
        display.percent,
        display.logo_tag,
        lambda column: results.scoreline(column, F.lit(1)),
        lambda column: results.points_from_result(
            results.result_from_goals(column, F.lit(1))
        ),
    ],
)
def test_null_input_returns_null(evaluate, build):
    assert evaluate(build("x"), "int", [None]) == [None]


def test_result_from_winner_defaults_to_draw(evaluate):
    winners = ["HOME_TEAM", "AWAY_TEAM", "DRAW", "VOID", None]
    assert evaluate(
        results.result_from_winner("x", F.lit("A")), "string", winners
    ) == list("LWDDD")


def test_html_escaping_round_trips(evaluate):
    names = ["A & <B>", "&lt;", "Ünï 'q' \"d\""]
    assert evaluate(display.escape_html("x"), "string", names) == [
        "A &amp; &lt;B&gt;",
        "&amp;lt;",
        names[2],
    ]
    assert (
        evaluate(display.unescape_html(display.escape_html("x")), "string", names)
        == names
    )


def test_try_parse_int_accepts_only_valid_integers(evaluate):
    cases = {
        "0": 0,
        "007": 7,
        "-1": -1,
        **dict.fromkeys(["NA", "-", "?", "1.5", " 1", "", "99999999999", None]),
    }
    assert evaluate(text.try_parse_int("x"), "string", cases) == list(cases.values())


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a", \\é', max_size=4), min_size=2, max_size=6),
        min_size=20,
        max_size=40,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(evaluate, rows):
    rows = [*rows, ['"long", ' * 20_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(text.split_csv_line("x"), "string", buffer.getvalue().splitlines())
        == rows
    )


@pytest.mark.parametrize(
    "changes", [{"win_points": 1}, {"form_games": 0}, {"season_start_month": 13}]
)
def test_invalid_rules_raise_value_error(changes):
    with pytest.raises(ValueError, match="must"):
        Rules(**changes)
