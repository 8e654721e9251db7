"""Team and referee metrics from the sheets' match statistics. Rows are deduplicated before aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import sum_or_zero
from touchline.functions.results import points_from_result, result_from_goals
from touchline.functions.text import folded
from touchline.operators.groups import GroupedRows
from touchline.operators.matches import has_two_teams, own, explode_sides
from touchline.rules import STANDARD_RULES, Rules
from touchline.storage.scratch import materialize_if_needed

SHEET_TEAM_KEY = ["division", "season", "team"]
STYLE_RATES = ["shots_pg", "fouls_pg", "corners_pg"]
MIN_STYLE_GAMES = 5


def _distinct_complete_rows(
    sheet_rows: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    for name in ("division", *required_cols):
        sheet_rows = sheet_rows.filter(F.col(name).isNotNull())
    return sheet_rows.distinct()


def referee_discipline(sheet_rows: DataFrame) -> DataFrame:
    """Aggregate cards per referee. ``strictness`` is the ratio of cards shown to those expected from league averages."""
    valid_df = _distinct_complete_rows(
        sheet_rows, ["home_yellow", "away_yellow", "home_red", "away_red"]
    )
    referee_seasons_df = valid_df.groupBy(
        "division", "season", folded("referee").alias("referee")
    ).agg(
        F.count("*").alias("games"),
        F.sum(F.col("home_yellow") + F.col("away_yellow")).alias("yellows"),
        F.sum(F.col("home_red") + F.col("away_red")).alias("reds"),
        F.sum(F.col("away_yellow") + F.col("away_red")).alias("away_cards"),
    )
    total_cards = F.sum(F.col("yellows") + F.col("reds"))
    league_groups = GroupedRows.of(
        materialize_if_needed(referee_seasons_df), ["division", "season"]
    )
    with_league_totals_df = league_groups.overall(
        league_cards=total_cards, league_games=F.sum("games")
    ).rows
    expected_cards = F.sum(
        F.col("league_cards") / F.col("league_games") * F.col("games")
    )
    return (
        with_league_totals_df.filter(F.col("referee") != "")
        .groupBy("referee")
        .agg(
            *(F.sum(name).alias(name) for name in ("games", "yellows", "reds")),
            (total_cards / F.sum("games")).alias("cards_pg"),
            F.try_divide(F.sum("away_cards"), total_cards).alias("away_card_share"),
            F.try_divide(total_cards, expected_cards).alias("strictness"),
        )
    )


def half_time_turnarounds(
    sheet_rows: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Aggregate each team's half-time results, points won after trailing and points dropped after leading."""
    team_games_df = explode_sides(
        _distinct_complete_rows(
            sheet_rows.filter(has_two_teams()), ["fthg", "ftag", "hthg", "htag"]
        )
    )
    half_time_lead = own("hthg", "htag") - own("htag", "hthg")
    result = result_from_goals(own("fthg", "ftag"), own("ftag", "fthg"))
    points = points_from_result("result", rules)
    return (
        team_games_df.withColumn("result", result)
        .groupBy(SHEET_TEAM_KEY)
        .agg(
            F.count_if(half_time_lead > 0).alias("led"),
            F.count_if(half_time_lead == 0).alias("level"),
            F.count_if(half_time_lead < 0).alias("trailed"),
            F.count_if((half_time_lead < 0) & (F.col("result") == "W")).alias(
                "comeback_wins"
            ),
            sum_or_zero(F.when(half_time_lead < 0, points)).alias("points_from_behind"),
            sum_or_zero(F.when(half_time_lead > 0, rules.win_points - points)).alias(
                "points_dropped"
            ),
        )
    )


def shot_efficiency(sheet_rows: DataFrame) -> DataFrame:
    """Compute each team's shot accuracy, conversion rate, shot share and save rate. Source counts are used as is."""
    stat_cols = {
        "shots": ("home_shots", "away_shots"),
        "on_target": ("home_on_target", "away_on_target"),
        "goals": ("fthg", "ftag"),
    }
    team_games_df = explode_sides(
        _distinct_complete_rows(
            sheet_rows.filter(has_two_teams()),
            [name for pair in stat_cols.values() for name in pair],
        )
    )
    totals_for = {
        name: F.sum(own(home, away)) for name, (home, away) in stat_cols.items()
    }
    totals_against = {
        name: F.sum(own(away, home)) for name, (home, away) in stat_cols.items()
    }
    return team_games_df.groupBy(SHEET_TEAM_KEY).agg(
        F.count("*").alias("games"),
        *(total.alias(name) for name, total in totals_for.items()),
        F.try_divide(totals_for["on_target"], totals_for["shots"]).alias("accuracy"),
        F.try_divide(totals_for["goals"], totals_for["shots"]).alias("conversion"),
        F.try_divide(
            totals_for["shots"], totals_for["shots"] + totals_against["shots"]
        ).alias("shot_share"),
        F.try_divide(
            totals_against["on_target"] - totals_against["goals"],
            totals_against["on_target"],
        ).alias("save_rate"),
    )


def style_profiles(sheet_rows: DataFrame) -> DataFrame:
    """Compute shots, fouls and corners per game for team seasons with enough games where all three are non-null."""
    stat_cols = [
        own(f"home_{name}", f"away_{name}").alias(name)
        for name in ("shots", "fouls", "corners")
    ]
    team_games_df = (
        explode_sides(_distinct_complete_rows(sheet_rows, []))
        .select(*SHEET_TEAM_KEY, *stat_cols)
        .dropna()
    )
    rates = [F.avg(rate.removesuffix("_pg")).alias(rate) for rate in STYLE_RATES]
    return (
        team_games_df.groupBy(SHEET_TEAM_KEY)
        .agg(F.count("*").alias("games"), *rates)
        .filter(F.col("games") >= MIN_STYLE_GAMES)
    )
