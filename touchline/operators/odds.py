"""Backtest the betting odds in the result sheets against actual match outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import outcome_from_goals
from touchline.functions.text import try_parse_int
from touchline.sources.sheets import season_code_from_path

ODDS_COLUMNS = {"H": "home_odds", "D": "draw_odds", "A": "away_odds"}
# Maps the source headers used by the backtest to column names.
ODDS_FIELDS = {
    "FTHG": "fthg",
    "FTAG": "ftag",
    **{f"Odds{outcome}": name for outcome, name in ODDS_COLUMNS.items()},
}
MAX_ODDS_BUCKET = 10


def _parse_odds(name: str) -> Column:
    """Parse decimal odds as a double. Return null unless the value is a plain decimal greater than 1."""
    value = F.col(name).try_cast("double")
    return F.when(
        F.col(name).rlike(r"\A[0-9]+(\.[0-9]+)?\z") & (value > 1), value
    ).alias(name)


def odds_backtest(raw_rows: DataFrame) -> DataFrame:
    """Backtest a unit stake on every outcome of each match with valid odds, by season, outcome and integer odds bucket.

    ``implied_rate`` is the mean implied probability after removing the bookmaker's margin.
    """
    actual_outcome = outcome_from_goals(
        try_parse_int("fthg"), try_parse_int("ftag")
    ).alias("happened")
    parsed = raw_rows.select(
        season_code_from_path().alias("season_code"),
        actual_outcome,
        *map(_parse_odds, ODDS_COLUMNS.values()),
    )
    odds_map = F.map_from_arrays(
        F.lit(list(ODDS_COLUMNS)), F.array(*ODDS_COLUMNS.values())
    )
    bets = parsed.dropna(subset=["happened", *ODDS_COLUMNS.values()]).select(
        "*", F.explode(odds_map).alias("outcome", "odds")
    )
    odds = F.col("odds")
    is_win = F.col("outcome") == F.col("happened")
    odds_bucket = F.least(odds, F.lit(MAX_ODDS_BUCKET)).cast("int").alias("odds_band")
    return bets.groupBy("season_code", "outcome", odds_bucket).agg(
        F.count("*").alias("bets"),
        F.count_if(is_win).alias("wins"),
        F.avg(is_win.cast("int")).alias("win_rate"),
        F.avg(1 / odds / sum(1 / F.col(name) for name in ODDS_COLUMNS.values())).alias(
            "implied_rate"
        ),
        F.avg(F.when(is_win, odds).otherwise(0)).alias("mean_payout"),
    )
