"""Transform raw match records into the central fact table, with one row per team and match.

*Matches* are flattened rows of any status. *Games* are matches that count towards the standings, and *fixtures*
are matches still to be played. *Team rows* represent a match from one team's perspective.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import ColumnOrName, to_column
from touchline.functions.dates import parse_timestamp_ntz
from touchline.functions.results import (
    points_from_result,
    result_from_goals,
    result_from_winner,
    scoreline,
)
from touchline.operators.groups import GroupedRows
from touchline.rules import LEAGUE_KEY, MATCH_ORDER, STANDARD_RULES, Rules
from touchline.storage.scratch import materialize_distinct_keys


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten the provider's nested records into match rows and parse the kickoff time."""
    return records.withColumns(
        {
            "kickoff": parse_timestamp_ntz("utc_date"),
            "home_team": F.col("home_team.short_name"),
            "away_team": F.col("away_team.short_name"),
            "winner": F.col("score.winner"),
            "home_goals": F.col("score.full_time.home"),
            "away_goals": F.col("score.full_time.away"),
        }
    ).drop("utc_date", "score")


def is_finished(rules: Rules = STANDARD_RULES) -> Column:
    """Return whether a match has a finished status."""
    return F.col("status").isin(*rules.finished_statuses)


def is_scheduled(rules: Rules = STANDARD_RULES) -> Column:
    """Return whether a match has a scheduled status."""
    return F.col("status").isin(*rules.scheduled_statuses)


def has_final_score(rules: Rules = STANDARD_RULES) -> Column:
    """Return whether a match is finished and both goal counts are non-null."""
    return (
        is_finished(rules)
        & F.col("home_goals").isNotNull()
        & F.col("away_goals").isNotNull()
    )


def has_two_teams() -> Column:
    """Return whether the home and away teams differ. A missing name yields null, so filters drop the row."""
    return F.col("home_team") != F.col("away_team")


def games(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return finished matches that have a score and two different teams."""
    return matches.filter(has_final_score(rules) & has_two_teams())


def fixtures(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return scheduled matches between two different teams, including overdue ones."""
    return matches.filter(is_scheduled(rules) & has_two_teams())


def filter_league(matches: DataFrame, competition: str, season: int) -> DataFrame:
    """Filter matches to one competition and season."""
    return matches.filter(
        (F.col("competition") == competition) & (F.col("season") == season)
    )


def is_up_to_matchday(matchday: int | None) -> Column:
    """Return whether a match is on or before ``matchday``. None accepts any non-null matchday."""
    return (
        F.col("matchday").isNotNull()
        if matchday is None
        else F.col("matchday") <= matchday
    )


def running_leagues(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the keys of leagues that still have a scheduled match."""
    return materialize_distinct_keys(matches.filter(is_scheduled(rules)), LEAGUE_KEY)


def filter_complete_leagues(
    df: DataFrame, matches: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Filter ``df`` to leagues with no scheduled matches remaining."""
    return df.join(running_leagues(matches, rules), LEAGUE_KEY, "left_anti")


def own(home: ColumnOrName, away: ColumnOrName) -> Column:
    """Select the home or away value according to the row's ``venue``."""
    return F.when(F.col("venue") == "H", to_column(home)).otherwise(to_column(away))


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows with ``venue`` (H or A), ``team`` and ``opponent``. One scan, no shuffle."""
    exploded = matches.withColumn("venue", F.explode(F.array(F.lit("H"), F.lit("A"))))
    return exploded.withColumns(
        {
            "team": own("home_team", "away_team"),
            "opponent": own("away_team", "home_team"),
        }
    )


def team_rows(
    matches: DataFrame, rules: Rules = STANDARD_RULES, *, trust_winner: bool = False
) -> DataFrame:
    """Apply `explode_sides` and add goals for, goals against, result and points.

    Results are derived from the goals, or from the provider's ``winner`` field if ``trust_winner`` is set.
    """
    goal_cols = {
        "goals_for": own("home_goals", "away_goals"),
        "goals_against": own("away_goals", "home_goals"),
    }
    result = (
        result_from_winner("winner", "venue")
        if trust_winner
        else result_from_goals(*goal_cols)
    )
    df = explode_sides(matches).withColumns(goal_cols).withColumn("result", result)
    return df.withColumn("points", points_from_result("result", rules))


def team_games(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return one row per team and game. Most tables are built from this."""
    return team_rows(games(matches, rules), rules)


def team_match_facts(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return team rows for all finished matches, even invalid ones, with results from both goals and ``winner``."""
    return team_rows(matches.filter(is_finished(rules)), rules).select(
        "match_id",
        "venue",
        *LEAGUE_KEY,
        "kickoff",
        "matchday",
        "team",
        "opponent",
        "goals_for",
        "goals_against",
        scoreline("home_goals", "away_goals").alias("score"),
        "result",
        "points",
        result_from_winner("winner", "venue").alias("winner_result"),
    )


def with_pair_key(matches: DataFrame) -> DataFrame:
    """Add ``team_a`` and ``team_b``: the two team names in code-point order, regardless of venue."""
    team_cols = ("home_team", "away_team")
    return matches.withColumns(
        {"team_a": F.least(*team_cols), "team_b": F.greatest(*team_cols)}
    )


def league_extract(
    matches: DataFrame, competition: str, season: int, statuses: Sequence[str]
) -> DataFrame:
    """Return one league's matches in the given statuses, with ``row_no`` ordered by kickoff within each status."""
    detail_cols = [
        "kickoff",
        "matchday",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
    ]
    filtered = filter_league(matches, competition, season).filter(
        F.col("status").isin(*statuses)
    )
    by_status = GroupedRows.of(
        filtered.select("match_id", "status", *detail_cols), ["status"]
    )
    return by_status.numbered("row_no", MATCH_ORDER).rows.select(
        "match_id", "status", "row_no", *detail_cols
    )
