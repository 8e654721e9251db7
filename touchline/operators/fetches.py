"""Deduplicate and compare the match provider's responses to repeated requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import format_run_date, format_run_timestamp
from touchline.operators.groups import first_row_per_group, top_n_per_group
from touchline.rules import LEAGUE_KEY
from touchline.sources.responses import flatten_matches, usable
from touchline.storage.scratch import materialize

GOAL_COLUMNS = ["home_goals", "away_goals"]


def _newest_first() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("payload_id")]


def filter_result_responses(responses: DataFrame) -> DataFrame:
    """Return the usable responses to requests for finished matches."""
    return usable(responses.filter(F.col("status_filter") == "FINISHED"))


def get_latest_responses(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched response per ``keys``."""
    return first_row_per_group(responses, keys, _newest_first())


def current_matches(responses: DataFrame) -> DataFrame:
    """Return each league's matches from its latest usable response for each status filter.

    A match listed more than once, for example as scheduled and later as finished, keeps its latest state.
    Elements without a match ID cannot be deduplicated, so each is treated as a separate match.
    """
    request_columns = [*LEAGUE_KEY, "fetched_at", "payload_id"]
    matches = flatten_matches(
        get_latest_responses(usable(responses), [*LEAGUE_KEY, "status_filter"]),
        request_columns,
    )
    order = [*_newest_first(), F.desc("element_no")]
    fallback_key = F.when(F.isnull("match_id"), F.struct("payload_id", "element_no"))
    return first_row_per_group(
        matches.withColumn("unnamed", fallback_key),
        [*LEAGUE_KEY, "unnamed", "match_id"],
        order,
    ).drop("unnamed")


def daily_results(responses: DataFrame) -> DataFrame:
    """Return daily snapshots of each league's finished matches, using the last response of each fetch date."""
    run_columns = {
        "run_date": format_run_date("fetched_at"),
        "run_stamp": format_run_timestamp("fetched_at"),
    }
    latest_per_day = get_latest_responses(
        filter_result_responses(responses).withColumns(run_columns),
        ["run_date", *LEAGUE_KEY],
    )
    return flatten_matches(latest_per_day, [*run_columns, *LEAGUE_KEY]).select(
        "run_date",
        *LEAGUE_KEY,
        "element_no",
        "run_stamp",
        "match_id",
        "home_team",
        "away_team",
        *GOAL_COLUMNS,
    )


def changed_results(responses: DataFrame) -> DataFrame:
    """Return the results added, removed or rescored between each league's two latest result responses."""
    latest_two = top_n_per_group(
        filter_result_responses(responses), LEAGUE_KEY, _newest_first(), 2, "age"
    )
    latest_two = materialize(latest_two.select(*LEAGUE_KEY, "age", "elements"))
    comparable = latest_two.join(
        latest_two.filter(F.col("age") == 2).select(LEAGUE_KEY), LEAGUE_KEY, "left_semi"
    )
    matches = flatten_matches(comparable, [*LEAGUE_KEY, "age"]).dropna(
        subset="match_id"
    )

    def get_first_score(recency_rank: int) -> Column:
        return F.min_by(
            F.struct(*GOAL_COLUMNS),
            F.when(F.col("age") == recency_rank, F.col("element_no")),
        )

    score_pairs = matches.groupBy(*LEAGUE_KEY, "match_id").agg(
        get_first_score(2).alias("old"), get_first_score(1).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    return score_pairs.filter(~old.eqNullSafe(new)).select(
        *LEAGUE_KEY,
        "match_id",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("rescored")
        .alias("change"),
        *(
            F.col(f"{version}.{name}").alias(f"{version}_{name}")
            for version in ("old", "new")
            for name in GOAL_COLUMNS
        ),
    )
