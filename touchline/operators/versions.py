"""Match versioning. A version is either the match's row in the listing or a live feed delivery.

Versions are ordered by ``last_updated``. Ties are broken by ``update_id``, with the listing row (null
``update_id``) first. Arrival order never affects the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.results import outcome_from_goals, scoreline
from touchline.operators.groups import GroupedRows, first_row_per_group, latest

VERSION_ORDER = ["last_updated", "update_id"]
STATE_COLUMNS = ["status", "kickoff", "home_goals", "away_goals"]


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last(name) for name in VERSION_ORDER]


def listing_to_versions(listing: DataFrame) -> DataFrame:
    """Convert listing rows to versions by adding a null ``update_id``."""
    return listing.withColumn("update_id", F.lit(None).cast("bigint"))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each match."""
    return first_row_per_group(versions, ["match_id"], _newest_first())


def supersedes(version: Column, other: Column) -> Column:
    """Return a condition that is true if ``other`` is null or the ``version`` struct is newer than it."""
    version_key, other_key = (
        F.struct(*(record[name].alias(name) for name in VERSION_ORDER))
        for record in (version, other)
    )
    return other.isNull() | (version_key > other_key)


def state_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 match history, collapsing consecutive versions with the same status, kickoff and score."""
    state = F.struct(*STATE_COLUMNS)
    periods = (
        GroupedRows.of(
            versions.select("match_id", *VERSION_ORDER, *STATE_COLUMNS), ["match_id"]
        )
        .before(VERSION_ORDER, previous_state=latest(state))
        .transform(lambda df: df.filter(~state.eqNullSafe(F.col("previous_state"))))
        .numbered("version_no", VERSION_ORDER)
        .before(_newest_first(), valid_to=latest("last_updated"))
    )
    return periods.rows.select(
        "match_id",
        F.col("version_no").cast("int"),
        *STATE_COLUMNS,
        F.col("last_updated").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def score_corrections(final_scores: DataFrame) -> DataFrame:
    """Given versions with a final score, return the deliveries whose score differs from the previous version."""
    goal_columns = ["home_goals", "away_goals"]
    old_goal_columns = [f"old.{name}" for name in goal_columns]
    score_pairs = (
        GroupedRows.of(final_scores, ["match_id"])
        .before(VERSION_ORDER, old=latest(F.struct(*goal_columns)))
        .rows
    )
    return score_pairs.filter(
        F.isnotnull("update_id") & (F.col("old") != F.struct(*goal_columns))
    ).select(
        "update_id",
        "match_id",
        F.col("last_updated").alias("corrected_at"),
        scoreline(*old_goal_columns).alias("old_score"),
        scoreline(*goal_columns).alias("new_score"),
        (
            outcome_from_goals(*old_goal_columns) != outcome_from_goals(*goal_columns)
        ).alias("outcome_changed"),
    )
